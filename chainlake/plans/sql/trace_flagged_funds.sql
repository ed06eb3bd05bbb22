WITH RECURSIVE sources AS (
    SELECT lower(address) FROM watched_addresses WHERE reason = 'flagged'
),
moves AS (
    FROM lower_transfers
    WHERE is_canonical AND token_address != '' AND value != '0'
        AND '0x' || repeat('0', 40) NOT IN (from_address, to_address)
),
trails AS (
    SELECT chain_id, token_address, to_address AS account, block_number, log_index, 1 AS hops
    FROM moves
    WHERE from_address IN (FROM sources)
    UNION
    SELECT m.chain_id, m.token_address, m.to_address, m.block_number, m.log_index, hops + 1
    FROM trails t JOIN moves m ON m.chain_id = t.chain_id AND m.token_address = t.token_address
        AND m.from_address = t.account AND (m.block_number, m.log_index) > (t.block_number, t.log_index)
    WHERE hops < 4
)
SELECT chain_id, token_address, account, min(hops) AS hops, min(block_number) AS first_block
FROM trails
WHERE account NOT IN (FROM sources)
GROUP BY ALL
