WITH counted AS (
    SELECT l.*, value::BIGNUM AS amount
    FROM transfer_logs l
    JOIN current_headers h ON (h.chain_id, h.number, h.hash) = (l.chain_id, l.block_number, l.block_hash)
    QUALIFY row_number() OVER (PARTITION BY l.chain_id, block_number, log_index ORDER BY l.seq) = 1
)
SELECT chain_id, token_address, account, (sum(credit) - sum(debit))::VARCHAR AS balance
FROM (
    SELECT chain_id, token_address, to_address AS account, amount AS credit, 0::BIGNUM AS debit FROM counted
    UNION ALL
    SELECT chain_id, token_address, from_address, 0::BIGNUM, amount FROM counted
)
WHERE account != '0x' || repeat('0', 40)
GROUP BY ALL
HAVING balance != '0'
