WITH heights AS (
    SELECT chain_id, number AS block_number, arg_max(block_time, id) AS block_time,
        bool_or(status = 'FINALIZED') AS is_final
    FROM canonical_blocks
    GROUP BY ALL
)
SELECT chain_id, token_address,
    row_number() OVER (PARTITION BY chain_id, token_address ORDER BY block_number, log_index, tx_hash) AS position,
    block_number, tx_hash, log_index, from_address, to_address, value, block_time, is_final IS TRUE AS is_final
FROM lower_transfers LEFT JOIN heights USING (chain_id, block_number)
WHERE is_canonical AND token_address != ''
