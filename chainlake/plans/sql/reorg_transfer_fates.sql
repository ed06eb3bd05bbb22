WITH assessed AS (
    SELECT DISTINCT l.chain_id, block_number, block_hash, tx_hash, log_index, block_hash = hash AS is_winning
    FROM transfer_logs l JOIN current_headers h ON h.chain_id = l.chain_id AND h.number = l.block_number
)
SELECT l.* EXCLUDE (is_winning),
    CASE WHEN w.log_index = l.log_index AND w.block_number = l.block_number THEN 'kept'
        WHEN w.log_index = l.log_index THEN 'moved'
        WHEN w.is_winning THEN 'renumbered'
        ELSE 'dropped' END AS fate,
    w.block_number AS new_block_number
FROM assessed l LEFT JOIN assessed w ON w.is_winning AND w.chain_id = l.chain_id AND w.tx_hash = l.tx_hash
WHERE NOT l.is_winning
QUALIFY row_number() OVER (PARTITION BY l ORDER BY fate, new_block_number) = 1
