SELECT chain_id, tx_hash, log_index, count(*) AS row_count, count(DISTINCT seq) AS fetch_count,
    count(DISTINCT (block_number, block_hash)) AS block_count,
    count(DISTINCT (token_address, from_address, to_address, value)) AS payload_count,
    payload_count > 1 OR count(DISTINCT block_number) > 1 AS is_conflict
FROM transfer_logs
GROUP BY chain_id, tx_hash, log_index
HAVING row_count > 1
