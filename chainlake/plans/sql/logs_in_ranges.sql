SELECT request_id, block_number, l.log_index, chain_id, tx_hash, address, topics, data
FROM read_requests JOIN current_logs l USING (chain_id)
WHERE op = 'logs_in_range' AND block_number BETWEEN number AND to_number
QUALIFY row_number() OVER (PARTITION BY request_id, block_number, l.log_index ORDER BY seq) = 1
