SELECT chain_id, block_hash, log_index, seq AS first_seq, block_number, tx_hash, address, topics, data
FROM good_logs
QUALIFY row_number() OVER (PARTITION BY chain_id, block_hash, log_index ORDER BY seq) = 1
