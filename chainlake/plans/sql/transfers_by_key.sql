SELECT request_id, tx_hash IS NOT NULL AS found, r.chain_id, tx_hash, t.log_index, block_number,
    token_address, from_address, to_address, value
FROM read_requests r
LEFT JOIN stored_transfers t ON t.chain_id = r.chain_id AND t.tx_hash = r.hash AND t.log_index = r.log_index
WHERE op = 'transfer_by_key'
