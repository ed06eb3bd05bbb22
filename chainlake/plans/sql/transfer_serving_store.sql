SELECT request_id, op, chain_id, tx_hash, t.log_index, block_number, token_address, from_address, to_address, value,
    is_canonical
FROM read_requests r JOIN stored_transfers t USING (chain_id)
WHERE op = 'transfer_by_key' AND hash = tx_hash AND r.log_index = t.log_index
    OR op = 'logs_in_range' AND block_number BETWEEN number AND to_number
