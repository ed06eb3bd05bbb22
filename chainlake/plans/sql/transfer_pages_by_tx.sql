SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY t.log_index) - page_offset)::INT AS position,
    t.chain_id, tx_hash, t.log_index, block_number, token_address, from_address, to_address, value
FROM read_requests r JOIN stored_transfers t ON t.chain_id = r.chain_id AND t.tx_hash = r.hash
WHERE op = 'list_transfers' AND page_offset >= 0
QUALIFY position BETWEEN 1 AND page_limit
