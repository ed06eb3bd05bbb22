SELECT l.chain_id, tx_hash, log_index, block_number, token_address, to_address AS deposit_address, value
FROM transfer_logs l
JOIN tips USING (chain_id)
JOIN current_headers h ON (h.chain_id, h.number, h.hash) = (l.chain_id, l.block_number, l.block_hash)
WHERE block_number <= tip - 12
    AND to_address IN (SELECT lower(address) FROM watched_addresses WHERE reason = 'deposit')
QUALIFY row_number() OVER (PARTITION BY l.chain_id, tx_hash, log_index ORDER BY l.seq) = 1
