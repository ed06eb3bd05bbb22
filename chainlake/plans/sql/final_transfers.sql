SELECT t.chain_id, tx_hash, log_index, block_number, token_address, from_address, to_address, value,
    hash AS block_hash, block_time
FROM stored_transfers t JOIN canonical_blocks b ON b.chain_id = t.chain_id AND b.number = t.block_number
WHERE t.is_canonical AND status = 'FINALIZED'
QUALIFY id = max(id) OVER (PARTITION BY t.chain_id, tx_hash, log_index)
