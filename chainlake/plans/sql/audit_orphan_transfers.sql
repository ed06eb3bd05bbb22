SELECT t.chain_id, tx_hash, log_index, block_number, if(count(id) = 0, 'no_block', 'block_not_canonical') AS reason
FROM stored_transfers t LEFT JOIN stored_blocks b ON b.chain_id = t.chain_id AND b.number = t.block_number
WHERE t.is_canonical
GROUP BY t.chain_id, tx_hash, log_index, block_number
HAVING count(*) FILTER (b.is_canonical) = 0
