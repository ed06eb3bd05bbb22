SELECT request_id, op, r.chain_id, id IS NOT NULL AS found, id, b.hash, b.number, parent_hash, block_time
FROM read_requests r
LEFT JOIN stored_blocks b ON b.chain_id = r.chain_id AND if(op = 'block_by_id', b.id = r.block_id, b.hash = r.hash)
WHERE op IN ('block_by_id', 'block_by_hash')
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY id DESC) = 1
