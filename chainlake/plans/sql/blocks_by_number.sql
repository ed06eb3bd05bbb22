SELECT request_id, r.chain_id, id IS NOT NULL AS found, id, b.hash, b.number, parent_hash, block_time
FROM read_requests r LEFT JOIN canonical_blocks b ON b.chain_id = r.chain_id AND b.number = r.number
WHERE op = 'block_by_number'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY id DESC) = 1
