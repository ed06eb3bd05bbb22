SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY b.number DESC, id) - page_offset)::INT AS position,
    chain_id, id, b.hash, b.number, parent_hash, block_time
FROM read_requests r JOIN canonical_blocks b USING (chain_id)
WHERE op = 'list_blocks' AND page_offset >= 0
QUALIFY position BETWEEN 1 AND page_limit
