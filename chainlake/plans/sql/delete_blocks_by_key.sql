SELECT *
FROM stored_blocks b
WHERE NOT EXISTS (
    FROM block_edits e
    WHERE e.chain_id = b.chain_id
        AND (op = 'delete_by_id' AND e.block_id = b.id OR op = 'delete_by_hash' AND e.hash = b.hash))
