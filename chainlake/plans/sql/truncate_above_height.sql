SELECT *
FROM (
    SELECT 'blocks' AS table_name, chain_id, id::VARCHAR AS row_key, number AS height, is_canonical
    FROM stored_blocks
    UNION ALL
    SELECT 'transfers', chain_id, tx_hash || '-' || log_index, block_number, is_canonical FROM stored_transfers
) r
WHERE NOT EXISTS (FROM block_edits e WHERE op = 'delete_above' AND e.chain_id = r.chain_id AND e.number < r.height)
