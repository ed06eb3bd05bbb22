WITH stored AS (
    SELECT 'blocks' AS table_name, chain_id, id::VARCHAR AS row_key, number AS height, is_canonical,
        reorg_detected_at, status
    FROM stored_blocks
    UNION ALL
    SELECT 'transfers', chain_id, tx_hash || '-' || log_index, block_number, is_canonical, reorg_detected_at, NULL
    FROM stored_transfers
),
reached AS (
    SELECT *, (SELECT arg_max(requested_at, edit_id) FROM block_edits e
        WHERE op = 'rollback_above' AND e.chain_id = r.chain_id AND e.number < r.height) AS cut_at
    FROM stored r
)
SELECT table_name, chain_id, row_key, height, if(cut_at IS NULL, is_canonical, false) AS is_canonical,
    coalesce(cut_at, reorg_detected_at) AS reorg_detected_at, status
FROM reached
