SELECT table_name, chain_id, floor(height / 10000)::BIGINT AS bucket, count(*) AS row_count,
    count(*) FILTER (is_canonical) AS canonical_count, min(height) AS min_height, max(height) AS max_height
FROM (
    SELECT 'blocks' AS table_name, chain_id, number AS height, is_canonical FROM stored_blocks
    UNION ALL
    SELECT 'transfers', chain_id, block_number, is_canonical FROM stored_transfers
)
GROUP BY ALL
