WITH progress AS (
    SELECT chain_id, max(number) AS last_processed FROM canonical_blocks WHERE processed_at IS NOT NULL GROUP BY ALL
)
SELECT chain_id, tip, last_processed,
    coalesce(nullif(last_processed, 0) + 1, start_block) AS range_start,
    tip - coalesce(ingestion_depth, 12) AS range_end,
    CASE WHEN range_start <= range_end THEN range_end - range_start + 1 ELSE 0 END AS block_count,
    CASE WHEN range_start IS NULL THEN 'no_start_block' WHEN range_start > range_end THEN 'idle'
        ELSE 'behind' END AS state
FROM tips LEFT JOIN progress USING (chain_id) LEFT JOIN chain_settings USING (chain_id)
