WITH best_tips AS (
    SELECT chain_id, max(tip) AS tip
    FROM (FROM tips UNION ALL SELECT chain_id, arg_max(tip, response_id) FROM ({ingest_rpc_tips}) GROUP BY chain_id)
    GROUP BY chain_id
)
SELECT chain_id, tip, max(number) FILTER (processed_at IS NOT NULL) AS last_processed, tip - last_processed AS lag,
    coalesce(tip - last_processed > 2 * coalesce(safe_depth, 12), false) AS is_alert
FROM best_tips LEFT JOIN canonical_blocks USING (chain_id) LEFT JOIN chain_settings USING (chain_id)
GROUP BY chain_id, tip, safe_depth
