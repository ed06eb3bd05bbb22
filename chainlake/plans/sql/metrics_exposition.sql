WITH latest AS (
    FROM ({metrics_snapshot}) JOIN ({service_downtime}) USING (chain_id, run_id)
    QUALIFY row_number() OVER (PARTITION BY chain_id ORDER BY started_at DESC, run_id DESC) = 1
),
logged_events AS (
    FROM logged_events SEMI JOIN latest USING (chain_id, run_id)
),
histogram AS ({duration_histogram}),
samples AS (
    SELECT metric, chain_id, '' AS label, value::DOUBLE AS value
    FROM latest
    UNPIVOT (value FOR metric IN (blocks_processed_total, reorg_detected_total, current_block_height, chain_tip_height))
    UNION ALL
    SELECT 'rpc_errors_total', chain_id, if(is_transient, ',type="retryable"', ',type="fatal"'), count(*)
    FROM logged_events
    WHERE kind = 'rpc_error'
    GROUP BY ALL
    UNION ALL
    SELECT 'lag_events_total', chain_id, '', count(*) FILTER (is_alert)
    FROM latest LEFT JOIN ({lag_alerts}) USING (chain_id, run_id)
    GROUP BY ALL
    UNION ALL
    SELECT 'block_processing_duration_seconds_bucket', chain_id, ',le="' || upper_bound || '"', bucket_count
    FROM histogram
    UNION ALL
    SELECT DISTINCT 'block_processing_duration_seconds_sum', chain_id, '', total_seconds
    FROM histogram
    WHERE upper_bound = '+Inf'
    UNION ALL
    SELECT DISTINCT 'block_processing_duration_seconds_count', chain_id, '', total_count FROM histogram
)
SELECT metric || '{chain_id="' || chain_id || '"' || label || '}' AS series, value FROM samples
