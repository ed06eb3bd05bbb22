SELECT chain_id, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(15 * back) AS window_start,
    count(*) AS try_count, count(*) FILTER (kind = 'rpc_error') AS error_count,
    count(*) FILTER (kind = 'rpc_error') / count(*) AS error_rate
FROM (SELECT *, unnest(range(4)) AS back FROM logged_events WHERE kind IN ('rpc_ok', 'rpc_error'))
GROUP BY ALL
