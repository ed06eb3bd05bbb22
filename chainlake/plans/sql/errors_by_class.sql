SELECT chain_id, event_time::DATE AS day, kind,
    if(if(kind = 'rpc_error', NOT is_transient, sql_state LIKE '23%'), 'fatal', 'retryable') AS error_class,
    count(*) AS error_count
FROM logged_events
WHERE kind IN ('rpc_error', 'db_error')
GROUP BY ALL
