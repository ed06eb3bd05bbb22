WITH numbered AS (
    SELECT *, count(*) FILTER (kind = 'rpc_ok') OVER in_order AS streak, lead(event_time) OVER in_order AS next_at
    FROM logged_events
    WHERE kind IN ('rpc_ok', 'rpc_error')
    WINDOW in_order AS (PARTITION BY chain_id ORDER BY event_id)
)
SELECT min(event_id) AS first_event_id, chain_id, arg_min(event_time, event_id) AS started_at,
    arg_max(event_time, event_id) AS last_error_at, count(*) AS error_count, count(DISTINCT call_id) AS call_count,
    arg_max_null(next_at, event_id) AS recovered_at
FROM numbered
WHERE kind = 'rpc_error'
GROUP BY chain_id, streak
HAVING error_count >= 5
