WITH calls AS (
    SELECT *, count(*) OVER same_call AS tries,
        sum(if(isfinite(duration_s), duration_s, 0)) OVER same_call AS spent
    FROM logged_events
    WHERE kind IN ('rpc_ok', 'rpc_error') AND call_id IS NOT NULL
    WINDOW same_call AS (PARTITION BY chain_id, call_id)
    QUALIFY event_id = max(event_id) OVER same_call
)
SELECT chain_id, operation,
    CASE WHEN kind = 'rpc_ok' THEN if(tries = 1, 'first_try', 'recovered')
        WHEN NOT is_transient THEN 'fatal'
        ELSE if(tries >= 5, 'exhausted', 'abandoned') END AS outcome,
    count(*) AS call_count, sum(tries)::BIGINT AS try_count, sum(spent) AS total_seconds
FROM calls
GROUP BY ALL
