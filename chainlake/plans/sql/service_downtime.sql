WITH runs AS (
    SELECT chain_id, run_id, min(event_time) AS started_at, max(event_time) AS last_alive_at,
        bool_or(kind = 'stop') AS stopped,
        lead(min(event_time)) OVER (PARTITION BY chain_id ORDER BY min(event_time), run_id) AS next_start
    FROM (FROM run_events UNION ALL BY NAME SELECT chain_id, run_id, polled_at AS event_time FROM tip_polls)
    GROUP BY chain_id, run_id
)
SELECT chain_id, run_id, started_at, last_alive_at,
    CASE WHEN stopped THEN 'stopped' WHEN next_start IS NOT NULL THEN 'crashed' ELSE 'open' END AS ending,
    if(next_start < last_alive_at, 0, (epoch_us(next_start) - epoch_us(last_alive_at)) / 1e6) AS downtime_seconds
FROM runs
