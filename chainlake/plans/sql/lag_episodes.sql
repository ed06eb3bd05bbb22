WITH measured AS (
    SELECT *, tip - (SELECT arg_max(height, (event_time, event_id)) FROM run_events e
        WHERE e.chain_id = p.chain_id AND kind = 'processed' AND event_time <= polled_at) AS behind
    FROM polls p
),
numbered AS (
    SELECT *, count(*) FILTER (behind <= 2 * safe_depth) OVER in_order AS episode,
        lead(polled_at) OVER in_order AS next_at
    FROM measured
    WHERE behind IS NOT NULL
    WINDOW in_order AS (PARTITION BY chain_id ORDER BY poll_id)
)
SELECT min(poll_id) AS first_poll_id, chain_id, arg_min(polled_at, poll_id) AS started_at,
    arg_max(polled_at, poll_id) AS last_seen_at, count(*) AS poll_count, max(behind) AS max_lag,
    arg_max_null(next_at, poll_id) AS recovered_at
FROM numbered
WHERE behind > 2 * safe_depth
GROUP BY chain_id, episode
