WITH processed AS (
    SELECT *, date_trunc('hour', event_time) AS hour_start FROM logged_events WHERE kind = 'processed'
),
hours AS (
    SELECT chain_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM processed
    GROUP BY chain_id
)
SELECT chain_id, hour_start, count(event_id) AS block_count, count(DISTINCT height) AS height_count,
    count(event_id) / 3600 AS blocks_per_second,
    max(max(height)) OVER (PARTITION BY chain_id ORDER BY hour_start) AS highest_so_far
FROM hours LEFT JOIN processed USING (chain_id, hour_start)
GROUP BY chain_id, hour_start
