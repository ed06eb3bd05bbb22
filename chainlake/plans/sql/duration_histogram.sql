SELECT chain_id, upper_bound, count(*) FILTER (duration_s <= upper_bound::DOUBLE) AS bucket_count,
    count(*) AS total_count, sum(duration_s) AS total_seconds
FROM (
    SELECT *, unnest(['0.005', '0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1', '2.5', '5', '10', '+Inf'])
        AS upper_bound
    FROM logged_events
    WHERE kind = 'processed' AND isfinite(duration_s)
)
GROUP BY chain_id, upper_bound
