WITH checked AS (
    SELECT *, (SELECT max(number) FROM stored_blocks b
        WHERE b.chain_id = p.chain_id AND processed_at <= polled_at
            AND (is_canonical OR reorg_detected_at > polled_at)) AS indexed_height
    FROM polls p
    WHERE poller = 'finalizer'
    QUALIFY tip > greatest(safe_depth, max(tip) OVER (
        PARTITION BY chain_id, run_id ORDER BY poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
)
SELECT poll_id, chain_id, run_id, tip, indexed_height, tip - indexed_height AS lag,
    tip - indexed_height > 2 * safe_depth AS is_alert,
    count(*) FILTER (tip - indexed_height > 2 * safe_depth) OVER (PARTITION BY chain_id, run_id ORDER BY poll_id)
        AS lag_events_total
FROM checked
WHERE indexed_height IS NOT NULL
