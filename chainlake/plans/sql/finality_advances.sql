SELECT poll_id, chain_id, run_id, polled_at, tip - safe_depth AS finalized_up_to,
    tip - safe_depth - greatest(0, max(tip - safe_depth) OVER earlier) AS advanced_by
FROM polls
WHERE poller = 'finalizer'
WINDOW earlier AS (PARTITION BY chain_id, run_id ORDER BY poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY advanced_by > 0
