SELECT chain_id, run_id,
    count(*) FILTER (kind = 'processed') AS blocks_processed_total,
    count(*) FILTER (kind = 'reorg') AS reorg_detected_total,
    count(*) FILTER (kind = 'rpc_error') AS rpc_errors_total,
    coalesce(arg_max(height, event_id) FILTER (kind = 'processed'), 0) AS current_block_height,
    coalesce(arg_max(tip, poll_id) FILTER (poller IN ('startup', 'indexer')), 0) AS chain_tip_height
FROM (FROM logged_events UNION ALL BY NAME FROM polls)
GROUP BY chain_id, run_id
