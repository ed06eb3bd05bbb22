SELECT id, b.chain_id, number, min(polled_at) AS final_at,
    (epoch_us(min(polled_at)) - epoch_us(block_time)) / 1e6 AS wait_seconds
FROM canonical_blocks b
LEFT JOIN polls p ON p.chain_id = b.chain_id AND poller = 'finalizer'
    AND tip - safe_depth >= greatest(number, 1) AND polled_at >= coalesce(created_at, '-infinity')
GROUP BY id, b.chain_id, number, block_time
