WITH in_range AS (
    SELECT h.*, tip - coalesce(safe_depth, 12) AS bound,
        number = start_block + row_number() OVER upwards - 1
            AND parent_hash = coalesce(lag(hash) OVER upwards, parent_hash) AS follows
    FROM current_headers h JOIN tips USING (chain_id) JOIN chain_settings USING (chain_id)
    WHERE number BETWEEN start_block AND tip - coalesce(ingestion_depth, 12)
    WINDOW upwards AS (PARTITION BY chain_id ORDER BY number)
)
SELECT chain_id, number, hash, parent_hash, make_timestamp(unix_time * 1000000) AS block_time,
    CASE WHEN bound > 0 AND number <= bound THEN 'FINALIZED' ELSE 'PENDING' END AS status,
    (SELECT count(DISTINCT (tx_hash, log_index)) FROM transfer_logs l
        WHERE l.chain_id = h.chain_id AND l.block_number = h.number AND l.block_hash = h.hash) AS transfer_count
FROM in_range h
QUALIFY bool_and(follows) OVER (PARTITION BY chain_id ORDER BY number)
