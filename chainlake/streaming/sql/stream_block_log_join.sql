WITH announced AS (
    SELECT chain_id, number, hash, min(received_at) AS header_at FROM headers GROUP BY ALL
),
delivered AS (
    SELECT chain_id, block_number AS number, block_hash AS hash, count(*) AS logs, max(arrived_at) AS complete_at
    FROM (
        SELECT chain_id, block_number, block_hash, log_index, min(received_at) AS arrived_at FROM good_logs GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT chain_id, number, hash, header_at, coalesce(logs, 0) AS log_count, complete_at,
    CASE WHEN header_at IS NULL THEN 'no_header' WHEN logs IS NULL THEN 'no_logs'
        WHEN complete_at > header_at + INTERVAL 60 SECOND THEN 'delayed' ELSE 'on_time' END AS state
FROM announced FULL JOIN delivered USING (chain_id, number, hash)
