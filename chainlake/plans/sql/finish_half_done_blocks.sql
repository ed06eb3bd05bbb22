WITH landed AS (
    SELECT chain_id, block_number AS number, block_hash[:2] || lower(block_hash[3:]) AS hash,
        max(log_index) AS last_index, count(DISTINCT log_index) FILTER (reason IS NULL AND log_index >= 0) AS usable
    FROM inspected_logs
    GROUP BY ALL
)
SELECT id, chain_id, number, hash, CASE
    WHEN NOT skipped_by_restart THEN 'left_to_restart'
    WHEN usable IS NULL THEN 'logs_missing'
    WHEN usable > 0 AND usable - 1 = last_index THEN 'finished'
    ELSE 'logs_incomplete' END AS outcome
FROM ({redo_list}) LEFT JOIN landed USING (chain_id, number, hash)
