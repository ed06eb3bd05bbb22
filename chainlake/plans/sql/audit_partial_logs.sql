WITH blocks AS (
    SELECT chain_id, block_number, block_hash, list(DISTINCT log_index) AS indexes
    FROM good_logs
    WHERE log_index >= 0
    GROUP BY ALL
)
SELECT chain_id, block_number, block_hash, len(indexes) AS log_count, list_max(indexes) AS max_index,
    max_index - log_count + 1 AS missing_count,
    list_min([i FOR i IN range(len(indexes)) IF NOT list_contains(indexes, i)])::INT AS first_missing
FROM blocks
WHERE missing_count > 0
