WITH assessed AS (
    SELECT chain_id, number, hash != lag(hash) OVER (PARTITION BY chain_id, number ORDER BY seq) AS replaces,
        max(number) OVER (PARTITION BY chain_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - number AS confirmations
    FROM headers
)
SELECT chain_id, depth, count(*) FILTER (replaces AND confirmations >= depth) AS replacements,
    count(DISTINCT number) AS height_count, replacements / height_count AS replacement_rate
FROM (SELECT *, unnest([0, 1, 2, 3, 6, 12, 64]) AS depth FROM assessed)
GROUP BY chain_id, depth
