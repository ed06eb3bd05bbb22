WITH sides AS (
    SELECT chain_id, token_address, from_address AS account, to_address AS other, true AS is_sent
    FROM lower_transfers WHERE is_canonical
    UNION ALL
    SELECT chain_id, token_address, to_address, from_address, false FROM lower_transfers WHERE is_canonical
)
SELECT account, count(*) FILTER (is_sent) AS sent_count, count(*) FILTER (NOT is_sent) AS received_count,
    count(DISTINCT chain_id) AS chain_count, count(DISTINCT nullif(token_address, '')) AS token_count,
    count(DISTINCT nullif(other, account)) AS counterparty_count,
    first(other ORDER BY dealings DESC, other) FILTER (other != account) AS top_counterparty
FROM (SELECT *, count(*) OVER (PARTITION BY account, other) AS dealings FROM sides)
GROUP BY account
