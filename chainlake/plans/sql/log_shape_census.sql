SELECT address, count(*) AS log_count,
    count(*) FILTER (has_signature AND len(topics) = 3) AS token_transfers,
    count(*) FILTER (has_signature AND len(topics) = 4) AS collectible_transfers,
    count(*) FILTER (has_signature AND len(topics) NOT IN (3, 4)) AS odd_transfers,
    count(*) FILTER (NOT has_signature) AS other_events,
    count(*) FILTER (len(topics) = 0) AS anonymous_events,
    count(DISTINCT topics[1]) AS signature_count
FROM (FROM good_logs QUALIFY row_number() OVER (PARTITION BY chain_id, block_hash, log_index ORDER BY seq) = 1)
GROUP BY address
