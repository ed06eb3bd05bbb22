SELECT token_address, date_trunc('hour', received_at) AS window_start, count(*) AS transfer_count,
    count(DISTINCT (chain_id, tx_hash)) AS transaction_count
FROM (
    FROM transfer_logs
    QUALIFY row_number() OVER (PARTITION BY chain_id, tx_hash, log_index ORDER BY received_at, seq) = 1
)
GROUP BY ALL
