SELECT chain_id, tx_hash, token_address, account, (sum(credit) - sum(debit))::VARCHAR AS net_value,
    min(log_index) AS first_log_index
FROM postings
GROUP BY ALL
HAVING net_value != '0'
