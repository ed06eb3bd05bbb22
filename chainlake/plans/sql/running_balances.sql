SELECT chain_id, token_address, account, block_number, (sum(credit) - sum(debit))::VARCHAR AS net_change,
    (sum(sum(credit)) OVER so_far - sum(sum(debit)) OVER so_far)::VARCHAR AS balance
FROM postings
WHERE account != '0x' || repeat('0', 40)
GROUP BY chain_id, token_address, account, block_number
WINDOW so_far AS (PARTITION BY chain_id, token_address, account ORDER BY block_number)
