SELECT chain_id, token_address, account, sum(credit)::VARCHAR AS received, sum(debit)::VARCHAR AS sent,
    (sum(credit) - sum(debit))::VARCHAR AS balance
FROM postings
WHERE account != '0x' || repeat('0', 40)
GROUP BY ALL
