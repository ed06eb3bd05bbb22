SELECT token_address, day, sum(debit)::VARCHAR AS minted, sum(credit)::VARCHAR AS burned,
    (sum(sum(debit)) OVER so_far - sum(sum(credit)) OVER so_far)::VARCHAR AS supply_change
FROM postings JOIN block_days USING (chain_id, block_number)
WHERE account = '0x' || repeat('0', 40)
GROUP BY token_address, day
WINDOW so_far AS (PARTITION BY token_address ORDER BY day)
