SELECT token_address, day, count(*) AS transfer_count, sum(amount)::VARCHAR AS volume,
    max(amount)::VARCHAR AS largest_value, count(DISTINCT from_address) AS sender_count,
    count(DISTINCT to_address) AS receiver_count
FROM payments JOIN block_days USING (chain_id, block_number)
GROUP BY ALL
