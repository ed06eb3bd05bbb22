SELECT chain_id, lower(tx_hash) AS tx_hash, token_address, from_address, to_address, value,
    count(*) AS copy_count, count(*) FILTER (is_canonical) AS canonical_count,
    min(block_number) AS first_block, max(block_number) AS last_block,
    count(*) FILTER (is_canonical) > 1 AS is_double_counted
FROM lower_transfers
GROUP BY ALL
HAVING copy_count > 1
