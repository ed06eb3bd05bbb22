SELECT chain_id, count(id) AS block_count, count(tx_hash) AS transfer_count,
    count(id) FILTER (is_canonical) AS canonical_blocks, count(tx_hash) FILTER (is_canonical) AS canonical_transfers,
    max(number) FILTER (is_canonical) AS latest_number,
    max(number) FILTER (is_canonical AND processed_at IS NOT NULL) AS latest_processed,
    max(number) FILTER (is_canonical AND status = 'FINALIZED') AS latest_finalized
FROM (FROM stored_blocks UNION ALL BY NAME FROM stored_transfers)
GROUP BY chain_id
