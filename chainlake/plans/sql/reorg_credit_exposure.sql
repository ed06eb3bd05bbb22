SELECT chain_id, token_address, to_address, count(*) AS lost_transfers,
    sum(TRY_CAST(value AS BIGNUM))::VARCHAR AS lost_value, max(reorg_detected_at) AS last_detected_at
FROM lower_transfers t
WHERE NOT is_canonical AND token_address != '' AND value ~ '^[0-9]{1,78}$'
    AND NOT EXISTS (FROM stored_transfers c WHERE c.is_canonical AND c.chain_id = t.chain_id AND c.tx_hash = t.tx_hash)
GROUP BY ALL
