SELECT DISTINCT seq, chain_id, tx_hash, log_index, block_number, token_address, from_address, to_address, value,
    TRY_CAST(CASE WHEN length(value) <= 38 THEN value END AS DECIMAL(38, 0)) AS value_decimal
FROM transfer_logs
