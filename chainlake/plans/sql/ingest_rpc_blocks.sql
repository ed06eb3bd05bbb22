SELECT response_id, chain_id, TRY_CAST(result ->> 'number' AS BIGINT) AS number,
    lower(result ->> 'hash') AS hash, lower(result ->> 'parentHash') AS parent_hash,
    make_timestamp(TRY_CAST(result ->> 'timestamp' AS BIGINT) * 1000000) AS block_time
FROM results
WHERE rpc_method = 'eth_getBlockByNumber'
    AND (result ->> 'number') ~ '^0x[0-9a-fA-F]{1,15}$' AND (result ->> 'timestamp') ~ '^0x[0-9a-fA-F]{1,9}$'
    AND (result ->> 'hash') ~ '^0x[0-9a-fA-F]{64}$' AND (result ->> 'parentHash') ~ '^0x[0-9a-fA-F]{64}$'
