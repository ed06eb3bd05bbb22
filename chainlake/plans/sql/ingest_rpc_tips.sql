SELECT response_id, chain_id, TRY_CAST(answer ->> 'result' AS BIGINT) AS tip, received_at
FROM results
WHERE rpc_method = 'eth_blockNumber' AND (answer ->> 'result') ~ '^0x[0-9a-fA-F]{1,15}$'
