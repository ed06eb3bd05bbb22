WITH entries AS (
    SELECT response_id, chain_id, unnest(result -> '$[*]') AS entry,
        generate_subscripts(result -> '$[*]', 1)::INT - 1 AS position
    FROM results
    WHERE rpc_method = 'eth_getLogs' AND json_type(result) = 'ARRAY'
)
SELECT response_id, position, chain_id, TRY_CAST(entry ->> 'blockNumber' AS BIGINT) AS block_number,
    lower(entry ->> 'blockHash') AS block_hash, lower(entry ->> 'transactionHash') AS tx_hash,
    TRY_CAST(entry ->> 'logIndex' AS INT) AS log_index, lower(entry ->> 'address') AS address,
    [lower(topic) FOR topic IN (entry ->> '$.topics[*]')] AS topics, lower(entry ->> 'data') AS data
FROM entries
WHERE (entry ->> 'blockNumber') ~ '^0x[0-9a-fA-F]{1,15}$' AND (entry ->> 'logIndex') ~ '^0x[0-9a-fA-F]{1,7}$'
    AND (entry ->> 'blockHash') ~ '^0x[0-9a-fA-F]{64}$' AND (entry ->> 'transactionHash') ~ '^0x[0-9a-fA-F]{64}$'
    AND (entry ->> 'address') ~ '^0x[0-9a-fA-F]{40}$' AND (entry ->> 'data') ~ '^0x([0-9a-fA-F]{2})*$'
    AND json_type(entry, '$.topics') = 'ARRAY'
    AND len([topic FOR topic IN (entry ->> '$.topics[*]') IF topic ~ '^0x[0-9a-fA-F]{64}$'])
        = json_array_length(entry, '$.topics')
