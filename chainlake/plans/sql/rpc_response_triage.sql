SELECT response_id, chain_id, rpc_method, asked_number,
    CASE WHEN body IS NULL THEN 'no_answer'
        WHEN answer IS NULL THEN 'malformed'
        WHEN regexp_matches(
            answer ->> '$.error.message',
            'timeout|context deadline|429|504|header not found|no response|connection reset by peer'
        ) THEN 'retryable'
        WHEN (answer ->> 'error') IS NOT NULL THEN 'fatal'
        WHEN (answer ->> 'result') IS NULL THEN 'empty'
        ELSE 'ok' END AS outcome,
    CASE WHEN json_type(answer, '$.error.code') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(answer ->> '$.error.code' AS BIGINT) END AS error_code
FROM answers
