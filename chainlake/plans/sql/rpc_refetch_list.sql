WITH assessed AS (
    SELECT t.*, CASE
        WHEN outcome != 'ok' THEN outcome
        WHEN t.rpc_method = 'eth_getBlockByNumber'
            THEN if(response_id IN (SELECT response_id FROM ({ingest_rpc_blocks})), NULL, 'bad_result')
        WHEN json_type(result) != 'ARRAY' THEN 'bad_result'
        WHEN json_array_length(result) > coalesce(landed, 0) THEN 'bad_entry' END AS reason
    FROM ({rpc_response_triage}) t
    LEFT JOIN results USING (response_id)
    LEFT JOIN (SELECT response_id, count(*) AS landed FROM ({ingest_rpc_logs}) GROUP BY ALL) USING (response_id)
)
SELECT chain_id, rpc_method, asked_number, count(*) AS try_count, arg_max(reason, response_id) AS last_reason
FROM assessed
WHERE asked_number IS NOT NULL AND rpc_method IN ('eth_getBlockByNumber', 'eth_getLogs')
GROUP BY ALL
HAVING count(reason) = count(*)
