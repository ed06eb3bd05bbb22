WITH arguments AS (
    SELECT seq, chain_id, op, unnest(map_entries(CASE
        WHEN op = 'save_block' THEN MAP {
            'height': height::VARCHAR, 'hash': hash, 'parent_hash': parent_hash, 'block_time': block_time::VARCHAR}
        WHEN op = 'save_transfer' THEN MAP {
            'height': height::VARCHAR, 'tx_hash': tx_hash, 'log_index': log_index::VARCHAR,
            'token_address': token_address, 'from_address': from_address, 'to_address': to_address, 'value': value}
        WHEN op IN ('mark_processed', 'mark_reorged', 'mark_finalized', 'delete_above')
            THEN MAP {'height': height::VARCHAR} END)) AS argument
    FROM store_calls
)
SELECT DISTINCT seq, argument.key AS column_name, chain_id, op, CASE
    WHEN argument.value IS NULL THEN 'null'
    WHEN argument.key IN ('hash', 'parent_hash') AND length(argument.value) > 66 THEN 'too_long'
    WHEN argument.key = 'value' AND argument.value !~ '^[0-9]+$' THEN 'not_numeric' END AS violation
FROM arguments
WHERE violation IS NOT NULL
