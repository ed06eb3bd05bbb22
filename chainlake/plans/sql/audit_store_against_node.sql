WITH checked AS (
    SELECT DISTINCT chain_id, number AS block_number, h.hash AS block_hash
    FROM current_headers h JOIN canonical_blocks b USING (chain_id, number)
    WHERE lower(b.hash) = h.hash AND processed_at IS NOT NULL
),
at_node AS (
    FROM transfer_logs SEMI JOIN checked USING (chain_id, block_number, block_hash)
    QUALIFY row_number() OVER (PARTITION BY chain_id, block_number, tx_hash, log_index ORDER BY seq) = 1
),
in_store AS (
    SELECT * REPLACE (lower(tx_hash) AS tx_hash)
    FROM lower_transfers SEMI JOIN checked USING (chain_id, block_number)
    WHERE is_canonical
)
SELECT DISTINCT chain_id, block_number, tx_hash, log_index, CASE
    WHEN s.value IS NULL THEN 'missing_in_store'
    WHEN n.value IS NULL THEN 'missing_at_node'
    WHEN (s.from_address, s.to_address, s.value) != (n.from_address, n.to_address, n.value)
        OR s.token_address NOT IN ('', n.token_address) THEN 'differs' END AS finding
FROM in_store s FULL JOIN at_node n USING (chain_id, block_number, tx_hash, log_index)
WHERE finding IS NOT NULL
