WITH deposits AS (
    SELECT *, EXISTS (FROM canonical_blocks b
        WHERE b.chain_id = p.chain_id AND b.number = p.block_number AND status = 'FINALIZED') AS is_final
    FROM payments p
    WHERE to_address IN (SELECT lower(address) FROM watched_addresses WHERE reason = 'deposit')
)
SELECT chain_id, to_address AS deposit_address, token_address,
    count(*) FILTER (is_final) AS final_count, coalesce((sum(amount) FILTER (is_final))::VARCHAR, '0') AS final_value,
    count(*) FILTER (NOT is_final) AS pending_count,
    coalesce((sum(amount) FILTER (NOT is_final))::VARCHAR, '0') AS pending_value
FROM deposits
GROUP BY ALL
