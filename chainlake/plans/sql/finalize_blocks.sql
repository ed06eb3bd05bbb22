SELECT id, chain_id, number, hash
FROM canonical_blocks JOIN tips USING (chain_id) LEFT JOIN chain_settings USING (chain_id)
WHERE status != 'FINALIZED' AND tip - coalesce(safe_depth, 12) >= greatest(number, 1)
