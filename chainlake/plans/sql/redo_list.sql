SELECT id, chain_id, number, hash,
    (SELECT count(*) FROM stored_transfers t
        WHERE t.chain_id = b.chain_id AND t.block_number = b.number AND t.is_canonical) AS saved_transfers,
    EXISTS (FROM canonical_blocks p
        WHERE p.chain_id = b.chain_id AND p.number >= b.number AND p.processed_at IS NOT NULL) AS skipped_by_restart
FROM canonical_blocks b
WHERE processed_at IS NULL
