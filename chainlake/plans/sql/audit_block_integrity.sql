WITH checked AS (
    SELECT id, unnest([
        CASE WHEN is_canonical AND EXISTS (
            FROM canonical_blocks r WHERE r.chain_id = b.chain_id AND r.number = b.number AND r.id != b.id
        ) THEN 'rival_canonical' END,
        CASE WHEN is_canonical AND (
            SELECT bool_and(lower(p.hash) != lower(b.parent_hash)) FROM canonical_blocks p
            WHERE p.chain_id = b.chain_id AND p.number = b.number - 1
        ) THEN 'broken_link' END,
        CASE WHEN status = 'FINALIZED' AND NOT is_canonical THEN 'finalized_rolled_back' END,
        CASE WHEN is_canonical IS NULL THEN 'null_flag' END,
        CASE WHEN status IS NULL OR status NOT IN ('PENDING', 'FINALIZED') THEN 'bad_status' END
    ]) AS problem, chain_id, number
    FROM stored_blocks b
)
SELECT * FROM checked WHERE problem IS NOT NULL
