WITH assessed AS (
    SELECT *, coalesce(is_canonical AND status != 'FINALIZED', false) AND EXISTS (
        FROM polls p
        WHERE p.chain_id = b.chain_id AND poller = 'finalizer' AND tip - safe_depth >= greatest(number, 1)
    ) AS newly_finalized
    FROM stored_blocks b
)
SELECT id, chain_id, number, if(newly_finalized, 'FINALIZED', status) AS status, newly_finalized FROM assessed
