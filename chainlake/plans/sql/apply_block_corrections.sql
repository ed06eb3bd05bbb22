WITH counting AS (
    SELECT e.*
    FROM block_edits e JOIN stored_blocks b ON b.chain_id = e.chain_id AND b.id = e.block_id
    WHERE op = 'update' AND e.number IS NOT NULL AND e.block_time IS NOT NULL
        AND length(e.hash) <= 66 AND length(e.parent_hash) <= 66
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY block_id)
),
assessed AS (
    SELECT *, coalesce(
        (SELECT bool_or(b.id != e.block_id) FROM stored_blocks b
            WHERE b.chain_id = e.chain_id AND b.hash = e.hash AND b.number = e.number),
        edit_id > min(edit_id) OVER (PARTITION BY chain_id, hash, number)) AS is_refused
    FROM counting e
)
SELECT id, b.chain_id,
    if(NOT is_refused, e.hash, b.hash) AS hash, if(NOT is_refused, e.number, b.number) AS number,
    if(NOT is_refused, e.parent_hash, b.parent_hash) AS parent_hash,
    if(NOT is_refused, e.block_time, b.block_time) AS block_time,
    CASE WHEN is_refused THEN 'refused' WHEN NOT is_refused THEN 'updated' ELSE 'untouched' END AS outcome, edit_id
FROM stored_blocks b LEFT JOIN assessed e ON e.block_id = b.id
