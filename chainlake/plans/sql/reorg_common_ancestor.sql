WITH walk AS (
    SELECT chain_id, max(number) AS stored_top, unnest(range(1002)) AS steps FROM canonical_blocks GROUP BY chain_id
),
endings AS (
    SELECT w.*, h.hash, CASE
        WHEN stored_top - steps < 0 THEN 'no_ancestor'
        WHEN steps = 1001 THEN 'too_deep'
        WHEN h.hash IS NULL THEN 'header_missing'
        WHEN b.hash IS NULL THEN 'block_missing'
        WHEN lower(b.hash) = h.hash THEN 'found' END AS outcome
    FROM walk w
    LEFT JOIN current_headers h ON h.chain_id = w.chain_id AND h.number = stored_top - steps
    LEFT JOIN canonical_blocks b ON b.chain_id = w.chain_id AND b.number = stored_top - steps
)
SELECT chain_id, stored_top, outcome, if(outcome = 'found', stored_top - steps, NULL) AS ancestor,
    if(outcome = 'found', hash, NULL) AS ancestor_hash, if(outcome = 'found', steps, NULL) AS heights_to_roll_back
FROM endings
WHERE outcome IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY chain_id ORDER BY steps) = 1
