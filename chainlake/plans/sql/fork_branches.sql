WITH RECURSIVE losing AS (
    FROM first_headers ANTI JOIN current_headers USING (chain_id, number, hash)
),
members AS (
    SELECT chain_id, number AS root_number, hash AS root_hash, number, hash
    FROM losing b
    WHERE NOT EXISTS (
        FROM losing p WHERE p.chain_id = b.chain_id AND p.number = b.number - 1 AND p.hash = b.parent_hash)
    UNION ALL
    SELECT m.chain_id, root_number, root_hash, c.number, c.hash
    FROM members m JOIN losing c ON c.chain_id = m.chain_id AND c.number = m.number + 1 AND c.parent_hash = m.hash
),
described AS (
    SELECT m.*, received_at, NOT EXISTS (
        FROM losing c WHERE c.chain_id = m.chain_id AND c.number = m.number + 1 AND c.parent_hash = m.hash) AS is_leaf
    FROM members m JOIN headers USING (chain_id, number, hash)
)
SELECT chain_id, root_number, root_hash, count(DISTINCT (number, hash)) AS block_count,
    max(number) - root_number + 1 AS length, count(DISTINCT (number, hash)) FILTER (is_leaf) AS leaf_count,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM described
GROUP BY chain_id, root_number, root_hash
