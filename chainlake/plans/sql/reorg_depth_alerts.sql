WITH RECURSIVE known AS (
    SELECT *, lead(seq, 1, 9223372036854775807) OVER (PARTITION BY chain_id, number ORDER BY seq) AS until
    FROM headers
),
walk AS (
    SELECT h.seq, h.chain_id, h.number, k.number AS height, h.parent_hash AS linked, false AS agrees
    FROM headers h
    JOIN known k ON k.chain_id = h.chain_id AND k.number = h.number - 1 AND h.seq BETWEEN k.seq AND k.until
    WHERE k.hash != h.parent_hash
    UNION ALL
    SELECT w.seq, w.chain_id, w.number, k.number, b.parent_hash, k.hash = b.parent_hash
    FROM walk w
    JOIN first_headers b ON b.chain_id = w.chain_id AND b.number = w.height AND b.hash = w.linked
    JOIN known k ON k.chain_id = w.chain_id AND k.number = w.height - 1 AND w.seq BETWEEN k.seq AND k.until
    WHERE NOT agrees AND w.number - w.height < 1001
)
SELECT seq, chain_id, number, max(height) FILTER (agrees) AS ancestor, number - ancestor AS depth, depth > 3 AS is_deep
FROM walk
GROUP BY seq, chain_id, number
