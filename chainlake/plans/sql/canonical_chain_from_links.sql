WITH RECURSIVE walk AS (
    SELECT h.chain_id, number, hash FROM current_headers h JOIN tips t ON t.chain_id = h.chain_id AND number = tip
    UNION ALL
    SELECT p.chain_id, p.number, p.hash
    FROM walk JOIN first_headers b USING (chain_id, number, hash)
    JOIN first_headers p ON p.chain_id = b.chain_id AND p.number = b.number - 1 AND p.hash = b.parent_hash
)
SELECT chain_id, number, b.hash, parent_hash,
    CASE WHEN w.hash = b.hash THEN 'canonical' WHEN w.hash != b.hash THEN 'orphaned' ELSE 'unreached' END AS state,
    if(w.hash = b.hash, tip - number, NULL) AS confirmations
FROM first_headers b JOIN tips USING (chain_id) LEFT JOIN walk w USING (chain_id, number)
