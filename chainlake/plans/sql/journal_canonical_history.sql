WITH cuts AS (
    SELECT DISTINCT * FROM store_calls WHERE op IN ('mark_reorged', 'delete_above')
),
saves AS (
    SELECT *, (SELECT min(c.seq) FROM cuts c
        WHERE c.chain_id = s.chain_id AND c.seq > s.seq AND c.height < s.height) AS to_seq
    FROM store_calls s
    WHERE op = 'save_block'
        AND height IS NOT NULL AND hash IS NOT NULL AND parent_hash IS NOT NULL AND block_time IS NOT NULL
)
SELECT s.chain_id, s.hash, s.height AS number, s.seq AS from_seq, s.called_at AS valid_from,
    to_seq, c.called_at AS valid_to, c.op AS ended_by
FROM saves s LEFT JOIN cuts c ON c.seq = to_seq
QUALIFY row_number() OVER (PARTITION BY s.chain_id, s.hash, s.height, to_seq ORDER BY s.seq) = 1
