SELECT chain_id, number + 1 AS gap_start, lead(number) OVER upwards - 1 AS gap_end,
    lead(number) OVER upwards - number - 1 AS missing_count
FROM canonical_blocks
WINDOW upwards AS (PARTITION BY chain_id ORDER BY number)
QUALIFY missing_count > 0
