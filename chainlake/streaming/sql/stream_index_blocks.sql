SELECT chain_id, number, b.hash, b.parent_hash, make_timestamp(b.unix_time * 1000000) AS block_time,
    b.hash = c.hash AS is_canonical, b.hash = c.hash AND number <= tip - 12 AND tip - 12 > 0 AS is_final
FROM first_headers b JOIN current_headers c USING (chain_id, number) JOIN tips USING (chain_id)
