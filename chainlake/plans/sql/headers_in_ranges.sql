SELECT request_id, h.number, chain_id, h.hash, parent_hash, unix_time
FROM read_requests r JOIN current_headers h USING (chain_id)
WHERE op = 'logs_in_range' AND h.number BETWEEN r.number AND to_number
