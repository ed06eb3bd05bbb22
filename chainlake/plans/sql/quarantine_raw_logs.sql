SELECT seq, chain_id, reason, count(*) AS deliveries FROM inspected_logs WHERE reason IS NOT NULL GROUP BY ALL
