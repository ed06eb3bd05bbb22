SELECT lower(address) AS address, count(*) AS estimated_count, (SELECT count(address) FROM raw_logs) AS total_count
FROM raw_logs
WHERE address IS NOT NULL
GROUP BY lower(address)
HAVING 200 * count(*) >= (SELECT count(address) FROM raw_logs)
