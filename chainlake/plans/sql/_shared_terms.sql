-- Terms that the statements beside this file, and those of the streaming jobs, have in common.
WITH
headers AS (
    SELECT DISTINCT * REPLACE (lower(hash) AS hash, lower(parent_hash) AS parent_hash) FROM raw_blocks
),
current_headers AS (
    SELECT * FROM headers QUALIFY seq = max(seq) OVER (PARTITION BY chain_id, number)
),
first_headers AS (
    SELECT * FROM headers QUALIFY seq = min(seq) OVER (PARTITION BY chain_id, number, hash)
),
tips AS (
    SELECT chain_id, max(number) AS tip FROM raw_blocks GROUP BY chain_id
),
inspected_logs AS (
    SELECT *, CASE
        WHEN block_number IS NULL OR block_hash IS NULL OR log_index IS NULL THEN 'pending'
        WHEN tx_hash IS NULL OR address IS NULL OR topics IS NULL OR data IS NULL THEN 'missing_field'
        WHEN block_hash !~ '^0x[0-9a-fA-F]{64}$' OR tx_hash !~ '^0x[0-9a-fA-F]{64}$' THEN 'bad_hash'
        WHEN address !~ '^0x[0-9a-fA-F]{40}$' THEN 'bad_address'
        WHEN len([topic FOR topic IN topics IF topic ~ '^0x[0-9a-fA-F]{64}$']) < len(topics) THEN 'bad_topic'
        WHEN data !~ '^0x([0-9a-fA-F]{2})*$' THEN 'bad_data' END AS reason
    FROM raw_logs
),
good_logs AS (
    SELECT seq, chain_id, block_number, lower(block_hash) AS block_hash, lower(tx_hash) AS tx_hash, log_index,
        lower(address) AS address, [lower(topic) FOR topic IN topics] AS topics, lower(data) AS data, received_at,
        lower(topics[1]) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef' AS has_signature
    FROM inspected_logs
    WHERE reason IS NULL
),
transfer_logs AS NOT MATERIALIZED (
    SELECT seq, chain_id, block_number, block_hash, tx_hash, log_index, received_at, address AS token_address,
        '0x' || right(topics[2], 40) AS from_address, '0x' || right(topics[3], 40) AS to_address,
        CASE WHEN length(ltrim(data[3:], '0')) < 32 THEN ('0x0' || ltrim(data[3:], '0'))::UHUGEINT::VARCHAR
            ELSE list_reduce(
                string_split(unhex(data[3:])::BIT::VARCHAR, '')::BIGNUM[],
                lambda total, digit: total + total + digit)::VARCHAR
            END AS value
    FROM good_logs
    WHERE has_signature AND len(topics) = 3
),
answers AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END::JSON AS answer
    FROM rpc_responses
),
results AS (
    SELECT *, answer -> 'result' AS result FROM answers WHERE (answer ->> 'error') IS NULL
),
canonical_blocks AS (
    SELECT * FROM stored_blocks WHERE is_canonical
),
block_days AS (
    SELECT chain_id, number AS block_number, arg_max(block_time, id)::DATE AS day
    FROM canonical_blocks
    GROUP BY ALL
),
lower_transfers AS (
    SELECT * REPLACE (
        lower(token_address) AS token_address, lower(from_address) AS from_address, lower(to_address) AS to_address)
    FROM stored_transfers
),
payments AS (
    SELECT *, TRY_CAST(value AS BIGNUM) AS amount
    FROM lower_transfers
    WHERE is_canonical AND token_address != '' AND value ~ '^[0-9]{1,78}$'
),
postings AS (
    SELECT *, to_address AS account, amount AS credit, 0::BIGNUM AS debit FROM payments
    UNION ALL
    SELECT *, from_address, 0::BIGNUM, amount FROM payments
),
logged_events AS (
    SELECT DISTINCT *, coalesce(regexp_matches(
        message, 'timeout|context deadline|429|504|header not found|no response|connection reset by peer'
    ), false) AS is_transient
    FROM run_events
),
polls AS (
    SELECT DISTINCT tip_polls.*, coalesce(safe_depth, 12)::BIGINT AS safe_depth
    FROM tip_polls LEFT JOIN chain_settings USING (chain_id)
),
current_logs AS (
    SELECT l.*
    FROM good_logs l
    JOIN current_headers h ON (h.chain_id, h.number, h.hash) = (l.chain_id, l.block_number, l.block_hash)
)
