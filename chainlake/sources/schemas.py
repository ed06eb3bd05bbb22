"""Explicit schemas for the input tables. Schemas are never inferred. Timestamps are UTC, without a time zone."""

SCHEMAS = {
    "chain_settings": """
        chain_id BIGINT, chain_name STRING, start_block BIGINT, ingestion_depth INT, safe_depth INT""",
    "watched_addresses": "address STRING, reason STRING, remark STRING",
    "raw_blocks": """
        seq BIGINT, chain_id BIGINT, number BIGINT, hash STRING, parent_hash STRING, unix_time BIGINT,
        received_at TIMESTAMP_NTZ""",
    "raw_logs": """
        seq BIGINT, chain_id BIGINT, block_number BIGINT, block_hash STRING, tx_hash STRING, log_index INT,
        address STRING, topics ARRAY<STRING>, data STRING, received_at TIMESTAMP_NTZ""",
    "rpc_responses": """
        response_id BIGINT, chain_id BIGINT, rpc_method STRING, asked_number BIGINT, body STRING,
        received_at TIMESTAMP_NTZ""",
    "stored_blocks": """
        id BIGINT, chain_id BIGINT, hash STRING, number BIGINT, parent_hash STRING, block_time TIMESTAMP_NTZ,
        processed_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, is_canonical BOOLEAN,
        reorg_detected_at TIMESTAMP_NTZ, status STRING""",
    "stored_transfers": """
        chain_id BIGINT, tx_hash STRING, log_index INT, block_number BIGINT, token_address STRING,
        from_address STRING, to_address STRING, value STRING, is_canonical BOOLEAN,
        reorg_detected_at TIMESTAMP_NTZ""",
    "store_calls": """
        seq BIGINT, chain_id BIGINT, called_at TIMESTAMP_NTZ, op STRING, height BIGINT, hash STRING,
        parent_hash STRING, block_time TIMESTAMP_NTZ, tx_hash STRING, log_index INT, token_address STRING,
        from_address STRING, to_address STRING, value STRING""",
    "tip_polls": """
        poll_id BIGINT, chain_id BIGINT, run_id BIGINT, polled_at TIMESTAMP_NTZ, poller STRING, tip BIGINT""",
    "run_events": """
        event_id BIGINT, chain_id BIGINT, run_id BIGINT, event_time TIMESTAMP_NTZ, kind STRING, height BIGINT,
        operation STRING, call_id BIGINT, attempt INT, duration_s DOUBLE, message STRING, sql_state STRING""",
    "read_requests": """
        request_id BIGINT, chain_id BIGINT, requested_at TIMESTAMP_NTZ, op STRING, block_id BIGINT,
        hash STRING, number BIGINT, to_number BIGINT, log_index INT, page_limit INT, page_offset INT""",
    "block_edits": """
        edit_id BIGINT, chain_id BIGINT, requested_at TIMESTAMP_NTZ, op STRING, block_id BIGINT, hash STRING,
        number BIGINT, parent_hash STRING, block_time TIMESTAMP_NTZ""",
}

# Keys list their most selective column first, because Spark's sorts compare the leading column fastest.
HEIGHT_KEY = ["number", "chain_id"]
BLOCK_KEY = ["number", "chain_id", "hash"]
TRANSFER_KEY = ["tx_hash", "log_index", "chain_id"]
TRANSFER_HEIGHT_KEY = ["block_number", "chain_id"]

TRANSFER_ADDRESSES = ["token_address", "from_address", "to_address"]
TRANSFER_COLUMNS = [
    "chain_id",
    "tx_hash",
    "log_index",
    "block_number",
    *TRANSFER_ADDRESSES,
    "value",
]
