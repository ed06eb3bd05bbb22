"""Parse the node's JSON-RPC responses using explicit schemas."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    inline,
    lit,
    lower,
    max_by,
    when,
)

from chainlake.functions import hexes
from chainlake.functions.errors import is_retryable_node_error
from chainlake.functions.times import from_unix_seconds
from chainlake.sources.node import GET_BLOCK, GET_LOGS, GET_TIP

# The columns that identify an RPC call.
CALL_KEY = ["chain_id", "rpc_method", "asked_number"]
IS_RETRYABLE = "outcome IN ('retryable', 'no_answer', 'malformed')"
IS_LOG_ENTRY = "reason IS DISTINCT FROM 'no_logs'"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_ERROR_SCHEMA = "STRUCT<code VARIANT, message STRING>"
_HEADER_SCHEMA = (
    "STRUCT<number STRING, hash STRING, parentHash STRING, timestamp STRING>"
)
_LOGS_SCHEMA = """ARRAY<STRUCT<
    blockNumber STRING, blockHash STRING, transactionHash STRING, logIndex STRING, address STRING,
    topics ARRAY<STRING>, data STRING>>"""

# A random field name, so that no response body can forge it.
_SENTINEL_FIELD = f"seal_{uuid4().hex}"

# Maximum hex digits in a height, a block time and a log index, so that they do not overflow their types.
_HEIGHT_DIGITS = 15
_TIME_DIGITS = 9
_INDEX_DIGITS = 7


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response with its `outcome` and, for errors, its `error_code`."""
    columns = (
        "response_id",
        "chain_id",
        "rpc_method",
        "asked_number",
        "outcome",
        "error_code",
    )
    return _parse_responses(responses).select(*columns).distinct()


def call_outcomes(responses: DataFrame) -> DataFrame:
    """Return each response's `outcome`, with its error `message` or reported `tip`, if any. Supports streaming input."""
    is_unreadable = "outcome IN ('no_answer', 'malformed')"
    return _parse_responses(responses).select(
        "response_id",
        "chain_id",
        "rpc_method",
        "received_at",
        "outcome",
        expr(
            f"IF({is_unreadable}, 'no response that could be read', message) AS message"
        ),
        when(
            col("rpc_method") == GET_TIP, hexes.parse_quantity("result", _HEIGHT_DIGITS)
        ).alias("tip"),
    )


def get_latest_tips(responses: DataFrame) -> DataFrame:
    """Return the latest tip reported by each chain's node, as `number`."""
    polls = call_outcomes(responses.filter(f"rpc_method = '{GET_TIP}'")).filter(
        "tip IS NOT NULL"
    )
    return polls.groupBy("chain_id").agg(max_by("tip", "response_id").alias("number"))


def find_failed_calls(responses: DataFrame) -> DataFrame:
    """Return the per-height calls with no fully valid attempt, along with the last attempt's rejection reason."""
    height_responses = responses.filter("asked_number IS NOT NULL")
    attempt_counts = height_responses.groupBy(*CALL_KEY).agg(
        expr("count(DISTINCT response_id) AS try_count")
    )
    headers, logs = (
        parse(height_responses).select(*CALL_KEY, "response_id", "reason")
        for parse in (parse_headers, parse_logs)
    )
    return (
        headers.union(logs)
        .filter("reason IS NOT NULL")
        .groupBy(*CALL_KEY)
        .agg(
            expr("count(DISTINCT response_id) AS try_count"),
            expr("max_by(reason, response_id) AS last_reason"),
        )
        .join(attempt_counts, [*CALL_KEY, "try_count"], "left_semi")
    )


def parse_tips(responses: DataFrame) -> DataFrame:
    """Return one row per tip response, with a rejection `reason` if it is invalid."""
    tip_responses = _parse_responses(_get_method_responses(responses, GET_TIP))
    parsed = tip_responses.withColumn(
        "tip", hexes.parse_quantity("result", _HEIGHT_DIGITS)
    )
    return _with_rejection_reason(
        parsed, expr("IF(tip IS NULL, 'bad_result', NULL)"), "tip"
    )


def parse_headers(responses: DataFrame, is_distinct: bool = False) -> DataFrame:
    """Return one row per block response, with a rejection `reason` if it is invalid."""
    block_responses = _parse_responses(
        _get_method_responses(responses, GET_BLOCK, is_distinct), _HEADER_SCHEMA
    )
    parsed = block_responses.select("*", "result.*").withColumns(
        {
            "number": hexes.parse_quantity("number", _HEIGHT_DIGITS),
            "unix_time": hexes.parse_quantity("timestamp", _TIME_DIGITS),
        }
    )
    has_numeric_fields = expr("number IS NOT NULL AND unix_time IS NOT NULL")
    is_valid = has_numeric_fields & hexes.is_word("hash") & hexes.is_word("parentHash")
    return _with_rejection_reason(
        parsed,
        when(~is_valid, "bad_result"),
        "number",
        lower("hash").alias("hash"),
        lower("parentHash").alias("parent_hash"),
        "unix_time",
        from_unix_seconds("unix_time").alias("block_time"),
    )


def parse_logs(responses: DataFrame) -> DataFrame:
    """Return one row per entry of each logs response, with a rejection `reason` if the entry is invalid.

    A response that is invalid as a whole produces one row with a `reason` and a null `position`.
    """
    return parse_log_entries(responses).filter(IS_LOG_ENTRY)


def parse_log_entries(responses: DataFrame, is_distinct: bool = False) -> DataFrame:
    """Return the same rows as `parse_logs`, plus a row with the reason 'no_logs' for each empty array."""
    entries = (
        _parse_responses(
            _get_method_responses(responses, GET_LOGS, is_distinct), _LOGS_SCHEMA
        )
        .withColumn("outcome", expr("IF(array_size(result) = 0, 'no_logs', outcome)"))
        .withColumn("body", expr("IF(result IS NULL, body, NULL)"))
        .selectExpr("*", "posexplode_outer(result) AS (position, entry)")
        .withColumn("body", expr("coalesce(body, string(entry))"))
    )
    parsed = entries.select("*", "entry.*").withColumns(
        {
            "block_number": hexes.parse_quantity("blockNumber", _HEIGHT_DIGITS),
            "log_index": hexes.parse_quantity("logIndex", _INDEX_DIGITS).cast("int"),
        }
    )
    is_valid = (
        expr("block_number IS NOT NULL AND log_index IS NOT NULL")
        & hexes.is_word("blockHash")
        & hexes.is_word("transactionHash")
        & hexes.is_address("address")
        & hexes.is_word_array("topics")
        & hexes.is_data("data")
    )
    return _with_rejection_reason(
        parsed,
        when(expr("position IS NULL"), "bad_result").when(~is_valid, "bad_entry"),
        "position",
        "block_number",
        lower("blockHash").alias("block_hash"),
        lower("transactionHash").alias("tx_hash"),
        "log_index",
        lower("address").alias("address"),
        expr("transform(topics, topic -> lower(topic)) AS topics"),
        lower("data").alias("data"),
    )


def get_complete_blocks(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the headers whose logs were also received, and all valid logs.

    A header and its logs come from separate calls. If the logs reference a different block hash, a reorg occurred
    between the calls, and the header is excluded so that it is fetched again.
    """
    join_keys = ["asked_number", "chain_id"]
    entries = parse_logs(responses)
    logs = entries.filter("reason IS NULL")
    log_responses = classify_responses(responses).filter(
        f"rpc_method = '{GET_LOGS}' AND outcome = 'ok'"
    )
    log_responses = log_responses.join(
        entries.filter("position IS NULL"), "response_id", "left_anti"
    )
    headers = (
        parse_headers(responses)
        .filter("reason IS NULL")
        .join(log_responses, join_keys, "left_semi")
    )
    mismatched = headers.join(
        logs.select(*join_keys, "block_hash").distinct(), join_keys
    ).filter("block_hash != hash")
    return headers.join(mismatched, join_keys, "left_anti"), logs


def union_header_feeds(raw_blocks: DataFrame, parsed_headers: DataFrame) -> DataFrame:
    """Append parsed headers to the raw feed. `seq` becomes a struct that sorts them after all raw rows."""
    return _union_feeds(raw_blocks, parsed_headers.withColumn("position", lit(0)))


def union_log_feeds(raw_logs: DataFrame, parsed_logs: DataFrame) -> DataFrame:
    """Append parsed logs to the raw feed, sequenced by `response_id` and then `position`."""
    return _union_feeds(raw_logs, parsed_logs)


def _union_feeds(raw: DataFrame, parsed: DataFrame) -> DataFrame:
    raw_feed = raw.withColumn(
        "seq", expr("struct(false AS is_answer, seq AS id, 0 AS position)")
    )
    rpc_feed = parsed.withColumn(
        "seq", expr("struct(true AS is_answer, response_id AS id, position)")
    )
    return raw_feed.unionByName(rpc_feed, allowMissingColumns=True).select(*raw.columns)


def _get_method_responses(
    responses: DataFrame, method: str, is_distinct: bool = False
) -> DataFrame:
    """Return the responses for `method`, deduplicated before they are parsed and exploded.

    Streaming input is not deduplicated, since that would keep every body in state. Set `is_distinct` for input
    that is already deduplicated, to avoid shuffling the bodies.
    """
    filtered = responses.filter(col("rpc_method") == method)
    return filtered if is_distinct or filtered.isStreaming else filtered.distinct()


def _parse_responses(responses: DataFrame, result_type: str = "STRING") -> DataFrame:
    """Add `outcome`, `error_code`, `message` and, if the outcome is 'ok', `result` (null on a type mismatch).

    A single field of the wrong type fails the typed parse of the whole body. Only those bodies are parsed again:
    first with string fields to detect which are present, then field by field to recover the valid values.
    """
    typed = _with_parsed_json(
        responses, "typed", "body", f"result {result_type}, error {_ERROR_SCHEMA}"
    )
    untyped = _with_parsed_json(
        typed, "untyped", "IF(typed IS NULL, body, NULL)", "result STRING, error STRING"
    )
    fallback_body = "IF(untyped IS NULL, NULL, body)"
    with_error = untyped.selectExpr(
        "*",
        f"coalesce(typed.error, from_json({fallback_body}, 'error {_ERROR_SCHEMA}').error) AS error",
    )
    outcome = (
        when(expr("body IS NULL"), "no_answer")
        .when(expr("typed IS NULL AND untyped IS NULL"), "malformed")
        .when(is_retryable_node_error("error.message"), "retryable")
        .when(expr("typed.error IS NOT NULL OR untyped.error IS NOT NULL"), "fatal")
        .when(expr("typed.result IS NULL AND untyped.result IS NULL"), "empty")
        .otherwise("ok")
    )
    fallback_result = f"try_cast(from_json({fallback_body}, 'result VARIANT').result AS {result_type})"
    return with_error.withColumn("outcome", outcome).selectExpr(
        *responses.columns,
        "outcome",
        "IF(schema_of_variant(error.code) = 'BIGINT', bigint(error.code), NULL) AS error_code",
        "error.message AS message",
        f"IF(outcome = 'ok', coalesce(typed.result, {fallback_result}), NULL) AS result",
    )


def _with_parsed_json(
    df: DataFrame, output_col: str, body_expr: str, fields_ddl: str
) -> DataFrame:
    """Add the parsed body as a struct, or null unless it is a single complete JSON object matching `fields_ddl`.

    The parser stops after the first value, so the body is wrapped in an array, where trailing content fails the
    parse. A body could close that array early, but cannot forge the sentinel element that must follow it.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        expr(body_expr),
        lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    envelope_schema = f"{_SENTINEL_FIELD} ARRAY<STRUCT<{fields_ddl}, {_SENTINEL_FIELD} BOOLEAN>>, broken STRING"
    # Unlike a projection, a generator prevents Spark from re-parsing the JSON for each reference.
    parsed = df.select(
        "*", inline(array(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)))
    )
    is_valid = f"broken IS NULL AND array_size({_SENTINEL_FIELD}) = 2 AND get({_SENTINEL_FIELD}, 1).{_SENTINEL_FIELD}"
    return parsed.selectExpr(
        *df.columns, f"IF({is_valid}, get({_SENTINEL_FIELD}, 0), NULL) AS {output_col}"
    )


def _with_rejection_reason(
    parsed: DataFrame, validation_error: Column, *columns: Column | str
) -> DataFrame:
    """Add each row's rejection `reason`, keeping `body` only for rejected rows."""
    validated = parsed.withColumn(
        "reason", coalesce(expr("IF(outcome = 'ok', NULL, outcome)"), validation_error)
    )
    rejected_body = expr("IF(reason IS NULL, NULL, body) AS body")
    return validated.select(
        "response_id", *CALL_KEY, "received_at", *columns, "reason", rejected_body
    )
