"""Passage deduplication using sliding windows of consecutive lines.

Only 128-bit window hashes are shuffled to find duplicates. The duplicate line ranges are merged into spans, joined
back to their documents and removed from the text.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from chainlake.llm.documents import nest_documents, document_key, unnest_documents
from chainlake.sources.scratch import materialize, materialize_lookup


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from `text` every line covered by a duplicate of an earlier window of `window_lines` lines.

    Lines are split on line feeds and compared after trimming ASCII whitespace. Blank lines do not count toward a
    window and are removed only when they fall inside a duplicate. Occurrences are ordered by `doc_id` (nulls last),
    then by line number, so duplicates within a document are also removed. The first occurrence of each distinct
    line is always kept.

    Adds `n_lines` (before removal), `removed_lines`, and `removed_spans` with the zero-based `first` and `last` line
    of each span. Null text stays null and has no lines; text shorter than one window is unchanged. Rows with the
    same ID and text are treated as one document and get the same result. Other rows that share an ID are ordered by
    text hash. Empty input gives empty output.
    Text is never truncated. Input columns with the added names are overwritten, and all others are preserved.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    duplicate_spans = materialize_lookup(
        _merge_spans(_find_duplicate_windows(_windows(docs, window_lines)))
    )
    df = nest_documents(docs, document=document_key()).join(
        duplicate_spans, "document", "left"
    )
    df = df.selectExpr(
        "doc", r"split(doc.text, '\n') AS lines", "coalesce(spans, array()) AS spans"
    )
    retained_lines_expr = """flatten(zip_with(
        concat(array(-1), spans.last), concat(spans.first, array(size(lines))),
        (before, after) -> slice(lines, before + 2, after - before - 1)))"""
    return unnest_documents(
        df,
        text=expr(
            rf"IF(size(spans) = 0, doc.text, array_join({retained_lines_expr}, '\n'))"
        ),
        n_lines=expr("IF(doc.text != '', size(lines), 0)"),
        removed_lines=expr(
            "aggregate(spans, 0, (total, span) -> total + span.last - span.first + 1)"
        ),
        removed_spans=col("spans"),
    )


def _windows(docs: DataFrame, width: int) -> DataFrame:
    """Return one row per window with its hash (`high`, `low`), `document`, and `first` and `last` line numbers."""
    numbered_lines_expr = r"""filter(
        transform(split(text, '\n'), (line, number) -> struct(number, btrim(line, ' \t\013\014\r') AS content)),
        line -> line.content != '')"""
    hash_args = ", ".join(f"lines[at + {offset}].content" for offset in range(width))
    windows_expr = f"""inline(transform(array_repeat(0, size(lines) - {width - 1}), (_, at) -> struct(
        xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low,
        lines[at].number AS first, lines[at + {width - 1}].number AS last)))"""
    lines = docs.select(
        document_key().alias("document"), expr(numbered_lines_expr).alias("lines")
    )
    return materialize(lines.selectExpr("document", windows_expr))


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return every occurrence of each window except the first.

    Hot keys are handled by map-side aggregation in the groupBy and by Spark's skew handling in the join.
    """
    duplicate_hashes = (
        windows.groupBy("high", "low")
        .agg(
            expr("min(struct(document, first)) AS earliest"),
            count("*").alias("occurrences"),
        )
        .filter("occurrences > 1")
    )
    return windows.join(materialize_lookup(duplicate_hashes), ["high", "low"]).filter(
        "struct(document, first) > earliest"
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent line ranges into `spans`."""
    ranges = occurrences.groupBy("document").agg(
        expr("sort_array(collect_set(struct(first, last))) AS covered")
    )
    starts_expr = "filter(covered, (own, at) -> coalesce(own.first > get(covered, at - 1).last + 1, true))"
    ends_expr = "filter(covered, (own, at) -> coalesce(own.last < get(covered, at + 1).first - 1, true))"
    spans_expr = f"zip_with({starts_expr}, {ends_expr}, (head, tail) -> struct(head.first AS first, tail.last AS last))"
    return ranges.selectExpr("document", f"{spans_expr} AS spans")
