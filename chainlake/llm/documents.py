"""Helpers for passing documents through joins without column name collisions, and for summarizing samples."""

from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

Summary = TypeVar("Summary")


def nest_documents(docs_df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each document in a `doc` struct, alongside working `columns` derived from the document's columns."""
    return docs_df.select(
        struct("*").alias("doc"),
        *(column.alias(name) for name, column in columns.items())
    )


def unnest_documents(nested_df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `doc` struct, adding `columns` and overwriting any fields with the same names."""
    doc = col("doc")
    for name, column in columns.items():
        doc = doc.withField(name, column)
    return nested_df.select(doc.alias("doc")).select("doc.*")


def document_key() -> Column:
    """Return a non-null key that distinguishes documents even with duplicate or null ids. Sorts by id, nulls last."""
    return expr(
        "named_struct('lacks_id', doc_id IS NULL, 'doc_id', doc_id, 'text_hash', xxhash64(text))"
    )


def summarize_locally(
    sample_df: DataFrame, summarize: Callable[[pa.Table], Summary]
) -> Summary:
    """Collect a bounded sample to the driver, summarize it, and release unused Arrow memory to the OS."""
    summary = summarize(sample_df.toArrow())
    pa.default_memory_pool().release_unused()
    return summary
