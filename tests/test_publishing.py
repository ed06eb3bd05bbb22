"""Tests that incremental publishing produces plain Parquet that matches the source, with no duplicate rows."""

import random
import re

from pyspark.sql.functions import col

from chainlake.plans import publishing
from chainlake.sources.store import Store
from chainlake.sql_specs import load_specs
from tests.dirty_data import stored_block
from tests.support import Dataset, assert_rows_equal


def published_paths(store: Store, table_name: str) -> dict[tuple[int, int], str]:
    manifest = store.read(publishing.PUBLISHED_MANIFEST).filter(
        col("table_name") == table_name
    )
    return {(row.chain_id, row.bucket): row.path for row in manifest.collect()}


def test_publish_rewrites_only_changed_buckets(spark, tmp_path):
    first, second, store, paths = (
        stored_block(1, 1),
        stored_block(2, 20_000),
        Store(spark),
        {},
    )
    null_processed_at, null_created_at = (
        first | {column: None} for column in ("processed_at", "created_at")
    )
    steps = [
        ([first], {0}),
        ([first, second], {2}),
        ([first, second | {"status": "FINALIZED"}], {2}),
        ([null_processed_at], {0}),
        ([null_created_at], {0}),
        ([], set()),
        ([second], {2}),
    ]
    for step, (blocks, rewritten_buckets) in enumerate(steps):
        data = Dataset.create(tmp_path / str(step), stored_blocks=blocks)
        assert publishing.publish_height_buckets(
            spark, data.path, store.root
        ).count() == len(blocks)
        previous_paths, paths = paths, published_paths(store, "blocks")
        assert {
            bucket for (_, bucket), path in paths.items() - previous_paths.items()
        } == rewritten_buckets
        assert_rows_equal(
            (
                spark.read.parquet(*paths.values())
                if paths
                else store.read(publishing.PUBLISHED_BLOCKS)
            ),
            blocks,
        )
