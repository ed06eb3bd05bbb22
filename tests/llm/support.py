"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import Dataset

# Column names the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "doc document key size label lines spans chunk node locator digest range turn evidence slots row first odd.name"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 2
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, with extra columns to expose name collisions."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(table).repartition(num_partitions)
    return docs.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    syllables = "ba de ki lo mu na pe ri so tu va ze".split()
    return [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 2, 3])))
        for _ in range(count)
    ]


def fold(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def query(dataset: Dataset, sql: str) -> list[dict]:
    """Run a SQL query in DuckDB with the corpus tables registered as views."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "conversations"):
            connection.register(name, pq.read_table(dataset.folder / f"{name}.parquet"))
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]
