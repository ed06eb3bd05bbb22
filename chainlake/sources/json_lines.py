"""Landing tables in JSON Lines format: one object per line, with one field per column."""

from pyspark.sql import DataFrame, SparkSession

from chainlake.sources.schemas import SCHEMAS
from chainlake.sources.tables import stream_reader

# Corrupt record column: the raw text of a line that does not match the schema, or null for valid lines.
UNREADABLE = "unreadable"


def read_json_lines(
    spark: SparkSession, path: str, table: str, *, as_stream: bool = False
) -> DataFrame:
    """Read all files under `path` with the schema of `table`. A malformed line does not affect other records."""
    reader = stream_reader(spark) if as_stream else spark.read
    options = {
        "columnNameOfCorruptRecord": UNREADABLE,
        "allowSingleQuotes": False,
        "recursiveFileLookup": True,
    }
    # A glob pattern lets the stream start before the directory exists.
    return (
        reader.schema(f"{SCHEMAS[table]}, {UNREADABLE} STRING")
        .options(**options)
        .json(path + "/*" * as_stream)
    )


def append_json_lines(df: DataFrame, path: str) -> None:
    """Append rows as JSON Lines with microsecond timestamps. By default, Spark truncates them to milliseconds."""
    df.write.mode("append").option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).json(path)
