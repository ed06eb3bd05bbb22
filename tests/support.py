"""Test helpers for writing input tables, running jobs and comparing results."""

import contextlib
import io
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from chainlake.operators import graph, reorgs
from chainlake.primitives import contraction, quadrant, ranges, running
from chainlake.sources import layout
from chainlake.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "ARRAY<STRING>": pa.list_(pa.string()),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


@dataclass(frozen=True)
class Dataset:
    """A directory of Parquet input tables."""

    folder: Path

    @classmethod
    def create(cls, folder: Path, **tables: list[dict]) -> "Dataset":
        """Write all input tables. Omitted tables are empty, and missing columns are null."""
        dataset = cls(folder)
        dataset.land(**{name: tables.get(name, []) for name in SCHEMAS})
        return dataset

    @property
    def path(self) -> str:
        return str(self.folder)

    def land(self, **tables: list[dict]) -> None:
        """Append one file to each given table atomically, so a running stream never reads a partial file."""
        for name, rows in tables.items():
            columns = (column.split() for column in SCHEMAS[name].split(","))
            schema = pa.schema(
                (column, _ARROW_TYPES[dtype]) for column, dtype in columns
            )
            temp_file = self.folder / f"{name}.parquet" / f".{uuid4().hex}"
            temp_file.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(pa.Table.from_pylist(rows, schema), temp_file)
            temp_file.rename(temp_file.with_name(f"{temp_file.name[1:]}.parquet"))

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def query(self, statement: str) -> list[dict]:
        """Run a SQL statement in DuckDB, with each table registered as a view."""
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.register(
                    name, pq.read_table(self.folder / f"{name}.parquet")
                )
            cursor = connection.execute(statement)
            column_names = [column[0] for column in cursor.description]
            return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def lower_task_thresholds(monkeypatch: pytest.MonkeyPatch) -> None:
    """Make small inputs exercise the large-input code paths: hot keys, and many grid cells, chunks and salts."""
    monkeypatch.setattr(quadrant, "POINTS_PER_TASK", 150)
    monkeypatch.setattr(contraction, "CHUNK_ROWS", 12)
    monkeypatch.setattr(running, "HOT_KEY_ROWS", 8)
    monkeypatch.setattr(ranges, "REQUESTS_PER_SALT", 2)
    monkeypatch.setattr(reorgs, "SEQ_TILE_BITS", 15)
    monkeypatch.setattr(graph, "LINKS_PER_SALT", 3)


def shrink_buckets(monkeypatch: pytest.MonkeyPatch, heights: int) -> None:
    """Reduce the bucket size so that short chains span many partitions."""
    monkeypatch.setattr(layout, "HEIGHTS_PER_BUCKET", heights)


def run_selected(
    request: pytest.FixtureRequest, action: Callable[[str], object]
) -> dict[str, Future]:
    """Run `action` for the `name` of each selected test using the calling fixture. Small jobs run well concurrently."""
    # Limit to the requesting module, since another may have a fixture or parameter with the same name.
    module_tests = (item for item in request.session.items if item.path == request.path)
    matching_tests = (
        item for item in module_tests if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(action, name)
            for name in sorted(
                {item.callspec.params["name"] for item in matching_tests}
            )
        }


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert that rows match on all columns of `actual_df`, ignoring row order and floating-point rounding."""

    def project_and_sort(rows: Iterable[Mapping]) -> list[dict]:
        projected = [{name: row[name] for name in columns} for row in rows]
        return sorted(
            projected,
            key=lambda row: repr(
                [value for name, value in row.items() if name not in double_cols]
            ),
        )

    columns = actual_df.columns
    double_cols = {name for name, dtype in actual_df.dtypes if dtype == "double"}
    actual_rows = project_and_sort(collect_rows(actual_df))
    expected_rows = project_and_sort(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        approx_values = {
            name: pytest.approx(expected_row[name], rel=1e-9, abs=1e-12)
            for name in double_cols
            if expected_row[name] is not None
        }
        assert (
            actual_row == expected_row | approx_values
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"
