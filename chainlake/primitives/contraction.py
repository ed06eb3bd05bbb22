"""Graph traversal to arbitrary depth using graph contraction.

Each task contracts the paths within fixed-size chunks. This leaves a much smaller graph of chunk boundary nodes,
which is solved recursively. Memory per task is bounded regardless of the graph's shape. A path of a billion nodes
needs two recursion levels, whereas one join per hop or per pointer-doubling step would need dozens of shuffles.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit

from chainlake.primitives.keyed import allow_skew_join
from chainlake.sources.scratch import materialize

CHUNK_ROWS = 250_000


def with_tree_roots(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a `root` column to a forest by following the `parent` links from each `node`.

    Both columns are strings, and a root's parent matches no node. Sorting by `order` should co-locate related nodes.
    """
    return _resolve_roots(nodes.withColumn("root", col("node")), order, None).select(
        *nodes.columns, "root"
    )


def mark_ancestors(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Propagate `is_marked` from marked nodes to all their ancestors. See `with_tree_roots` for the input format."""
    return _resolve_marks(nodes.withColumn("root", lit("")), order, None).select(
        *nodes.columns
    )


def connected_components(edges: DataFrame, count: int | None = None) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with the minimum node of its component, as `root`.

    If the edges are already distinct, pass their `count` to save shuffles.
    """
    normalized_edges = edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
    return _resolve_components(
        normalized_edges.distinct() if count is None else normalized_edges, count
    )


def _resolve_roots(
    nodes: DataFrame, order: Sequence[str], count: int | None
) -> DataFrame:
    contracted = _contract_forest(nodes, order, count)
    exits = contracted.selectExpr("exit AS node").distinct()
    boundary_nodes = contracted.join(exits, "node", "left_semi").selectExpr(
        *order, "node", "exit AS parent", "root"
    )
    if not (boundary_count := boundary_nodes.count()):
        return contracted
    boundary_roots = _resolve_roots(boundary_nodes, order, boundary_count).selectExpr(
        "node AS exit", "root AS far_root"
    )
    return (
        contracted.join(allow_skew_join(boundary_roots), "exit", "left")
        .withColumn("root", coalesce("far_root", "root"))
        .drop("far_root")
    )


def _resolve_marks(
    nodes: DataFrame, order: Sequence[str], count: int | None
) -> DataFrame:
    contracted = _contract_forest(nodes, order, count)
    exits = contracted.groupBy(col("exit").alias("node")).agg(
        bool_or("is_marked").alias("is_marked")
    )
    boundary_nodes = (
        contracted.filter("NOT is_marked")
        .selectExpr(*order, "node", "exit AS parent", "root")
        .join(exits, "node")
    )
    if not (boundary_count := boundary_nodes.count()):
        return contracted
    boundary_marks = _resolve_marks(boundary_nodes, order, boundary_count).selectExpr(
        "node", "is_marked AS is_entered"
    )
    seeded = contracted.join(boundary_marks, "node", "left").withColumn(
        "is_marked", coalesce("is_entered", "is_marked")
    )
    return materialize(
        seeded.groupBy("chunk")
        .applyInArrow(_propagate_marks, seeded.schema)
        .drop("is_entered")
    )


def _resolve_components(edges: DataFrame, count: int | None) -> DataFrame:
    chunk_rows = CHUNK_ROWS

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_rows):
            yield from _label_components(chunk).to_batches()

    schema = edges.selectExpr("a AS node", "b AS root").schema
    if count is not None and count <= chunk_rows:
        return edges.coalesce(1).mapInArrow(contract, schema)
    # Sorting by the larger endpoint co-locates a node's edges in one chunk, where it merges with its minimum neighbour.
    local_roots = materialize(
        _sort_by_range(edges, ["a", "b"], count).mapInArrow(contract, schema)
    )
    min_roots = local_roots.groupBy("node").agg(F.min("root").alias("b"))
    boundary_edges = materialize(
        local_roots.join(min_roots, "node")
        .filter("root != b")
        .selectExpr("root AS a", "b")
        .distinct()
    )
    if not (boundary_count := boundary_edges.count()):
        return min_roots.selectExpr("node", "b AS root")
    boundary_roots = _resolve_components(boundary_edges, boundary_count).selectExpr(
        "node AS b", "root"
    )
    return min_roots.join(allow_skew_join(boundary_roots), "b", "left").selectExpr(
        "node", "coalesce(root, b) AS root"
    )


def _contract_forest(
    nodes: DataFrame, order: Sequence[str], count: int | None
) -> DataFrame:
    """Contract each node's path up to its `chunk` boundary. `exit` is the first parent outside the chunk."""
    chunk_rows = CHUNK_ROWS

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_rows):
            if "is_marked" in chunk.column_names:
                chunk = _propagate_marks(chunk)
            root_indices = _resolve_pointers(_parent_positions(chunk))
            chunk_id = chunk["node"].take(np.zeros_like(root_indices))
            chunk = _with_columns(
                chunk,
                root=chunk["root"].take(root_indices),
                exit=chunk["parent"].take(root_indices),
                chunk=chunk_id,
            )
            yield from chunk.to_batches()

    schema = nodes.selectExpr("*", "parent AS exit", "node AS chunk").schema
    return materialize(
        _sort_by_range(nodes, [*order, "node"], count).mapInArrow(contract, schema)
    )


def _sort_by_range(df: DataFrame, order: Sequence[str], count: int | None) -> DataFrame:
    """Range-partition and sort by `order`. If the row count is known, use about one partition per chunk."""
    partition_args = [] if count is None else [count // CHUNK_ROWS + 1]
    return df.repartitionByRange(*partition_args, *order).sortWithinPartitions(*order)


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = pa.concat_tables([buffer, batch_table]) if buffer else batch_table
        while len(buffer) >= size:
            yield buffer[:size].combine_chunks()
            buffer = buffer[size:]
    if buffer:
        yield buffer.combine_chunks()


def _with_columns(table: pa.Table, **columns: pa.Array | np.ndarray) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)


def _parent_positions(chunk: pa.Table) -> np.ndarray:
    """Return the row index of each node's parent, or the node's own index if its parent is not in the chunk."""
    parent_indices = (
        pc.index_in(chunk["parent"], value_set=chunk["node"]).fill_null(-1).to_numpy()
    )
    return np.where(parent_indices < 0, np.arange(len(parent_indices)), parent_indices)


def _resolve_pointers(pointers: np.ndarray) -> np.ndarray:
    """Resolve each pointer to its root index by pointer doubling."""
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return pointers


def _propagate_marks(chunk: pa.Table) -> pa.Table:
    is_marked = chunk["is_marked"].to_numpy().copy()
    ancestors = _parent_positions(chunk)
    for _ in range(len(chunk).bit_length()):
        is_marked[ancestors[is_marked]] = True
        ancestors = ancestors[ancestors]
    return _with_columns(chunk, is_marked=is_marked)


def _label_components(edges: pa.Table) -> pa.Table:
    nodes = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).unique().sort()
    high, low = (
        pc.index_in(edges[endpoint], value_set=nodes).to_numpy() for endpoint in "ab"
    )
    roots = np.arange(len(nodes), dtype=high.dtype)
    while len(high):
        np.minimum.at(roots, high, low)
        roots = _resolve_pointers(roots)
        high, low = roots[high], roots[low]
        roots_differ = high != low
        high, low = (
            np.maximum(high, low)[roots_differ],
            np.minimum(high, low)[roots_differ],
        )
    return pa.table({"node": nodes, "root": nodes.take(roots)})
