"""Weighted source mixing with exact token budgets.

Each document gets a pseudorandom hash key. A source is sampled in key order for as many full epochs as fit in its
budget, then up to the cutoff where the prefix sum of document sizes reaches the remainder. Only keys and sizes are
range-sorted. The text is not moved by the sort; each document's key is compared with its source's cutoff instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from chainlake.llm.documents import nest_documents, unnest_documents
from chainlake.llm.prefix_sums import assign_range_partitions, with_prefix_sums
from chainlake.llm.words import word_count
from chainlake.sources.scratch import materialize, materialize_lookup


def allocate_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    with_texts: bool = True,
) -> DataFrame:
    """Compute how many tokens each document contributes to the mix.

    `weights` has a `weight` per `source`. The total budget, `share` times the corpus size, is split across sources by
    weight. Each source is capped at `max_epochs` times its size, and the excess is redistributed by weight. `size` is
    a document's token count and defaults to its word count.

    Adds `size`, `source_size`, `target` (per source) and `taken` (summed over epochs). Within each source, `taken`
    sums to the rounded target, and at most one row is partially sampled. The result is deterministic for a given
    seed, regardless of partitioning. If `with_texts` is false, `text` is dropped and each text is read only once.

    A null text or size counts as 0, and a null source is treated as a separate source. Sources without a positive
    weight get no budget; multiple weights for one source are summed. Duplicate rows and rows with a null ID are
    included. Empty input gives empty output. Text is counted in full regardless of length. Input columns with the
    added names are overwritten, and all others are preserved.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    df = nest_documents(
        docs,
        source=struct("source"),
        key=xxhash64(lit(seed), "doc_id", "text"),
        size=greatest(
            word_count(col("text")) if size is None else size.cast("long"), lit(0)
        ),
    )
    if not with_texts:
        df = materialize(df.withColumn("doc", col("doc").dropFields("text")))
    key_sizes = assign_range_partitions(
        df.groupBy("source", "key").agg(F.sum("size").alias("size")), "source", ["key"]
    )
    budgets = _compute_source_budgets(key_sizes, weights, share, max_epochs)
    cutoffs = (
        with_prefix_sums(key_sizes, "source", ["key"], before=col("size"))
        .join(budgets, "source")
        .filter("before < rest AND rest <= before + size")
        .selectExpr("source", "key AS cut_key", "rest - before AS left_at_cut")
    )
    joined = df.join(
        materialize_lookup(budgets.join(cutoffs, "source", "left")), "source"
    )
    non_ties = joined.filter("NOT key <=> cut_key").withColumn(
        "extra", expr("IF(key < cut_key, size, 0)")
    )
    allocated = non_ties.unionByName(
        _allocate_cutoff_ties(joined.filter("key = cut_key")).select(*non_ties.columns)
    )
    added_columns = {name: col(name) for name in ("size", "source_size", "target")}
    return unnest_documents(
        allocated, **added_columns, taken=expr("epochs * size + extra")
    )


def build_mix(allocated: DataFrame) -> DataFrame:
    """Explode an allocation into one row per document and `epoch`, dropping documents with no allocation.

    For a partially sampled document, `text` is truncated to the corresponding fraction of its words.
    """
    epochs_expr = "posexplode(array_repeat(0, CAST(ceil(try_divide(doc.taken, doc.size)) AS INT))) AS (epoch, unused)"
    df = nest_documents(allocated).selectExpr("doc", epochs_expr)
    remaining = "doc.taken - epoch * doc.size"
    word_limit = (
        rf"CAST(({remaining}) * regexp_count(doc.text, '\\S+') DIV doc.size AS INT)"
    )
    truncated = (
        rf"array_join(slice(split(doc.text, '(?<=\\S)(?=\\s)'), 1, {word_limit}), '')"
    )
    return unnest_documents(
        df,
        text=expr(f"IF({remaining} < doc.size, {truncated}, doc.text)"),
        epoch=col("epoch"),
    )


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in `pattern` round-robin to sources sorted by code point, nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .selectExpr("0 AS corpus", "source IS NULL AS is_unnamed", "source")
    )
    order = ["is_unnamed", "source"]
    ranked = with_prefix_sums(
        assign_range_partitions(sources, "corpus", order), "corpus", order, place=lit(1)
    )
    return ranked.select(
        "source", lit(list(pattern))[col("place") % len(pattern)].alias("weight")
    )


def _compute_source_budgets(
    key_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `source_size` and `target`, split into full `epochs` and a remainder (`rest`)."""
    weights = weights.filter("weight > 0").groupBy(struct("source").alias("source"))
    sources = materialize(
        key_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.agg(expr("CAST(sum(weight) AS DOUBLE) AS weight")), "source", "left"
        )
        .selectExpr(
            "source",
            "source_size",
            "coalesce(weight, 0) AS weight",
            f"{max_epochs} * source_size AS cap",
        )
    )
    target = least("cap", col("weight") * _size_per_weight(sources, share))
    budgets = sources.withColumn("target", target).withColumn(
        "budget", F.round("target").cast("long")
    )
    epoch_exprs = (
        "budget DIV greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS rest",
    )
    return materialize_lookup(
        budgets.selectExpr("source", "source_size", "target", *epoch_exprs)
    )


def _size_per_weight(sources: DataFrame, share: float) -> float:
    """Compute the budget per unit of weight by water-filling, redistributing the excess from capped sources."""
    level = 0.0
    while True:
        is_capped = col("cap") <= col("weight") * level
        capped_size = F.sum(
            when(is_capped & (col("weight") > 0), col("cap")).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        new_level = sources.select(
            try_divide(share * F.sum("source_size") - capped_size, uncapped_weight)
        ).first()[0]
        if new_level is None or new_level <= level:
            return level
        level = new_level


def _allocate_cutoff_ties(ties: DataFrame) -> DataFrame:
    """Allocate the remaining budget sequentially across any number of duplicates of the document at the cutoff."""
    numbered = materialize(ties.withColumn("turn", monotonically_increasing_id()))
    summed = with_prefix_sums(
        assign_range_partitions(numbered, "source", ["turn"]),
        "source",
        ["turn"],
        before=col("size"),
    )
    return summed.withColumn(
        "extra", expr("greatest(least(left_at_cut - before, size), 0)")
    )
