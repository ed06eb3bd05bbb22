"""Exact Jaccard similarity self-join on word shingles, using rarest-first prefix filtering (PPJoin+, Xiao et al. 2008).

Each document is represented by its set of `width`-word shingles after ASCII lowercasing; a shorter document is a
single shingle. Shingles are compared by 64-bit hash. Similar sets must share one of their rarest shingles, so only
those are used as join keys. The length, positional and suffix filters are join conditions, and each candidate pair
is verified once. Identical texts map to a single node throughout.

A null text or one with no words has an empty set and matches nothing. Rows are separate documents even if they share
an id. Texts are never truncated. Other columns are ignored, and empty input produces empty output.
"""

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, octet_length, struct

from chainlake.llm.documents import nest_documents, unnest_documents
from chainlake.llm.shingle_sets import (
    PARITY_WORDS,
    SUFFIX_CELLS,
    ordered_shingle_sets,
    text_key,
)
from chainlake.primitives.contraction import connected_components
from chainlake.primitives.keyed import allow_skew_join
from chainlake.sources.scratch import materialize, materialize_lookup
from chainlake.sources.store import empty_frame

# A frequent shingle's posting list is self-joined in blocks of this many postings per side.
BLOCK_POSTINGS = 1024


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `text_key` (the text's SHA-256) for each row of `docs`.

    `component_id` is the lowest id in the document's connected component, where edges have a similarity of at least
    `threshold`. Null ids are ignored, so it is null only if every id in the component is null.
    """
    members = _assign_groups(docs, width, threshold)
    return members.selectExpr(
        "doc_id", "size AS n_shingles", "leader.doc_id AS component_id", "text_key"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate to exactly one row per `near_duplicate_groups` group, keeping one with the lowest id."""
    key_columns = ["doc_id", "text_key"]
    duplicates = materialize_lookup(
        _assign_groups(docs, width, threshold)
        .groupBy(struct(*key_columns).alias("document"), expr("own = leader AS leads"))
        .count()
        .filter("count > 1 OR NOT leads")
    )
    keyed_docs = nest_documents(
        docs, document=struct("doc_id", text_key().alias("text_key"))
    )
    deduped_canonical = keyed_docs.join(
        duplicates.filter("leads"), "document", "left_semi"
    ).dropDuplicates(["document"])
    return unnest_documents(
        keyed_docs.join(duplicates, "document", "left_anti").unionByName(
            deduped_canonical
        )
    )


def similar_pairs(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Return all similar pairs of distinct texts as `left_id`, `right_id`, `intersection` and `union`.

    Each text is identified by its lowest id. Unlike `near_duplicate_groups`, the output is quadratic in group size.
    """
    prefix_join = PrefixJoin(docs, width, threshold)
    edges = prefix_join.verify(
        prefix_join.remaining_pairs(prefix_join.open_lists(None)[0])
    )
    node_doc_ids = prefix_join.members.groupBy("node").agg(
        F.min("doc_id").alias("doc_id")
    )
    for side in "ab":
        edges = edges.join(
            allow_skew_join(
                node_doc_ids.selectExpr(f"node AS {side}", f"doc_id AS {side}_id")
            ),
            side,
        )
    id_exprs = (
        "IF(a_id < b_id, a_id, b_id) AS left_id",
        "IF(a_id < b_id, b_id, a_id) AS right_id",
    )
    return edges.selectExpr(
        *id_exprs, "intersection", "sizes - intersection AS `union`"
    )


def _assign_groups(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return each row with its sort key (`own`) and the minimum sort key in its group (`leader`)."""
    prefix_join = PrefixJoin(docs, width, threshold)
    members = materialize(
        prefix_join.members.join(prefix_join.components(), "node", "left").withColumn(
            "own", expr("struct(doc_id IS NULL AS lacks_id, doc_id, text_key)")
        )
    ).withColumn("component", coalesce("root", "node"))
    groups = (
        members.filter("size > 0")
        .groupBy("component")
        .agg(F.min("own").alias("leader"), F.count("*").alias("n"))
    )
    members = members.join(
        materialize_lookup(groups.filter("n > 1")), "component", "left"
    )
    return members.withColumn("leader", coalesce("leader", "own"))


class PrefixJoin:
    """A prefix-filtered self-join over a corpus's shingle sets, with one posting list per prefix shingle."""

    def __init__(self, docs: DataFrame, width: int, threshold: float):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator()
        doc_keys = materialize(
            docs.select(
                "doc_id",
                text_key().alias("text_key"),
                octet_length("text").alias("bytes"),
            )
        )
        text_bytes = doc_keys.agg(F.sum("bytes")).first()[0] or 0
        shingle_sets = materialize(
            ordered_shingle_sets(docs, text_bytes, width, self._threshold)
        )
        self.members = doc_keys.drop("bytes").join(
            shingle_sets.select("text_key", "node", "size"), "text_key"
        )
        self._postings = shingle_sets.selectExpr(
            "node", "size", "sketch", "inline(prefix)"
        )
        self._shared = shingle_sets.filter("size(shared) > 0").select(
            "node", "size", "shared"
        )
        self.verified = empty_frame(docs.sparkSession, "a BIGINT, b BIGINT")

    def components(self) -> DataFrame:
        """Return the connected component `root` for each `node` with at least one edge.

        Pairs within a component need no verification, which avoids enumerating all pairs in a near-duplicate group.
        Each posting list is first compared against a few pivots, repeating while that saves enough work, which merges
        such groups in linear time. All remaining cross-component pairs are then joined, so no edge between components
        is missed. When there are many such pairs, as with templated texts, each component's best candidate is verified
        first, for as long as at least half of those candidates match.
        """
        postings = self._postings.selectExpr(
            "*", "node AS component", "true AS is_stray"
        )
        edges, previous_cost = self.verified, None
        # Joining a few blocks per core is faster than running another round of pivots.
        cost_threshold = (
            4
            * BLOCK_POSTINGS**2
            * postings.sparkSession.sparkContext.defaultParallelism
        )
        for iteration in count():
            edges = edges.union(
                self.verify(self._pivot_pairs(postings, iteration)).select("a", "b")
            )
            postings, list_stats = self.open_lists(
                roots := materialize_lookup(connected_components(edges, edges.count()))
            )
            cost, full_cost = list_stats.selectExpr(
                "sum(1D * strays * members)", "sum(1D * members * members)"
            ).first()
            if (
                cost is None
                or cost <= cost_threshold
                or cost > (previous_cost or full_cost) / 2
            ):
                break
            previous_cost = cost
        remaining = _filter_cross_component_pairs(
            self.remaining_pairs(postings).distinct(), roots
        )
        while _has_more_pairs_than_components(remaining):
            new_edges = self.verify(
                best_pairs := materialize(_best_pair_per_component(remaining))
            )
            edges = edges.union(new_edges.select("a", "b"))
            roots = materialize_lookup(connected_components(edges, edges.count()))
            remaining = _filter_cross_component_pairs(
                remaining.join(best_pairs, ["a", "b"], "left_anti"), roots
            )
            if 2 * new_edges.count() < best_pairs.count():
                break
        if (cross_component_edges := self.verify(remaining)).isEmpty():
            return roots
        edges = edges.union(cross_component_edges.select("a", "b"))
        return materialize_lookup(connected_components(edges, edges.count()))

    def open_lists(self, roots: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        """Return the postings and sizes of the posting lists that span multiple components.

        `is_stray` flags postings outside their list's largest component, and `strays` counts them.
        """
        postings = self._postings.withColumn("component", col("node"))
        if roots is not None:
            postings = postings.join(roots, "node", "left").withColumn(
                "component", coalesce("root", "node")
            )
        list_stats = materialize_lookup(
            postings.groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
            .agg(
                expr("sum(count) AS members"),
                expr("max_by(component, count) AS largest"),
                expr("sum(count) - max(count) AS strays"),
            )
            .filter("strays > 0")
        )
        return (
            postings.join(list_stats, "shingle").withColumn(
                "is_stray", expr("component != largest")
            ),
            list_stats,
        )

    def remaining_pairs(self, postings: DataFrame) -> DataFrame:
        """Return all cross-component candidates by block-joining each list's `is_stray` postings to the full list.

        Equal-sized sets that share most shingles pass the coarse filters. However, each differing bit in their parity
        sketches implies a shingle present in only one set, which gives the tighter upper bound `overlap`.
        """

        def assign_blocks(
            df: DataFrame, name: str, count_col: str, other_count_col: str
        ) -> DataFrame:
            return df.selectExpr(
                "shingle",
                f"pmod(xxhash64(node), {count_col} DIV {BLOCK_POSTINGS} + 1) AS {count_col}_block",
                f"explode(sequence(0L, {other_count_col} DIV {BLOCK_POSTINGS})) AS {other_count_col}_block",
                _posting_struct(name),
                f"sketch AS {name}_sketch",
            )

        minority_postings = assign_blocks(
            postings.filter("is_stray"), "x", "strays", "members"
        )
        all_postings = assign_blocks(postings, "y", "members", "strays")
        is_new_pair = expr(
            "x.component != y.component AND (x.node < y.node OR NOT y.is_stray)"
        )
        pairs = minority_postings.join(
            all_postings, ["shingle", "strays_block", "members_block"]
        )
        hamming_terms = (
            f"bit_count(x_sketch.parities[{i}] ^ y_sketch.parities[{i}])"
            for i in range(PARITY_WORDS)
        )
        overlap = (
            f"(x_sketch.size + y_sketch.size - ({' + '.join(hamming_terms)})) DIV 2"
        )
        node_exprs = "least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b"
        is_candidate = self._passes_filters() & expr(
            self._is_enough(overlap, "x.size + y.size")
        )
        return pairs.filter(is_new_pair & is_candidate).selectExpr(
            *node_exprs, f"{overlap} AS overlap"
        )

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs (`a`, `b`) that meet the threshold, skipping pairs checked by earlier calls."""
        pairs = candidates.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        pairs = materialize_lookup(pairs.join(self.verified, ["a", "b"], "left_anti"))
        self.verified = self.verified.unionByName(pairs)
        left, right = (
            self._shared.selectExpr(
                f"node AS {side}", f"size AS {side}_size", f"shared AS {side}_shared"
            ).join(pairs, side)
            for side in "ab"
        )
        intersection = (
            "CAST(size(array_intersect(a_shared, b_shared)) AS BIGINT) AS intersection"
        )
        overlaps = left.join(right, ["a", "b"]).selectExpr(
            "a", "b", "a_size + b_size AS sizes", intersection
        )
        return materialize(overlaps).filter(self._is_enough("intersection", "sizes"))

    def _pivot_pairs(self, postings: DataFrame, seed: int) -> DataFrame:
        """Pair each posting list with up to two `is_stray` pivots. Each node keeps at most two that pass the filters.

        One pivot is the most central: it has the lowest fraction of rarer shingles, like the original in a group of
        edited copies. The other is random, in case the same non-matching node is central in all of a group's lists.
        """
        random_key = f"xxhash64({seed}, shingle, y.node)"
        centrality_key = "struct(y.position / y.size, y.node)"
        pivots = (
            postings.filter("is_stray")
            .selectExpr("shingle", _posting_struct("y"))
            .groupBy("shingle")
            .agg(
                expr(
                    f"array_distinct(array(min_by(y, {centrality_key}), min_by(y, {random_key}))) AS pivots"
                )
            )
            .selectExpr("shingle", "explode(pivots) AS y")
        )
        return (
            postings.selectExpr("shingle", _posting_struct("x"))
            .join(allow_skew_join(pivots), "shingle")
            .filter(expr("x.component != y.component") & self._passes_filters())
            .groupBy(col("x.node").alias("a"))
            .agg(
                expr(f"array(min_by(y.node, {centrality_key}), min(y.node)) AS chosen")
            )
            .selectExpr("a", "explode(chosen) AS b")
        )

    def _passes_filters(self) -> Column:
        """Build the length, positional and suffix filter predicate for postings `x` and `y`.

        Each filter is an upper bound on overlap. A true match always passes at its first common shingle.
        """
        length = "least(x.size, y.size)"
        positional = "least(x.size - x.position, y.size - y.position)"
        suffix = " + ".join(
            [
                "1L",
                *(
                    f"least(x.suffix[{cell}], y.suffix[{cell}])"
                    for cell in range(SUFFIX_CELLS)
                ),
            ]
        )
        return expr(
            " AND ".join(
                self._is_enough(bound, "x.size + y.size")
                for bound in (length, positional, suffix)
            )
        )

    def _is_enough(self, overlap: str, total_size: str) -> str:
        """Build a SQL predicate for overlap / (total_size - overlap) >= threshold, using integer arithmetic."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            f"{numerator + denominator} * ({overlap}) >= {numerator} * ({total_size})"
        )


def _filter_cross_component_pairs(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the pairs whose nodes are in different components, adding their roots as `a_root` and `b_root`."""
    pairs = pairs.select("a", "b", "overlap")
    for side in "ab":
        pairs_with_root = pairs.join(
            roots.withColumnRenamed("node", side), side, "left"
        )
        pairs = pairs_with_root.withColumn(f"{side}_root", coalesce("root", side)).drop(
            "root"
        )
    return materialize(pairs.filter("a_root != b_root"))


def _has_more_pairs_than_components(pairs: DataFrame) -> bool:
    return pairs.selectExpr(
        "count(*) > count(DISTINCT a_root) + count(DISTINCT b_root)"
    ).first()[0]


def _best_pair_per_component(pairs: DataFrame) -> DataFrame:
    by_component = pairs.selectExpr(
        "*", "explode(array(a_root, b_root)) AS root"
    ).groupBy("root")
    return (
        by_component.agg(expr("max(struct(overlap, a, b)) AS best"))
        .select("best.a", "best.b")
        .distinct()
    )


def _posting_struct(name: str) -> str:
    return f"struct(node, component, is_stray, size, position, suffix) AS {name}"
