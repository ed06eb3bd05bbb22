import random
from collections import Counter

import pytest
from pyspark.sql.functions import length, udf

from chainlake.llm import jobs
from chainlake.llm.mixing import allocate_mix, cyclic_weights, build_mix
from tests.llm.support import documents, generate_words, split_words
from tests.support import collect_rows


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped := [
                source
                for source, weight in weights.items()
                if weight * size_per_weight > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_exact_mix(allocation_rows: list[dict]) -> None:
    sizes = Counter()
    for row in allocation_rows:
        sizes[row["source"]] += row["size"]
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in allocation_rows if row["source"] == source]
        assert all(
            row["target"] == pytest.approx(target)
            and row["source_size"] == sizes[source]
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 0.5
        assert all(0 <= row["taken"] <= 3 * row["size"] for row in source_rows)
        epochs = [row["taken"] / row["size"] for row in source_rows if row["size"]]
        assert sum(not count.is_integer() for count in epochs) <= 1
        assert max(epochs, default=0) - min(epochs, default=0) <= 1


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(0)
    sources = ["web"] * 12 + ["Books", "books", "books", "é", "￿", "😀", "", None, None]
    rows = [
        (n, " \n".join(generate_words(rng, rng.randrange(40))), rng.choice(sources))
        for n in range(200)
    ]
    rows += [
        (200, None, "void"),
        (201, "\t", "void"),
        (202, " tiny one ", "A"),
        (None, "no\xa0id here", "web"),
    ]
    return [
        *rows,
        (203, "long " * 20_000, "web"),
        *[(204, "the same row again", "repeats")] * 900,
    ]


def test_allocation_meets_source_budgets_and_texts_match_allocation(spark, odd_rows):
    docs = documents(spark, odd_rows)
    allocation_df = allocate_mix(docs, cyclic_weights(docs, (5, 2, 1)))
    rows = collect_rows(allocation_df)
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in rows
    ) == Counter(odd_rows)
    assert all(
        row["size"] == len(split_words(row["text"])) and row["key"] == "extra"
        for row in rows
    )
    assert_exact_mix(rows)

    remaining_words = Counter()
    texts = {doc_id: text for doc_id, text, _ in odd_rows}
    for row in rows:
        remaining_words[row["doc_id"]] += row["taken"]
    for row in collect_rows(build_mix(allocation_df)):
        assert split_words(row["text"]) and texts[row["doc_id"]].startswith(row["text"])
        remaining_words[row["doc_id"]] -= len(split_words(row["text"]))
    assert not any(remaining_words.values())


def test_mix_depends_on_seed_but_not_partitioning(spark, odd_rows):
    weight_rows = [("web", 1.0), ("repeats", 0.5), ("repeats", 0.5), ("A", -1.0)]
    weights = spark.createDataFrame(weight_rows, ["source", "weight"])

    def collect_allocation(num_partitions: int, seed: int) -> Counter:
        docs = documents(spark, odd_rows, num_partitions)
        allocation_df = allocate_mix(
            docs, weights, size=length("text"), share=0.1, max_epochs=1, seed=seed
        )
        return Counter(
            map(
                tuple,
                allocation_df.filter("taken > 0")
                .select("source", "doc_id", "taken")
                .collect(),
            )
        )

    assert (
        (baseline := collect_allocation(1, seed=0))
        == collect_allocation(5, seed=0)
        != collect_allocation(1, seed=1)
    )
    totals = Counter()
    for source, _, taken in baseline.elements():
        totals[source] += taken
    half_budget = round(sum(len(text or "") for _, text, _ in odd_rows) / 20)
    assert totals == {"web": half_budget, "repeats": half_budget}


def test_omitting_texts_preserves_allocation_and_computes_each_size_once(
    spark, odd_rows
):
    docs = documents(spark, odd_rows)
    udf_calls = spark.sparkContext.accumulator(0)
    weights = cyclic_weights(docs, (5, 2, 1))

    @udf("long")
    def length_udf(text):
        udf_calls.add(1)
        return len(text or "")

    actual_df = allocate_mix(docs, weights, size=length_udf("text"), with_texts=False)
    expected_df = allocate_mix(docs, weights, size=length("text")).drop("text")
    assert actual_df.columns == expected_df.columns and Counter(
        actual_df.collect()
    ) == Counter(expected_df.collect())
    assert udf_calls.value == len(odd_rows)


def test_empty_input_returns_empty_mix(spark):
    assert (
        collect_rows(jobs.build_mix_allocation(documents(spark, []), with_texts=False))
        == []
    )
    assert (
        collect_rows(build_mix(jobs.build_mix_allocation(documents(spark, [])))) == []
    )


def test_mix_sources_job_meets_targets_on_sample(spark, sample):
    assert_exact_mix(collect_rows(jobs.mix_sources(spark, sample.path)))
