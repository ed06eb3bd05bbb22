import random
from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from chainlake.sources.scratch import materialize
from tests.llm.support import documents, labels, generate_words, split_words
from tests.support import collect_rows


def write_tables(
    spark, data_dir, doc_rows: list[tuple], label_rows: list[tuple]
) -> str:
    documents(spark, doc_rows).withColumn(
        "n_chars", length("text").cast("long")
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels(spark, label_rows).withColumnRenamed("label", "quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict[str, list[dict]]:
    """Return each stage's output for clean documents (0 to 89), synthetic junk (100 to 129) and edge cases."""
    rng = random.Random(0)
    clean = [
        "\n".join(" ".join(generate_words(rng, 30)) for _ in range(4 if n < 2 else 2))
        for n in range(90)
    ]
    junk = {n: "%%% ".join(generate_words(rng, 80)) for n in range(100, 130)}
    edge_cases = {
        200: clean[0],
        201: f"{clean[1]}\n{' '.join(generate_words(rng, 30))}",
        202: f"{clean[2]} ba",
        203: None,
    }
    rows = [
        (n, text, "abc"[n % 3])
        for n, text in (dict(enumerate(clean)) | junk | edge_cases).items()
    ]
    label_rows = [
        *((n, 1) for n in range(0, 90, 2)),
        *((n, 0) for n in range(100, 120)),
        (203, 1),
    ]
    data_dir = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[3]], label_rows
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        assert (
            docs.dtypes == input_docs.dtypes or stage is corpus_pipeline.pack_sequences
        )
        results[name] = collect_rows(docs)
    return results


def sorted_doc_ids(rows: list[dict]) -> list[int]:
    return sorted(row["doc_id"] for row in rows)


def test_each_filter_drops_only_expected_documents(outputs):
    assert sorted_doc_ids(outputs["quality_classifier"]) == sorted(
        [*range(90), 3, 200, 201, 202, 203]
    )
    assert sorted_doc_ids(outputs["line_dedup"]) == sorted(
        [*range(90), 3, 201, 202, 203]
    )
    assert sorted_doc_ids(outputs["ngram_jaccard_join"]) == [*range(90), 201, 203]


def test_modified_texts_update_n_chars_and_preserve_other_columns(outputs):
    assert [
        len(split_words(row["text"]))
        for row in outputs["line_dedup"]
        if row["doc_id"] == 201
    ] == [30]
    for row in outputs["line_dedup"] + outputs["mix_sources"]:
        assert (
            row["n_chars"] == (row["text"] and len(row["text"]))
            and row["size"] == row["doc"] == "extra"
        )


def test_mix_matches_target_weights_and_is_fully_packed(outputs):
    total_words = sum(
        len(split_words(row["text"])) for row in outputs["ngram_jaccard_join"]
    )
    for source, weight in zip("abc", (5, 2, 1)):
        source_words = sum(
            len(split_words(row["text"]))
            for row in outputs["mix_sources"]
            if row["source"] == source
        )
        assert source_words == pytest.approx(total_words * weight / 8, abs=0.5)
    assert sorted_doc_ids(
        [piece for piece in outputs["packing"] if piece["start"] == 0]
    ) == sorted_doc_ids(outputs["mix_sources"])


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])))
        == []
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rng = random.Random(1)
    long_text, duplicate_text, null_id_text = (
        " ".join(generate_words(rng, count)) for count in (60_000, 40, 40)
    )
    rows = [
        (1, long_text, "a"),
        (2, "", "a"),
        (3, None, None),
        (None, null_id_text, "a"),
        *((n, duplicate_text, "a") for n in (6, 5, 5)),
    ]
    pieces = collect_rows(
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, rows, [(None, 1), (1, None)])
        )
    )
    assert Counter(piece["doc_id"] for piece in pieces if piece["start"] == 0) == {
        1: 1,
        5: 1,
        None: 1,
    }
    long_doc_pieces = [piece for piece in pieces if piece["doc_id"] == 1]
    assert (
        sum(piece["length"] for piece in long_doc_pieces)
        == long_doc_pieces[0]["doc_tokens"]
        > 60_000
    )
