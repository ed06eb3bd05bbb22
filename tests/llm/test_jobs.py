"""Validate the jobs on the sample tables against reference SQL or held-out labels."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chainlake.jobs import find_module_jobs
from chainlake.llm import job_sql, jobs
from tests.llm.support import query
from tests.support import assert_rows_equal, collect_rows

CLASSIFIERS = [(jobs.score_quality, "quality"), (jobs.score_toxicity, "toxic")]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.group_similar_documents, job_sql.NEAR_DUPLICATE_GROUPS),
        (jobs.search_embeddings, job_sql.TOP_INNER_PRODUCTS),
        (jobs.dedup_documents, job_sql.EXACT_DUPLICATE_GROUPS),
    ],
    ids=["similar", "search", "equal"],
)
def test_job_matches_reference_sql(spark, sample, job, statement):
    expected = query(sample, statement)
    result = job(spark, sample.path)
    assert result.columns == list(expected[0])
    assert_rows_equal(result, expected)


def test_license_names_match_reference_sql_and_notices_add_labels(spark, large_sample):
    expected = query(large_sample, job_sql.LICENSE_NAME_POSITIONS)
    result = jobs.find_licenses(spark, large_sample.path)
    assert_rows_equal(result.drop("labels", "score"), expected)
    added_labels = set()
    for row in result.filter("labels != '' OR score != 0 OR n_base > 0").collect():
        assert 0.5 <= row.score < 1 and set(row.base_labels.split(",")) - {""} <= set(
            row.labels.split(",")
        )
        added_labels |= set(row.labels.split(",")) - set(row.base_labels.split(","))
    assert {"all-rights-reserved", "cc-by-nc"} <= added_labels


@pytest.mark.parametrize(("job", "column"), CLASSIFIERS)
def test_classifier_has_high_recall_for_both_classes_on_held_out_documents(
    spark, large_sample, job, column
):
    scored = {row["doc_id"]: row for row in collect_rows(job(spark, large_sample.path))}
    assert len(scored) == 10_000 and all(
        row["held_out"] == is_held_out(n) for n, row in scored.items()
    )
    # Some low-quality documents are labelled toxic but no longer contain an insult, so no classifier could detect them.
    classifiable_rows = [
        row for row in large_sample.rows("labels") if row["quality"] or not row[column]
    ]
    for label in (0, 1):
        ids = [row["doc_id"] for row in classifiable_rows if row[column] == label]
        is_correct = [scored[n]["predicted"] == label for n in ids if is_held_out(n)]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0
    positives = [
        row["doc_id"]
        for row in large_sample.rows("labels")
        if row[column] and is_held_out(row["doc_id"])
    ]
    assert sum(scored[n]["predicted"] for n in positives) >= 0.9 * len(positives)


@pytest.mark.parametrize(("job", "column"), CLASSIFIERS)
def test_scores_are_independent_of_held_out_labels_source_and_language(
    spark, sample, tmp_path, job, column
):
    docs = [
        row | {"lang": "xx", "source": None} for row in sample.rows("documents")[::-1]
    ]
    flipped_labels = [
        row | {column: row[column] ^ is_held_out(row["doc_id"])}
        for row in sample.rows("labels")
    ]
    for name, rows in (("documents", docs), ("labels", flipped_labels)):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert_rows_equal(job(spark, str(tmp_path)), collect_rows(job(spark, sample.path)))


def test_cli_exposes_thirteen_documented_jobs_and_no_helpers():
    assert len(find_module_jobs(jobs)) == 13 and all(
        job.__doc__ for job in find_module_jobs(jobs).values()
    )
