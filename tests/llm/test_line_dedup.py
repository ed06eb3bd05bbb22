import random
from itertools import groupby

import pytest

from chainlake.llm import jobs
from chainlake.llm.line_dedup import remove_repeated_lines
from tests.llm.support import documents
from tests.support import assert_rows_equal, collect_rows


def reference_line_dedup(rows: list[dict], width: int = 3) -> list[dict]:
    """Scan documents in doc_id order, removing each previously seen window of `width` non-blank lines."""
    seen, results = set(), []
    for row in sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"])):
        lines, removed = row["text"].split("\n") if row["text"] else [], set()
        non_blank = [
            (line_no, content)
            for line_no, line in enumerate(lines)
            if (content := line.strip(" \t\v\f\r"))
        ]
        for window in zip(*(non_blank[offset:] for offset in range(width))):
            line_numbers, contents = zip(*window)
            if contents in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(contents)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(lines)), removed.__contains__)
            if is_removed
        ]
        text = row["text"] and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        spans = [{"first": run[0], "last": run[-1]} for run in runs]
        results.append(
            row
            | dict(
                text=text,
                n_lines=len(lines),
                removed_lines=len(removed),
                removed_spans=spans,
            )
        )
    return results


def test_overlapping_windows_merge_into_one_removed_span(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\n a\r\nb\n\nc\nd\ny"),
        (3, "a\nb\nz"),
        (4, "b\nc\nd"),
    ]
    cleaned = remove_repeated_lines(documents(spark, rows)).select(
        "doc_id", "text", "removed_spans"
    )
    assert sorted(cleaned.collect()) == [
        (1, "a\nb\nc\nd", []),
        (2, "x\ny", [(1, 5)]),
        (3, "a\nb\nz", []),
        (4, "", [(0, 2)]),
    ]


@pytest.mark.parametrize("width", [1, 3])
def test_edge_case_documents_match_sequential_reference(spark, width):
    rng = random.Random(width)
    lines = ["a", "b", "c", " a", "b\r", "\vc\f", "", " \t", "é", "0", "013"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(12))))
        for doc_id in range(60)
    ]
    long_text = "\n".join(f"line {line_no % 15_000}" for line_no in range(40_000))
    docs = documents(
        spark,
        [
            *rows,
            (-1, None),
            (61, ""),
            (62, "\n\n\n\n"),
            (None, rows[5][1]),
            (63, long_text),
        ],
    )
    assert_rows_equal(
        remove_repeated_lines(docs, width),
        reference_line_dedup(collect_rows(docs), width),
    )


def test_identical_rows_count_as_one_document_but_rows_sharing_only_an_id_do_not(spark):
    rows = [(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "d\ne\nf\none"), (2, "d\ne\nf\ntwo")]
    cleaned = remove_repeated_lines(documents(spark, rows))
    assert sorted(cleaned.select("doc_id", "removed_lines").collect()) == [
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_lines(documents(spark, []))) == []


def test_job_matches_sequential_reference_on_sample(spark, sample):
    assert_rows_equal(
        jobs.dedup_lines(spark, sample.path),
        reference_line_dedup(sample.rows("documents")),
    )
