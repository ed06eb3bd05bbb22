import random
import re
from collections import Counter

import pytest

from chainlake.llm.license_scan import scan_licenses
from chainlake.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES, Template
from tests.llm.support import CLASHING_COLUMNS, documents, fold, generate_words


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))


def align_template(
    template: Template, doc_words: list[str], is_name: bool
) -> list[tuple]:
    """Align a template against a full document by word-level edit distance. Each DP cell holds (cost, -start)."""
    template_words = split(template.text)
    row = [(0, -start) for start in range(len(doc_words) + 1)]
    for word in template_words:
        next_row = [(row[0][0] + 1, 0)]
        for i, doc_word in enumerate(doc_words):
            steps = (row[i], doc_word != word), (row[i + 1], 1), (next_row[-1], 1)
            next_row.append(
                min(
                    (cost + step_cost, neg_start)
                    for (cost, neg_start), step_cost in steps
                )
            )
        row = next_row
    return [
        (-neg_start, end - 1, template.label, is_name, len(template_words), edits)
        for end, (edits, neg_start) in enumerate(row)
        if len(template_words) - edits
        >= round(template.min_similarity * len(template_words), 9)
    ]


def reference_scan(text: str | None, names, notices) -> tuple:
    words, covered_positions = split(text), set()
    matches = [match for name in names for match in align_template(name, words, True)]
    candidates = [
        match for notice in notices for match in align_template(notice, words, False)
    ]
    for match in sorted(candidates, key=lambda match: (2 * match[5] - match[4], match)):
        if covered_positions.isdisjoint(span := range(match[0], match[1] + 1)):
            covered_positions.update(span)
            matches.append(match)
    return len(words), tuple(sorted(matches))


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int, vocabulary: list[str]
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = rng.choices(
            vocabulary, k=rng.randrange(2)
        )
    return words


def assert_scan_equals_alignment(
    spark, rows: list[tuple], names, notices, **options
) -> list:
    scanned = scan_licenses(documents(spark, rows), names, notices, **options).collect()
    actual = Counter(
        (row.doc_id, row.n_words, tuple(map(tuple, row.licenses))) for row in scanned
    )
    assert actual == Counter(
        (doc_id, *reference_scan(text, names, notices)) for doc_id, text in rows
    )
    return [match for row in scanned for match in row.licenses]


def scan_license_labels(spark, *texts: str) -> list[list[str]]:
    scanned = scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id")
    return [
        [match.label for match in row.licenses if not match.is_name]
        for row in scanned.collect()
    ]


def test_scan_of_edited_notices_matches_full_text_alignment(spark):
    rng, rows = random.Random(0), []
    for doc_id, notice in enumerate(LICENSE_NOTICES):
        # The notices are deliberately corrupted, some too heavily to match.
        words = split(notice.text)
        copies = [
            apply_random_edits(
                rng, words, rng.randrange(len(words) // 2 + 1), words + ["x"]
            )
            for _ in range(2)
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    [*generate_words(rng, doc_id % 3), *copies[0], *copies[1]]
                ).title(),
            )
        )
    matches = assert_scan_equals_alignment(spark, rows, LICENSE_NAMES, LICENSE_NOTICES)
    assert sum(match.edits > 1 for match in matches) > 5


@pytest.mark.parametrize("width", [1, 3, 5])
def test_finds_all_matches_despite_spurious_hits_from_small_vocabulary(spark, width):
    rng = random.Random(width)
    vocabulary = list("abcd")
    notices = [
        Template(f"t{n}", " ".join(rng.choices(vocabulary, k=4 + 3 * n)), similarity)
        for n, similarity in enumerate([1.0, 0.9, 0.8, 0.7, 0.5])
    ]
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, k=doc_id))) for doc_id in range(60)
    ]
    rows += [
        (
            n,
            " ".join(
                apply_random_edits(rng, split(notices[n % 5].text), 3, vocabulary)
            ),
        )
        for n in range(60, 160)
    ]
    assert assert_scan_equals_alignment(
        spark, rows, [Template("aa", "a a", 1.0)], notices, width=width
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_edge_case_rows_match_reference(spark, broadcasts):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", "10m" if broadcasts else "-1"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "_ -"),
        (4, "mit"),
        (5, "MIT\n--License mit license"),
    ]
    rows += [
        (None, "Apache License"),
        (None, "general public"),
        (7, "general public license"),
        (7, "mit_license"),
    ]
    rows += [(8, "general public or apache license")] * 3 + [
        (6, "mit licenseé MİT license")
    ]
    assert_scan_equals_alignment(session, rows, LICENSE_NAMES, LICENSE_NOTICES)


def test_scans_long_text_in_full_and_preserves_other_columns(spark):
    docs = documents(spark, [(1, "word " * 500_000 + "MIT License " * 300)]).selectExpr(
        "*", "'old' AS n_words"
    )
    (row,) = scan_licenses(docs).drop("text").collect()
    assert row.n_words == 500_600 and [
        match.first_word for match in row.licenses
    ] == list(range(500_000, 500_600, 2))
    assert all(row[name] == "extra" for name in CLASHING_COLUMNS)


def test_reports_closest_match_among_similar_licenses(spark):
    assert scan_license_labels(spark, *(notice.text for notice in LICENSE_NOTICES)) == [
        [n.label] for n in LICENSE_NOTICES
    ]


def test_reordered_notice_and_unrelated_text_do_not_match(spark):
    rng = random.Random(0)
    words = split(LICENSE_NOTICES[0].text)
    clauses = [" ".join(words[start : start + 8]) for start in range(0, len(words), 8)]
    assert scan_license_labels(
        spark, " ".join(clauses[::-1]), " ".join(generate_words(rng, 5000))
    ) == [[], []]


def test_empty_input_returns_no_rows_and_template_without_words_raises(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [Template("nothing", "...")])
