import random
import re
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from chainlake.llm import spelling_variants
from chainlake.llm.spelling_variants import (
    group_spellings,
    find_one_edit_pairs,
    word_occurrences,
)
from chainlake.sources.scratch import materialize
from tests.llm.support import documents, fold
from tests.support import assert_rows_equal, get_query_plan


def extract_letter_runs(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", fold(text))


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    prefix_length = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[prefix_length + (len(a) == len(b)) :] == b[prefix_length + 1 :]


def reference_variant_groups(
    words: list[str], min_length: int = 6, min_count: int = 5, ratio: float = 5
) -> list[dict]:
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = defaultdict(list)
    for a, b in combinations(counts, 2):
        if abs(len(a) - len(b)) <= 1 and is_one_edit_apart(a, b):
            neighbors[a].append(b)
            neighbors[b].append(a)
    top_neighbors = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
    }
    forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    rows = [
        {"word": word, "form": forms.get(word), "root": find_root(word), "n": n}
        for word, n in counts.items()
    ]
    return [
        row | {"n_near": len(neighbors[row["word"]]), "form_n": counts.get(row["form"])}
        for row in rows
    ]


def code_points(*words: str) -> tuple[np.ndarray, np.ndarray]:
    return np.array(
        [ord(char) for word in words for char in word], np.uint64
    ), np.cumsum([0, *map(len, words)])


@pytest.mark.parametrize(
    "kernel", [spelling_variants.signatures, spelling_variants.deletion_hashes]
)
def test_words_within_one_edit_share_a_hash_and_unrelated_words_do_not(kernel):
    def has_common_hash(a: str, b: str) -> bool:
        hashes, offsets = kernel(*code_points(a, b))
        return bool(set(hashes[: offsets[1]]) & set(hashes[offsets[1] :]))

    rng = random.Random(0)
    alphabet = "aabcdeéÿ\U0001f600"
    for _ in range(500):
        word = "".join(rng.choices(alphabet, k=rng.randrange(2, 12)))
        pos = rng.randrange(len(word) + 1)
        assert has_common_hash(
            word,
            word[:pos] + rng.choice(["", *alphabet]) + word[pos + rng.randrange(2) :],
        )
    assert not has_common_hash("abcdefgh", "stuvwxyz")


@pytest.mark.parametrize(("max_paired", "min_length"), [(64, 6), (3, 6), (64, 1)])
def test_dense_vocabulary_groups_match_brute_force(
    spark, monkeypatch, max_paired, min_length
):
    monkeypatch.setattr(spelling_variants, "MAX_PAIRED_WORDS", max_paired)
    rng = random.Random(max_paired)
    vocabulary = [
        "".join(rng.choices("abÉé", [4, 4, 1, 1], k=rng.randrange(1, 9)))
        for _ in range(900)
    ]
    vocabulary += ["pre" + "".join(letters) for letters in permutations("abcde")]
    words = [word for word in vocabulary for _ in range(rng.choice([1, 2, 2, 4, 10]))]
    docs = documents(spark, [(n, " ".join(words[n::7])) for n in range(7)])
    grouped_df = group_spellings(
        word_occurrences(docs), min_length=min_length, min_count=2, ratio=2
    )
    assert_rows_equal(grouped_df, reference_variant_groups(words, min_length, 2, 2))


def test_long_variant_chain_resolves_to_root(spark):
    chain = ["b" * edits + "a" * (9 - edits) for edits in range(10)]
    docs = documents(
        spark, [(edits, f"{word} " * 2**edits) for edits, word in enumerate(chain)]
    )
    grouped_rows = (
        group_spellings(word_occurrences(docs), min_count=1, ratio=2)
        .orderBy("n")
        .collect()
    )
    assert [(row.form, row.root) for row in grouped_rows] == [
        (form, chain[-1]) for form in (*chain[1:], None)
    ]


def test_handles_edge_case_rows_ties_and_very_long_words(spark):
    long_word = "ab" * 40_000
    rows = [(None, "Spelling, SPELLING_spelling9spelling\nspelling")] * 5 + [
        (1, None),
        (2, ""),
        (3, "short " * 50),
    ]
    rows += [
        (4, "speling spewing " * 5 + "spewing " * 20),
        (4, "ÉCOLES×écoles Écoles écoles " * 5),
    ]
    rows += [(5, f"{long_word} " * 25 + f"{long_word[1:]} " * 5 + "filler " * 100_000)]
    expected = reference_variant_groups(
        [word for _, text in rows for word in extract_letter_runs(text)]
    )
    assert {(row["word"], row["form"]) for row in expected} >= {
        ("speling", "spelling"),
        (long_word[1:], long_word),
    }
    assert_rows_equal(
        group_spellings(
            word_occurrences(documents(spark, rows), 6).selectExpr("*", "0 n", "1 root")
        ),
        expected,
    )


def test_small_vocabulary_signatures_are_not_broadcast(spark):
    vocabulary = materialize(spark.sql("SELECT 'spelling' AS word, 5L AS n"))
    assert re.search(
        r"SortMergeJoin \[bucket#\d+L\], \[bucket#\d+L\], Inner",
        get_query_plan(find_one_edit_pairs(vocabulary, 6)),
    )


def test_input_without_words_returns_no_rows_and_ratio_allowing_cycles_raises(spark):
    empty_df = word_occurrences(documents(spark, []))
    assert (
        group_spellings(empty_df.union(spark.sql("SELECT 1L, string(NULL)"))).collect()
        == []
    )
    with pytest.raises(ValueError):
        group_spellings(empty_df, ratio=1)
