"""Tests for toxicity scoring. The insults and their misspellings are synthetic test data."""

import math
import random
import re
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainlake.llm.abuse_evidence import AbuseScanner, ContextRules, Term
from chainlake.llm.fuzzy_lexicon import LexiconTrie
from chainlake.llm.toxicity import ToxicityModel, fit_toxicity_model
from tests.llm.support import documents, labels, generate_words

LEXICON = [Term("numpty", 2), Term("twit", 1), Term("oaf", 0)]


@cache
def distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    return min(
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("abé", min_size=1, max_size=6), st.integers(0, 2)), max_size=8
    ),
    st.lists(st.text("abé😀", max_size=8), max_size=12),
    st.sampled_from(["", "a" * 23]),
)
def test_trie_matches_exactly_the_words_within_edit_distance(lexicon, words, prefix):
    lexicon, words = [(prefix + term, max_edits) for term, max_edits in lexicon], [
        prefix + word for word in words
    ]
    trie = LexiconTrie(
        [term for term, _ in lexicon], [max_edits for _, max_edits in lexicon]
    )
    assert sorted(trie.match(pa.array(words, pa.string())).T.tolist()) == [
        [word_index, term_index, distance(word, term)]
        for word_index, word in enumerate(words)
        for term_index, (term, max_edits) in enumerate(lexicon)
        if distance(word, term) <= max_edits
    ]


@pytest.mark.parametrize(
    ("text", "total"),
    [
        ("What a NUMPTY!", 1),
        ("what a n*mpty", 0.8),
        ("such a nuumptyy—really", 0.64),
        ("a loaf of bread", 0),
        ("you’re a twit", 1.5),
        ("they said twit", 0.5),
        ('"you twit" is rude', 0.2),
        ("the word «twit» is rude", 0.1),
        ('a 5" nail\ntwit and a 3" one', 1),
        ('"fine" twit "fine"', 1),
        (f"said {'x ' * 12}twit", 1),
    ],
)
def test_match_is_weighted_by_edit_distance_and_context(text, total):
    evidence = (
        AbuseScanner(LEXICON, ContextRules())
        .scan(pa.array(['said you "', text, '" you']))
        .to_pylist()
    )
    assert [row["total"] for row in evidence] == pytest.approx([0, total, 0])


def test_flags_direct_abuse_but_not_quoted_abuse(spark):
    rows = [
        (1, "You tw1t, you utter numpty."),
        (2, "The report quoted “you tw1t, you utter numpty” in full."),
    ]
    scores = dict(
        ToxicityModel(LEXICON)
        .apply(documents(spark, rows))
        .select("doc_id", "toxicity")
        .collect()
    )
    assert scores[2] < 0.5 < scores[1]


def test_mined_lexicon_detects_misspellings_anywhere_in_edge_case_rows(spark):
    rng = random.Random(0)
    insults = (
        rng.choices(["grobnick", "flurgwit", "snarfhög"], k=3 * (n % 8 == 0))
        for n in range(240)
    )
    rows = [
        (
            n,
            " ".join(
                rng.sample(generate_words(rng, 60) + doc_insults, 60 + len(doc_insults))
            ),
        )
        for n, doc_insults in enumerate(insults)
    ]
    clean = " ".join(generate_words(rng, 50_000))
    edge_cases = [
        (300, None),
        (301, ""),
        (None, "語"),
        (302, clean),
        (303, f"{clean} gr0bnick FLURGWITT, snarfhog grobnik"),
    ]
    near_duplicates = {n: f"harmless {rows[0][1]} {n}" for n in range(400, 420)}
    docs = documents(spark, [*rows, *edge_cases, rows[8], *near_duplicates.items()])
    label_rows = [
        *((n, int(n % 8 == 0)) for n in range(240)),
        *((n, 1) for n in near_duplicates),
        (300, 0),
        (1, None),
    ]
    model = fit_toxicity_model(docs, labels(spark, label_rows))
    assert {term[:2] for term in model.lexicon} == {
        ("grobnick", 2),
        ("flurgwit", 2),
        ("snarfhög", 2),
    }
    scored_df = model.apply(docs)
    assert (
        scored_df.columns == [*docs.columns, "toxicity"]
        and scored_df.filter("toxicity BETWEEN 0 AND 1").count() == 266
    )
    assert {row.doc_id for row in scored_df.filter("toxicity >= 0.5").collect()} == {
        *range(0, 240, 8),
        303,
        *near_duplicates,
    }


def test_lexicon_excludes_benign_words_from_toxic_near_duplicates(spark):
    rng = random.Random(1)
    rows = [
        (n, " ".join([*generate_words(rng, 60), *["grobnick"] * (n < 30)]))
        for n in range(900)
    ]
    original = [*generate_words(rng, 100), "harmless", "grobnick"]
    for n in range(1000, 1060):
        edit_positions = rng.sample(range(100), 2)
        rows.append(
            (
                n,
                " ".join(
                    f"{n}-{pos}" if pos in edit_positions else word
                    for pos, word in enumerate(original)
                ),
            )
        )
    labels_df = labels(spark, [(n, int(n < 30 or n >= 1000)) for n, _ in rows])
    assert [
        term.word
        for term in fit_toxicity_model(documents(spark, rows), labels_df).lexicon
    ] == ["grobnick"]


def test_heavily_edited_duplicates_of_toxic_text_without_lexicon_matches_count_once(
    spark,
):
    rng = random.Random(3)
    rows = [
        (n, " ".join([*generate_words(rng, 60), *["grobnick"] * (n < 30)]))
        for n in range(300)
    ]
    original = [*generate_words(rng, 200), "harmless"]
    rows.append((1000, " ".join(original)))
    for n in range(1001, 1040):
        edit_positions = rng.sample(range(200), 16)
        rows.append(
            (
                n,
                " ".join(
                    f"{n}x{pos}" if pos in edit_positions else word
                    for pos, word in enumerate(original)
                ),
            )
        )
    labels_df = labels(spark, [(n, int(n < 30 or n >= 1000)) for n, _ in rows])
    assert [
        term.word
        for term in fit_toxicity_model(documents(spark, rows), labels_df).lexicon
    ] == ["grobnick"]


@pytest.mark.parametrize("distinct_texts", [1, 800], ids=["copies", "explained"])
def test_detects_rare_language_insult_when_a_third_of_rows_are_toxic(
    spark, distinct_texts
):
    rng = random.Random(2)

    def make_common_text(*insults: str) -> str:
        return " ".join([*generate_words(rng, 30), *insults])

    def make_rare_text(*insults: str) -> str:
        return " ".join([make_common_text()[::-1], *insults])

    clean = [
        *(make_common_text() for _ in range(1440)),
        *(make_rare_text() for _ in range(97)),
    ]
    toxic = [
        *(make_common_text("grobnick") for _ in range(60)),
        *(make_rare_text("snarfhög") for _ in range(3)),
    ]
    bulk_toxic = [make_common_text("grobnick") for _ in range(distinct_texts)] * (
        800 // distinct_texts
    )
    rows = list(enumerate([*clean, *toxic, *bulk_toxic]))
    model = fit_toxicity_model(
        documents(spark, rows),
        labels(spark, [(n, int(n >= len(clean))) for n, _ in rows]),
    )
    assert {term.word for term in model.lexicon} == {"grobnick", "snarfhög"}
    held_out_docs = documents(
        spark,
        enumerate(
            [
                make_common_text(),
                make_rare_text(),
                make_common_text("grobnick"),
                make_rare_text("snarfhög"),
            ]
        ),
    )
    assert {
        row.doc_id
        for row in model.apply(held_out_docs).filter("toxicity >= 0.5").collect()
    } == {2, 3}


def test_only_seed_terms_match_without_labels(spark):
    model = fit_toxicity_model(documents(spark, []), labels(spark, []), LEXICON)
    assert (
        model.lexicon == LEXICON and model.apply(documents(spark, [])).collect() == []
    )
    assert (
        ToxicityModel([]).apply(documents(spark, [(1, "you twit")])).first().toxicity
        < 0.1
    )


def test_large_lexicon_is_not_truncated(spark):
    rng = random.Random(0)
    # Use random letter sequences as synthetic insults.
    insults = ["".join(rng.choices("cfghjqwxy", k=9)) for _ in range(1500)]
    texts = [" ".join([*generate_words(rng, 5), insult]) for insult in insults * 4]
    texts += [" ".join(generate_words(rng, 200)) for _ in range(2500)]
    labels_df = labels(spark, ((n, int(n < 6000)) for n in range(len(texts))))
    model = fit_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    held_out_docs = documents(
        spark,
        [
            (n, " ".join([*generate_words(rng, 8), insult]))
            for n, insult in enumerate(insults)
        ],
    )
    assert model.apply(held_out_docs).filter("toxicity >= 0.5").count() >= 0.95 * len(
        insults
    )


def reference_toxicity_score(text: str | None, model: ToxicityModel) -> float:
    """Score a text word by word. Supports only lowercase words, spaces, newlines and double quotes."""
    words, quote_spans, rules, scores = [], [], model.rules, {}
    for line in (text or "").split("\n"):
        quote_positions = []
        for token in re.findall('"|[a-z]+', line):
            quote_positions += [len(words)] * (token == '"')
            words += [token] * (token != '"')
        quote_spans += zip(quote_positions[::2], quote_positions[1::2])
    for pos, word in enumerate(words):
        term_distances = ((term, distance(word, term.word)) for term in model.lexicon)
        if weights := [
            term.weight * rules.per_edit**edits
            for term, edits in term_distances
            if edits <= term.max_edits
        ]:
            left_context = words[max(pos - rules.window, 0) : pos]
            right_context = words[pos : pos + rules.window + 1]
            is_quoted = any(
                0 <= min(pos - start, end - 1 - pos) <= rules.window
                for start, end in quote_spans
            )
            is_addressed = not is_quoted and not set(rules.addressing_words).isdisjoint(
                left_context + right_context
            )
            is_reported = not is_addressed and not set(
                rules.reporting_words
            ).isdisjoint(left_context)
            context_weight = (
                rules.quoted**is_quoted
                * rules.addressed**is_addressed
                * rules.reported**is_reported
            )
            scores[pos] = max(weights) * context_weight
    window_sums = (
        sum(
            score
            for other_pos, score in scores.items()
            if abs(other_pos - pos) <= rules.window
        )
        for pos in scores
    )
    features = (
        sum(scores.values()),
        max(window_sums, default=0),
        100 * sum(scores.values()) / max(len(words), 25),
    )
    logit = model.weights[0] + sum(
        weight * math.log1p(feature)
        for weight, feature in zip(model.weights[1:], features)
    )
    return 1 / (1 + math.exp(-logit))


def test_scores_match_reference_implementation(spark):
    rng = random.Random(0)
    model = ToxicityModel([*LEXICON, Term("twits", 1, 0.5)], ContextRules(window=3))
    tokens = [
        *"numpty nmpty twit twits twat oaf you said".split(),
        '"',
        '"',
        "\n",
        *generate_words(rng, 12),
    ]
    rows = [
        (0, None),
        (1, ""),
        *((n, " ".join(rng.choices(tokens, k=n // 3))) for n in range(2, 300)),
    ]
    scores = dict(
        model.apply(documents(spark, rows)).select("doc_id", "toxicity").collect()
    )
    assert scores == pytest.approx(
        {n: reference_toxicity_score(text, model) for n, text in rows}, abs=1e-5
    )
