"""Tests for conversation repair. All conversations are synthetic and deliberately corrupted."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, product
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

from chainlake.llm import conversation_repair, repair_search
from chainlake.llm.conversation_repair import repair_conversations, build_repair_reports
from chainlake.llm.repair_search import (
    START,
    STATES,
    EditCosts,
    TurnFeatures,
    cheapest_repair,
    suffix_bounds,
)
from tests.llm.support import CLASHING_COLUMNS
from tests.support import assert_rows_equal

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
WELL_FORMED = re.compile("(s?(ua)+)?")


def candidate_edits(turn: TurnFeatures, costs: EditCosts) -> list[tuple[str, int, str]]:
    """Return (edit code, cost, resulting role initial) for each allowed edit of a turn."""
    penalty = costs.truncated * turn.is_truncated
    keep_edits = [
        ("K", penalty, turn.initial or "?"),
        *(("R", penalty + costs.rerole, initial) for initial in "ua"),
    ]
    return [("D", costs.delete, ""), *([] if turn.must_go else keep_edits)]


def brute_force_repair(turns: list[TurnFeatures], costs: EditCosts) -> tuple[int, str]:
    """Find the cheapest repair by trying all edit scripts with up to one insert before each turn and two at the end."""
    inserts = [
        ("I" * len(roles), costs.insert * len(roles), roles)
        for roles in ("", "u", "a", "ua")
    ]
    steps = [
        choices
        for turn in turns
        for choices in (inserts[:3], candidate_edits(turn, costs))
    ]
    scripts = (zip(*script) for script in product(*steps, inserts))
    return min(
        (sum(cost), "".join(audit))
        for audit, cost, roles in scripts
        if WELL_FORMED.fullmatch("".join(roles))
    )


def dynamic_programming_repair(turns: list[TurnFeatures]) -> tuple[int, str, str]:
    """Return (cost, audit, role initials), keeping the best script per final role to scale to long conversations."""

    @cache
    def is_valid_prefix(initials: str) -> bool:
        return any(
            WELL_FORMED.fullmatch(initials + suffix) for suffix in ("", "a", "ua")
        )

    def extend_scripts(scripts: list[tuple], choices: list[tuple]) -> list[tuple]:
        candidates = [
            (cost + edit_cost, audit + edit, roles + role)
            for (cost, audit, roles), (edit, edit_cost, role) in product(
                scripts, choices
            )
            if is_valid_prefix(roles + role)
        ]
        return list(
            {
                script[2][-1:]: script for script in sorted(candidates, reverse=True)
            }.values()
        )

    scripts, inserts = [(0, "", "")], [
        ("I" * len(roles), 2 * len(roles), roles) for roles in ("", "u", "a", "ua")
    ]
    for turn in turns:
        edit_pairs = product(inserts, candidate_edits(turn, EditCosts()))
        scripts = extend_scripts(
            scripts, [tuple(a + b for a, b in zip(*pair)) for pair in edit_pairs]
        )
    return min(
        script
        for script in extend_scripts(scripts, inserts)
        if WELL_FORMED.fullmatch(script[2])
    )


def reference_reports(rows: list[tuple]) -> list[dict]:
    conversations = defaultdict(list)
    for conv_id, turn, *content in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, *(" " if v is None else v for v in content))
        )
    return [
        {"conv_id": conv_id} | build_conversation_report(sorted(turns))
        for conv_id, turns in conversations.items()
    ]


def build_conversation_report(turns: list[tuple]) -> dict:
    contents = [turn[2:] for turn in turns]
    defects = []
    for i, (_, text) in enumerate(contents):
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
        is_duplicate = contents[i] in contents[:i]
        checks = {
            "blank": not stripped,
            "duplicate": is_duplicate,
            "truncated": stripped[-1:] not in ".!?",
        }
        defects.append(
            next((name for name, detected in checks.items() if detected), None)
        )
    features = [
        TurnFeatures(r[:1], d in ("blank", "duplicate"), d == "truncated")
        for (r, _), d in zip(contents, defects)
    ]
    cost, audit, initials = dynamic_programming_repair(features)
    remaining = iter(contents)
    roles = iter(initials)
    lines = []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(remaining)
        if edit != "D":
            new_role = {"u": "user", "a": "assistant"}.get(next(roles))
            lines.append(f"{role if edit == 'K' else new_role}:{text}")
    turn_numbers = {turn[1] for turn in turns if turn[0]}
    return {
        name: defects.count(name) for name in ("blank", "duplicate", "truncated")
    } | {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        "illegal": sum(
            a.initial + b.initial not in ("su", "ua", "au")
            for a, b in pairwise(features)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def random_shapes(rng: random.Random, count: int) -> list[TurnFeatures]:
    defect_flags = rng.choices(
        [(False, False), (False, True), (True, False)], [3, 2, 1], k=count
    )
    return [TurnFeatures(rng.choice("uuaasx"), *flags) for flags in defect_flags]


def generate_edge_case_log(seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    roles = (
        ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    )
    for conv_id in [None, *range(60)]:
        count = 150 if conv_id == 7 else rng.randrange(1, 12)
        texts = [
            None,
            "",
            " \t\n",
            "Done. \n",
            "É ",
            *(f"Turn {n}{rng.choice('.!? ')}" for n in range(count)),
        ]
        turn_numbers = [None, *range(-2, 2 * count)]
        rows += [
            (conv_id, rng.choice(turn_numbers), rng.choice(roles), rng.choice(texts))
            for _ in range(count)
        ]
    return (
        rows
        + rows[::9]
        + [(60, None, "user", "Again.")] * 40
        + [(61, 0, "user", "long " * 300_000)]
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=3, delete=1, insert=2, truncated=2)]
)
def test_search_matches_brute_force(costs):
    rng = random.Random(0)
    for _ in range(60):
        turns = random_shapes(rng, rng.randrange(4))
        assert cheapest_repair(turns, START, None, costs) == brute_force_repair(
            turns, costs
        )


def test_search_matches_dynamic_programming_on_long_conversations_and_lower_bounds_hold():
    rng = random.Random(1)
    for count in [*range(1, 30), 256]:
        turns = random_shapes(rng, count)
        assert (
            cheapest_repair(turns, START, None, EditCosts())
            == dynamic_programming_repair(turns)[:2]
        )
        bounds = suffix_bounds(turns, EditCosts())[0]
        for start, goal in product(STATES, (*STATES, None)):
            repair = cheapest_repair(turns, start, goal, EditCosts())
            assert repair is None or bounds[start] <= repair.cost


def test_lower_bounds_do_not_change_repairs_for_any_state_pair(monkeypatch):
    rng = random.Random(3)
    cases = [
        (
            random_shapes(rng, rng.randrange(12)),
            start,
            goal,
            EditCosts(*rng.choices(range(1, 6), k=4)),
        )
        for start, goal, _ in product(STATES, (*STATES, None), range(40))
    ]
    repairs_with_bounds = [cheapest_repair(*case) for case in cases]
    monkeypatch.setattr(
        repair_search,
        "suffix_bounds",
        lambda turns, _: [(0,) * len(STATES)] * (len(turns) + 1),
    )
    assert repairs_with_bounds == [cheapest_repair(*case) for case in cases]


@pytest.mark.parametrize("initial", [None, "u", "s", "x"])
def test_expansions_per_turn_are_bounded_for_long_corrupt_conversations_with_many_ties(
    monkeypatch, initial
):
    turns = (
        [TurnFeatures(initial, False, True)] * 500
        if initial
        else random_shapes(random.Random(4), 500)
    )
    for goal in (*STATES, None):
        with monkeypatch.context() as patch:
            patch.setattr(
                repair_search, "_edits", edits_spy := Mock(wraps=repair_search._edits)
            )
            cheapest_repair(turns, START, goal, EditCosts())
        assert edits_spy.call_count < 20 * len(turns)


def test_breaks_cost_tie_between_delete_and_insert_lexicographically(spark):
    turns = [
        ("system", "Be brief."),
        *(("user", text) for text in ("Hi!", "Hi!", "Hello", "Why?", " ")),
    ]
    chat_log = spark.createDataFrame(
        [(1, 2 * n, *turn) for n, turn in enumerate(turns)], SCHEMA
    )
    (row,) = repair_conversations(chat_log).collect()
    assert tuple(row)[:-1] == (1, 0, 1, 5, 1, 1, 1, 4, 11, min("KKDRKDI", "KKDDRD"))
    assert row.turns == [turns[0], turns[1], ("assistant", "Why?")]


@pytest.mark.parametrize(
    "limits", [{}, {"part_turns": 1}, {"part_turns": 7, "part_bytes": 30}]
)
def test_edge_case_repairs_match_reference_regardless_of_part_limits(spark, limits):
    rows = generate_edge_case_log(len(limits))
    extra_columns = {
        name: lit("extra")
        for name in (*CLASHING_COLUMNS, "part", "turns", "audit")
        if name != "turn"
    }
    repaired = repair_conversations(
        spark.createDataFrame(rows, SCHEMA).withColumns(extra_columns), **limits
    )
    assert_rows_equal(build_repair_reports(repaired), reference_reports(rows))
    max_part_turns = repaired.selectExpr("max(length(replace(audit, 'I')))").first()[0]
    assert max_part_turns <= limits.get("part_turns", 256)


def test_multilevel_path_selection_matches_reference_repairs(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PARTS_PER_STRETCH", 5)
    rng = random.Random(2)
    roles = ["user", "user", "assistant", "assistant", "system"]
    texts = [f"Turn {n}{end}" for n in range(300) for end in ("", ".")]
    rows = [
        (n, 2 * turn, rng.choice(roles), rng.choice(texts))
        for n in range(100, 140)
        for turn in range(n)
    ]
    rows += (
        generate_edge_case_log(3)
        + [(99, turn, "user", "") for turn in range(70)]
        + [(99, 70, "system", "Late.")]
    )
    repaired = repair_conversations(
        spark.createDataFrame(rows, SCHEMA), part_turns=2
    ).persist()
    assert_rows_equal(build_repair_reports(repaired), reference_reports(rows))
    assert (
        repaired.groupBy("conv_id", "n_parts")
        .count()
        .filter("count != n_parts")
        .isEmpty()
    )
    repaired.unpersist()


def test_empty_input_returns_no_rows_and_zero_edit_cost_raises(spark):
    chat_log = spark.createDataFrame([], SCHEMA)
    assert build_repair_reports(repair_conversations(chat_log)).collect() == []
    with pytest.raises(ValueError):
        repair_conversations(chat_log, EditCosts(insert=0))
