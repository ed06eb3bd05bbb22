"""Tests for approximation error bounds, exact graph results, and model performance on held-out data."""

import random
from itertools import combinations
from statistics import median

import numpy as np
import pytest

from chainlake.functions.hexes import ZERO_ADDRESS
from chainlake.operators import sketches
from chainlake.plans import insights, monitoring
from tests import models
from tests.dirty_data import address, stored_block, stored_transfer, word
from tests.support import Dataset, assert_rows_equal, collect_rows

TOKEN_USAGE_SQL = """
    SELECT chain_id, block_number, lower(token_address) AS token, lower(unnest([from_address, to_address])) AS account
    FROM stored_transfers WHERE is_canonical AND token_address != ''"""


def make_token_transfers(token: str, users: range) -> list[dict]:
    return [stored_transfer((token, user), user, user, token=token) for user in users]


def test_active_accounts(spark, large_sample):
    exact = large_sample.query(f"""
        WITH dated AS (
            FROM ({TOKEN_USAGE_SQL}) JOIN (
                SELECT chain_id, number AS block_number, arg_max(block_time, id)::DATE AS day
                FROM stored_blocks WHERE is_canonical GROUP BY ALL) USING (chain_id, block_number))
        SELECT token, d.day, count(*) FILTER (u.day = d.day) // 2 AS transfer_count,
            count(DISTINCT account) FILTER (u.day = d.day) AS active_day, count(DISTINCT account) AS active_week
        FROM (SELECT DISTINCT token, day FROM dated) d JOIN dated u USING (token)
        WHERE u.day BETWEEN d.day - 6 AND d.day
        GROUP BY ALL ORDER BY token, d.day""")
    estimates = sorted(
        insights.approx_active_addresses(spark, large_sample.path).collect()
    )
    assert [row[:3] for row in estimates] == [
        (row["token"], row["day"], row["transfer_count"]) for row in exact
    ]
    for name in ("active_day", "active_week"):
        assert [row[name] for row in estimates] == pytest.approx(
            [row[name] for row in exact], rel=0.05, abs=2
        )


def test_latency_quantiles(spark, dataset):
    exact = dataset.query("""
        SELECT chain_id, if(kind = 'processed', kind, operation) AS stage,
            list(duration_s ORDER BY duration_s) AS durations
        FROM (SELECT DISTINCT * FROM run_events)
        WHERE isfinite(duration_s) AND kind IN ('processed', 'rpc_ok') AND stage IS NOT NULL
        GROUP BY ALL ORDER BY chain_id, stage""")
    for row, group in zip(
        sorted(monitoring.approx_latency_quantiles(spark, dataset.path).collect()),
        exact,
        strict=True,
    ):
        durations, count = group["durations"], len(group["durations"])
        assert row[:4] == (group["chain_id"], group["stage"], count, durations[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            ranks = [
                rank
                for rank, value in enumerate(durations, start=1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_token_overlap(spark, large_sample):
    pairs = large_sample.query(
        f"""
        WITH users AS (
            SELECT *, count(*) OVER (PARTITION BY token) AS size
            FROM (SELECT DISTINCT token, account FROM ({TOKEN_USAGE_SQL}) WHERE account != '{ZERO_ADDRESS}') QUALIFY size >= 10)
        SELECT a.token AS a, b.token AS b, a.size AS size_a, b.size AS size_b, count(*) AS shared
        FROM users a JOIN users b ON a.account = b.account AND a.token < b.token GROUP BY ALL"""
    )
    exact = {
        (a, b, size_a, size_b): intersection_size
        / (size_a + size_b - intersection_size)
        for a, b, size_a, size_b, intersection_size in map(dict.values, pairs)
    }
    estimates = {
        row[:4]: row.similarity
        for row in insights.approx_token_overlap(spark, large_sample.path).collect()
    }
    similar_pairs = {pair for pair, similarity in exact.items() if similarity >= 0.3}
    assert len(similar_pairs) > 50 and len(
        similar_pairs & estimates.keys()
    ) >= 0.97 * len(similar_pairs)
    assert all(
        exact[pair] >= 0.15 and abs(exact[pair] - estimate) <= 0.1
        for pair, estimate in estimates.items()
    )


def test_token_overlap_with_more_users_than_sketch_slots(spark, tmp_path):
    transfers = (
        make_token_transfers("large", range(18_000))
        + make_token_transfers("part", range(5_600))
        + make_token_transfers("other", range(16_500, 24_000))
    )
    (pair,) = insights.approx_token_overlap(
        spark, Dataset.create(tmp_path, stored_transfers=transfers).path
    ).collect()
    assert {pair.token_a: pair.users_a, pair.token_b: pair.users_b} == {
        address("large"): 18_000,
        address("part"): 5_600,
    }
    assert pair.similarity == pytest.approx(5_600 / 18_000, abs=0.05)


def test_token_overlap_deduplicates_identical_user_sets_and_reports_all_pairs(
    spark, tmp_path, monkeypatch
):
    users = {f"spam {n}": range(30) for n in range(60)} | {
        f"echo {n}": range(10, 45) for n in range(20)
    }
    users |= {"apart": range(100, 130)}
    candidate_counts = []
    original_candidate_pairs = sketches._candidate_pairs

    def spy_candidate_pairs(token_groups):
        candidate_counts.append(
            (pairs := original_candidate_pairs(token_groups)).count()
        )
        return pairs

    monkeypatch.setattr(sketches, "_candidate_pairs", spy_candidate_pairs)
    monkeypatch.setattr("chainlake.primitives.ranges.REQUESTS_PER_SALT", 7)
    data = Dataset.create(
        tmp_path,
        stored_transfers=[
            row for item in users.items() for row in make_token_transfers(*item)
        ],
    )
    sets = {address(token): set(token_users) for token, token_users in users.items()}
    expected = [
        (
            a,
            b,
            len(sets[a]),
            len(sets[b]),
            pytest.approx(len(sets[a] & sets[b]) / len(sets[a] | sets[b]), abs=0.05),
        )
        for a, b in combinations(sorted(sets), 2)
        if sets[a] & sets[b]
    ]
    assert (
        sorted(map(tuple, insights.approx_token_overlap(spark, data.path).collect()))
        == expected
    )
    assert candidate_counts == [1]


def expected_components(transfers: list[dict]) -> list[dict]:
    component_by_account = models.components(models.account_links(transfers))
    return [
        {"account": account, "component": min(members), "component_size": len(members)}
        for account, members in component_by_account.items()
    ]


def test_connected_components(spark, dataset):
    assert_rows_equal(
        insights.address_components(spark, dataset.path),
        expected_components(dataset.rows("stored_transfers")),
    )


def test_connected_components_with_long_path_star_and_isolated_pairs(
    spark, tmp_path, small_tasks
):
    edges = (
        [(i, i + 1) for i in range(300)]
        + [("hub", -i) for i in range(1, 100)]
        + [((i, "a"), (i, "b")) for i in range(30)]
    )
    transfers = [stored_transfer(edge, *edge) for edge in edges]
    result = insights.address_components(
        spark, Dataset.create(tmp_path, stored_transfers=transfers).path
    )
    assert_rows_equal(result, expected_components(transfers))


def test_pagerank(spark, dataset):
    expected = models.pagerank(models.account_links(dataset.rows("stored_transfers")))
    assert_rows_equal(insights.address_pagerank(spark, dataset.path), expected)


def test_block_duration_model_outperforms_median_baseline(spark, sample):
    examples = sample.query("""
        SELECT DISTINCT event_id, chain_id, height, duration_s,
            (SELECT count(*) FROM stored_transfers t WHERE t.chain_id = e.chain_id AND block_number = height)
                AS transfer_count
        FROM run_events e
        WHERE kind = 'processed' AND height IS NOT NULL AND isfinite(duration_s)
            AND chain_id IN (SELECT chain_id FROM stored_transfers)""")
    result = insights.learn_block_duration(spark, sample.path)
    assert_rows_equal(
        result.drop("predicted_s"), [row for row in examples if row["height"] % 5 == 0]
    )
    rows = result.collect()
    train_median = median(row["duration_s"] for row in examples if row["height"] % 5)
    assert all(0 <= row.predicted_s < float("inf") for row in rows)
    baseline_error = median(abs(train_median - row.duration_s) for row in rows)
    assert (
        median(abs(row.predicted_s - row.duration_s) for row in rows)
        <= 0.7 * baseline_error
    )


def test_held_out_durations_do_not_leak_into_training(spark, sample, tmp_path):
    events = sample.rows("run_events")
    for event in events:
        if event["duration_s"] is not None and (event["height"] or 0) % 5 == 0:
            event["duration_s"] *= 100
    perturbed_data = Dataset.create(
        tmp_path, run_events=events, stored_transfers=sample.rows("stored_transfers")
    )
    expected = collect_rows(insights.learn_block_duration(spark, sample.path))
    assert_rows_equal(
        insights.learn_block_duration(spark, perturbed_data.path).drop("duration_s"),
        expected,
    )


def test_reorg_risk_ranks_replaced_blocks_higher(spark, large_sample):
    headers = models.normalize_headers(large_sample.rows("raw_blocks"))
    latest_hashes = {(row["chain_id"], row["number"]): row["hash"] for row in headers}
    labels = {
        models.block_key(row): row
        | {"was_replaced": latest_hashes[row["chain_id"], row["number"]] != row["hash"]}
        for row in headers
    }
    result = insights.learn_reorg_risk(spark, large_sample.path)
    assert_rows_equal(
        result.drop("risk"), [row for row in labels.values() if row["number"] % 5 == 0]
    )
    pdf = result.toPandas()
    replaced_risks, canonical_risks = (
        pdf.risk[pdf.was_replaced == label].to_numpy() for label in (True, False)
    )
    assert pdf.risk.between(0, 1).all()
    assert (np.sign(replaced_risks[:, None] - canonical_risks).mean() + 1) / 2 >= 0.85


def test_held_out_replacements_do_not_leak_into_training(spark, sample, tmp_path):
    headers = sample.rows("raw_blocks")
    held_out = [row for row in headers if row["number"] % 5 == 0]
    replacements = [
        row | {"seq": 10**12 + i, "hash": word("late rival")}
        for i, row in enumerate(held_out)
    ]
    result = insights.learn_reorg_risk(
        spark, Dataset.create(tmp_path, raw_blocks=headers + replacements).path
    )
    expected = [
        row | {"was_replaced": True}
        for row in collect_rows(insights.learn_reorg_risk(spark, sample.path))
    ]
    assert_rows_equal(result.where(result.hash != word("late rival")), expected)


def test_segments_explain_most_of_the_variance(spark, sample):
    pdf = insights.learn_address_segments(spark, sample.path).toPandas()
    feature_cols = ["sent_count", "received_count", "token_count"]
    features = np.log1p(pdf[feature_cols])
    within_cluster_sse = (
        ((features - features.groupby(pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert (
        pdf.segment.between(0, 7).all()
        and (pdf.groupby(feature_cols).segment.nunique() == 1).all()
    )
    assert pdf.account.is_unique and ZERO_ADDRESS not in set(pdf.account)


def test_flags_huge_mint_and_spam_airdrop_as_anomalies(spark, tmp_path):
    rng = random.Random(0)
    normal = [
        stored_transfer(i, i, i + 1, int(10 ** rng.uniform(17, 20))) for i in range(200)
    ]
    mint = stored_transfer("mint", 0, 1, 10**60) | {"from_address": ZERO_ADDRESS}
    spam = [stored_transfer(("drop", i), "spammer", i, 10**18) for i in range(40)]
    cold_start = stored_transfer("new", 0, 1, 10**70, token="new")
    data = Dataset.create(
        tmp_path,
        stored_transfers=[*normal, mint, *spam, cold_start],
        stored_blocks=[stored_block(1, 1)],
    )
    result = insights.learn_transfer_anomalies(spark, data.path)
    expected = [
        {"tx_hash": word("tx", "mint"), "anomaly": "huge_mint"},
        *(row | {"anomaly": "burst"} for row in spam),
    ]
    assert_rows_equal(
        result.where("anomaly IS NOT NULL").select("tx_hash", "anomaly"), expected
    )
    assert result.count() == 242


def test_flags_spam_airdrop_for_token_without_history(spark, tmp_path):
    normal = [stored_transfer(i, i, i + 1) for i in range(50)]
    spam = [stored_transfer(("drop", i), "spammer", i, token="new") for i in range(500)]
    data = Dataset.create(
        tmp_path, stored_transfers=normal + spam, stored_blocks=[stored_block(1, 1)]
    )
    flagged = insights.learn_transfer_anomalies(spark, data.path).where(
        "anomaly IS NOT NULL"
    )
    assert_rows_equal(
        flagged.select("tx_hash", "anomaly"),
        [row | {"anomaly": "burst"} for row in spam],
    )
