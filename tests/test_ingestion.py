"""Tests that ingestion is lossless: every record is either loaded or quarantined exactly once."""

import json

import pytest

from chainlake.plans import ingestion
from chainlake.sources.store import Store
from tests import models
from tests.dirty_data import START, address, word
from tests.support import Dataset, assert_rows_equal, collect_rows

ENTRY = {
    "address": address(1),
    "topics": [],
    "data": "0x",
    "blockNumber": "0x1A",
    "blockHash": word(1),
    "transactionHash": word(2),
    "logIndex": "0x0",
}


def responses(*bodies: str | None) -> list[dict]:
    common_fields = {"chain_id": 1, "rpc_method": "eth_getLogs", "received_at": START}
    return [
        common_fields | {"response_id": i, "body": body}
        for i, body in enumerate(bodies)
    ]


def test_invalid_responses_and_entries_are_quarantined_with_reason(spark, tmp_path):
    # The invalid responses are synthetic test data.
    valid_json = json.dumps({"result": [None, ENTRY, ENTRY | {"topics": "0x"}]})
    bodies = [
        valid_json,
        valid_json[:-1],
        None,
        '{"result": null}',
        '{"result": [ ]}',
        '{"result": {}}',
        r'{"error": {"message": "timeout"}}',
    ]
    store = Store(spark)
    ingested = ingestion.ingest_rpc_logs(
        spark,
        Dataset.create(tmp_path, rpc_responses=responses(*bodies) * 2).path,
        store.root,
    )
    assert ingested.select("response_id", "position", "block_number").collect() == [
        (0, 1, 26)
    ]
    quarantined = store.read(ingestion.QUARANTINED_RESPONSES)
    assert sorted(
        quarantined.select("response_id", "position", "reason").collect()
    ) == [
        (0, 0, "bad_entry"),
        (0, 2, "bad_entry"),
        (1, None, "malformed"),
        (2, None, "no_answer"),
        (3, None, "empty"),
        (5, None, "bad_result"),
        (6, None, "retryable"),
    ]
    assert quarantined.filter("response_id = 1").first().body == valid_json[:-1]


def test_parsing_rejects_json_injection_and_allows_duplicate_keys(spark, tmp_path):
    # The invalid responses are synthetic test data.
    valid_json = json.dumps({"result": [ENTRY]})
    outcome_by_body = {
        valid_json + '],"x":[{}': "malformed",
        valid_json + ',{}]} "': "malformed",
        valid_json + "," + valid_json: "malformed",
        '{"error": {"code": 1, "code": 1, "message": "timeout", "data": {"a": 1, "a": 2}}}': "retryable",
        '{"error": {"message": "timeout"}, "result": {"a": 1, "a": 2}}': "retryable",
        json.dumps({"error": json.dumps({"message": "timeout"})}): "fatal",
        '{"error": ""}': "fatal",
    }
    data = Dataset.create(tmp_path, rpc_responses=responses(*outcome_by_body))
    store = Store(spark)
    triaged = sorted(ingestion.rpc_response_triage(spark, data.path).collect())
    assert [row.outcome for row in triaged] == list(outcome_by_body.values())
    assert ingestion.ingest_rpc_logs(spark, data.path, store.root).isEmpty()
    quarantined = sorted(store.read(ingestion.QUARANTINED_RESPONSES).collect())
    assert [row.reason for row in quarantined] == list(outcome_by_body.values())


def test_double_encoded_json_is_not_ingested(spark, tmp_path):
    results = [json.dumps([ENTRY]), [json.dumps(ENTRY), [ENTRY], ENTRY]]
    data = Dataset.create(
        tmp_path,
        rpc_responses=responses(
            *(json.dumps({"result": result}) for result in results)
        ),
    )
    assert ingestion.ingest_rpc_logs(spark, data.path).select(
        "response_id", "position"
    ).collect() == [(1, 2)]


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_rpc_blocks,
        ingestion.ingest_rpc_logs,
        ingestion.quarantine_raw_logs,
    ],
)
def test_incremental_runs_append_only_new_records(spark, dirty, tmp_path, job):
    tables = {name: dirty.rows(name) for name in ("rpc_responses", "raw_logs")}
    data = Dataset.create(
        tmp_path, **{name: rows[::2] for name, rows in tables.items()}
    )
    store = Store(spark)
    job(spark, data.path, store.root)
    data.land(**tables)
    full_load_store = Store(spark)
    expected = collect_rows(job(spark, data.path, full_load_store.root))
    for _ in range(2):
        assert_rows_equal(job(spark, data.path, store.root), expected)
    assert_rows_equal(
        store.read(ingestion.QUARANTINED_RESPONSES),
        collect_rows(full_load_store.read(ingestion.QUARANTINED_RESPONSES)),
    )


def test_logs_are_split_into_valid_and_quarantined_without_modification(spark, dirty):
    store = Store(spark)
    ingestion.quarantine_raw_logs(spark, dirty.path, store.root)
    valid_logs = store.read(ingestion.VALID_LOGS)
    all_logs = valid_logs.union(
        store.read(ingestion.QUARANTINED_LOGS).select(*valid_logs.columns)
    )
    assert_rows_equal(all_logs, models.deduplicate_and_sort(dirty.rows("raw_logs")))


def test_address_checksums(spark, dataset):
    logs = models.decode_transfer_logs(dataset.rows("raw_logs"))
    addresses = {
        log[name]
        for log in logs
        for name in ("token_address", "from_address", "to_address")
    }
    expected = [
        {"address": checksummed.lower(), "checksummed": checksummed}
        for checksummed in addresses
    ]
    assert_rows_equal(ingestion.address_checksums(spark, dataset.path), expected)
