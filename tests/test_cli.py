import pytest

from chainlake import cli
from chainlake.jobs import find_jobs
from chainlake.sources.store import Store


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "session_builder", lambda name: spark.builder)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(find_jobs()) <= set(capsys.readouterr().out.split())


def test_report_is_printed_to_stdout(dirty, capsys):
    cli.main(["store_status", dirty.path])
    assert "latest_finalized" in capsys.readouterr().out


def test_job_writes_store_and_output(spark, dirty, tmp_path):
    cli.main(
        [
            "delete_blocks_by_key",
            dirty.path,
            "--store",
            f"{tmp_path}/store",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert Store(spark, f"{tmp_path}/store").snapshot().version == 1
    assert not spark.read.parquet(f"{tmp_path}/result").isEmpty()


def test_stateful_job_requires_store_option(dirty, capsys):
    with pytest.raises(SystemExit):
        cli.main(["continuous_service", dirty.path, "--follow"])
    assert "--store" in capsys.readouterr().err
