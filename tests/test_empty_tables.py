"""Test that every job handles empty input tables, as in a new deployment."""

import pytest

from chainlake.jobs import find_jobs
from tests.support import Dataset, run_selected

JOBS = find_jobs()


@pytest.fixture(scope="module")
def results_without_input(request, spark, tmp_path_factory):
    empty_dataset = Dataset.create(tmp_path_factory.mktemp("empty"))
    return run_selected(
        request, lambda name: JOBS[name](spark, empty_dataset.path).collect()
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(results_without_input, name):
    assert results_without_input[name].result() == []
