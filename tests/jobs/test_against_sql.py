import pytest

from arealis.catalog import JOBS
from arealis.plans.statements import statement_names
from tests.support.datasets import assert_same_rows


def test_all_jobs_run_concurrently_in_one_session(data):
    assert all(result.num_columns for result in data.results(JOBS).values())


@pytest.mark.parametrize("job", [name for name in statement_names() if name in JOBS])
def test_job_matches_reference_sql(data, job):
    assert_same_rows(data.result(job), data.expected(job))
