import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.sql_checks import assert_matches_sql
from tripwell.jobs.expected import SQL_FOLDER, load_expected_sql
from tripwell.jobs.registry import JOBS

JOBS_WITH_REFERENCE_SQL = sorted(
    {file.stem for file in SQL_FOLDER.glob("*.sql")} - {"shared_definitions"}
)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected jobs, run concurrently since small jobs mostly wait."""
    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for item in request.session.items:
            if item.originalname == "test_job_returns_what_its_sql_states":
                job = item.callspec.params["job"]
                archive = request.getfixturevalue(item.callspec.params["archive"])
                futures[job, archive] = pool.submit(JOBS[job], spark, str(archive))
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_returns_what_its_sql_states(results, archive, job):
    result = results[job, archive].result()
    assert_matches_sql(result.drop("load_id"), archive, load_expected_sql(job))
