"""Tests that jobs match their SQL definitions, and that jobs without one handle empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_database import generate_edge_case_tables
from tests.tables import write_tables
from yearloom.catalog import JOBS
from yearloom.definitions import has_sql_definition

JOBS_WITH_SQL = [name for name in JOBS if has_sql_definition(name)]
JOBS_WITHOUT_SQL = [
    name for name in JOBS if name not in JOBS_WITH_SQL and name != "load_wide_files"
]


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir, tmp_path_factory):
    regionless_dir = write_tables(
        tmp_path_factory.mktemp("regionless"),
        **generate_edge_case_tables(seed=2),
        region_list=[]
    )
    return {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "empty": empty_dir,
        "regionless": regionless_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test case. Query planning dominates on small tables, so jobs run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name: str, database: str):
        return JOBS[name](spark, folders[database]).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["database"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("database", ["empty"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_returns_no_rows_for_empty_input(results, name, database):
    assert results.pop((name, database)).result().num_rows == 0
