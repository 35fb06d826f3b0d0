"""Verify that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.sample_pages import EDGE_CASE_PAGES
from tests.statements import STATEMENTS
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    sample_folder,
    settings,
    write_tables,
)


@pytest.fixture(scope="module", params=["sf0.01", "odd", "handmade", "empty"])
def comparisons(request, spark, tmp_path_factory):
    """Yield a mapping of each selected job to a future for its comparison on one dataset.

    The comparisons spend most of their time waiting, so four run concurrently.
    """
    if request.param == "handmade":
        tables = generate_edge_case_tables(seed=1) | {"city_pages": EDGE_CASE_PAGES * 2}
        data_dir = write_tables(tmp_path_factory.mktemp("handmade"), **tables)
    elif request.param == "empty":
        data_dir = write_tables(tmp_path_factory.mktemp("empty"))
    else:
        data_dir = sample_folder(request.param)

    def compare(job):
        assert_matches_sql(job(spark, data_dir), data_dir, STATEMENTS[job])

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    jobs = dict.fromkeys(item.callspec.params["job"] for item in selected_tests)
    with settings(spark, LARGE_DATA_CONF if request.param == "handmade" else {}):
        with ThreadPoolExecutor(4) as pool:
            yield {job: pool.submit(compare, job) for job in jobs}


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
