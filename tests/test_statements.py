"""Every job with a reference SQL query returns the same rows as that query."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from snowline import plans, statements, streaming
from tests import odd_tables
from tests.support import assert_matches_sql

MODULES = [
    importlib.import_module(module.name)
    for package in (plans, streaming)
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
]
JOBS = {
    name: job
    for module in MODULES
    for name, job in vars(module).items()
    if name in statements.names() and job.__module__ == module.__name__
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request, spark, tmp_path_factory):
    return odd_tables.prepare_input_folder(request.param, tmp_path_factory)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a future per selected job. Jobs run concurrently because they are mostly idle on small tables."""
    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda job: job(spark, folder).toArrow(), JOBS[name])
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(name, folder, results):
    assert_matches_sql(results[name].result(), statements.build_query(name), folder)
