"""Test each plan against its reference SQL query and on an empty archive."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import adtally.plans
from adtally.analytics.layouts import LAYOUTS
from adtally.plans import loads
from adtally.schema import LOAD_TIME
from tests.comparing import assert_matches_sql

MODULES = [
    importlib.import_module(f"adtally.plans.{module.name}")
    for module in pkgutil.iter_modules(adtally.plans.__path__)
]
PLANS = {
    name: (plan, getattr(module, f"{name.upper()}_SQL", None))
    for module in MODULES
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__
    and not name.startswith("_")
    and "archive" in inspect.signature(plan).parameters
}


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Yield a function that returns a plan's result, running all selected plans concurrently."""
    futures = {}

    def run_plan(name, archive_path):
        return PLANS[name][0](spark, archive_path)

    def get_result(test_item, name, archive_path):
        for item in request.session.items:
            if item.function is test_item.function:
                key = (item.callspec.params["name"], archive_path)
                futures[key] = futures.get(key) or pool.submit(run_plan, *key)
        return futures[name, archive_path].result()

    pool = ThreadPoolExecutor(4)
    yield get_result
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name, (_, sql) in PLANS.items() if sql])
def test_plan_matches_reference_sql(request, result_of, archive, name):
    assert_matches_sql(result_of(request.node, name, archive), PLANS[name][1], archive)


@pytest.mark.parametrize(
    "name", [name for name in PLANS if name != "compare_partition_keys"]
)
def test_plan_returns_no_rows_for_empty_input(request, result_of, empty_archive, name):
    assert result_of(request.node, name, empty_archive).collect() == []


def test_layout_metrics_are_zero_for_empty_input(spark, empty_archive):
    rows = loads.compare_partition_keys(spark, empty_archive).collect()
    assert sorted(rows) == [(layout, 0, 0, 0, 0, 0, 0) for layout in sorted(LAYOUTS)]


def test_ingest_paged_feed_matches_sql_excluding_load_time(spark, archive):
    stored_df = loads.ingest_paged_feed(spark, archive)
    assert_matches_sql(stored_df.drop(LOAD_TIME), loads.PAGED_FACTS_SQL, archive)
    assert stored_df.select(LOAD_TIME).distinct().count() == 1


def test_compact_store_matches_sql_excluding_files_before(spark, archive):
    stats_df = loads.compact_store(spark, archive)
    assert_matches_sql(stats_df.drop("files_before"), loads.COMPACTED_DAYS_SQL, archive)
    assert not stats_df.filter("files_before > files_after").isEmpty()
