"""Check each named query against its reference SQL and the scalability rules for query plans."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from demandloom.plans.catalog import QUERIES
from demandloom.session import apply_default_tuning
from demandloom.sources.lookup import LookupTable
from tests.building import write_snapshot
from tests.comparing import (
    assert_matches_sql,
    get_query_plan,
    shuffles_unaggregated_quantities,
)

# These queries are approximate or nondeterministic; the estimate, model and streaming tests cover them.
QUERIES_WITHOUT_SQL = {
    "approx_active_carriers",
    "approx_daily_quantiles",
    "approx_heavy_articles",
    "demand_profile_clusters",
    "stream_new_carriers",
}

# Results must not depend on the session time zone or ANSI mode, so each snapshot uses different settings.
SETTINGS = {
    "sample": {"spark.sql.session.timeZone": "UTC", "spark.sql.ansi.enabled": "false"},
    "empty": {},
    "odd": {
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.ansi.enabled": "true",
    },
}

QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs/queries.md"
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|Exchange SinglePartition"
)


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


def assert_scalable(df: DataFrame) -> None:
    assert not UNSCALABLE_OPERATORS.search(get_query_plan(df))
    assert not shuffles_unaggregated_quantities(df)


@pytest.fixture(scope="module")
def inner_plans_checked() -> Iterator[None]:
    """Apply the scalability checks to intermediate writes and lookup tables. Restored snapshot copies are exempt."""
    original_write = DataFrameWriter.parquet
    original_lookup_init = LookupTable.__init__

    def checked_write(writer: DataFrameWriter, path: str) -> None:
        if "/demandloom-restored-" not in path:
            assert_scalable(writer._df)
        original_write(writer, path)

    def checked_lookup_init(lookup: LookupTable, rows: DataFrame) -> None:
        assert_scalable(rows)
        original_lookup_init(lookup, rows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", checked_write)
        patch.setattr(LookupTable, "__init__", checked_lookup_init)
        yield


def check_query(spark: SparkSession, name: str, snapshot_dir: str) -> int:
    result_df = QUERIES[name](spark, snapshot_dir)
    assert_scalable(result_df)
    if name in QUERIES_WITHOUT_SQL:
        return len(result_df.collect())
    return assert_matches_sql(result_df, snapshot_dir, get_reference_sql(name))


@pytest.fixture(scope="module")
def checks(
    request, spark, samples, odd_snapshot, tmp_path_factory, inner_plans_checked
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected checks concurrently, since each spends most of its time in single-threaded query planning."""
    empty_snapshot = write_snapshot(tmp_path_factory.mktemp("empty"))
    snapshot_dirs = {
        "sample": str(samples / "sf0.001"),
        "odd": odd_snapshot,
        "empty": empty_snapshot,
    }

    def run_check(name: str, data: str) -> int:
        session = spark.newSession()
        apply_default_tuning(session)
        for key, value in SETTINGS[data].items():
            session.conf.set(key, value)
        return check_query(session, name, snapshot_dirs[data])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["data"]): pool.submit(run_check, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.skipif(
    not QUERY_DOCS_PATH.exists(), reason="the documentation is not part of this copy"
)
def test_docs_list_every_query_with_its_docstring():
    lines = QUERY_DOCS_PATH.read_text().splitlines()
    documented_queries = {
        line.split("`")[1]: line.split("|")[2].strip()
        for line in lines
        if line.startswith("| `")
    }
    assert documented_queries == {
        name: query.__doc__ for name, query in QUERIES.items()
    }
