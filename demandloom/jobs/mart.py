"""Batch jobs that select main runs, build their rows and write them to the mart.

``progress`` lists runs (``werk``, ``laufdatum_ts``) to treat as loaded in addition to those in the mart,
such as the runs of a predecessor mart. ``plant`` limits a job to one plant.
Each job returns the runs it selected.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from demandloom.jobs.foundation import load_feed
from demandloom.model import MAIN_RUN_KEY, PROGRESS_SCHEMA
from demandloom.operators import runs
from demandloom.operators.feed import clean_feed
from demandloom.operators.mart import build_mart_rows
from demandloom.operators.selection import filter_store
from demandloom.sources.landing import DeliveryPeriods, LandingPaths, read_landing
from demandloom.sources.lookup import LookupTable
from demandloom.sources.mart_table import MartTable
from demandloom.sources.store import Store, StorePaths
from demandloom.sources.tables import read_or_empty


def load_pending_runs(
    spark: SparkSession,
    paths: StorePaths,
    mart: str,
    progress: str | None = None,
    plant: str | None = None,
) -> DataFrame:
    """Load main runs newer than their plant's latest loaded run. This is the daily incremental load."""
    return _load_selected_runs(
        runs.pending,
        filter_store(paths.read(spark), plant=plant),
        MartTable(spark, mart),
        progress,
    )


def load_skipped_runs(
    spark: SparkSession,
    paths: StorePaths,
    mart: str,
    progress: str | None = None,
    plant: str | None = None,
) -> DataFrame:
    """Backfill late-arriving main runs that the daily job skips because a newer run is already loaded."""
    return _load_selected_runs(
        runs.skipped,
        filter_store(paths.read(spark), plant=plant),
        MartTable(spark, mart),
        progress,
    )


def load_missing_runs(
    spark: SparkSession,
    paths: StorePaths,
    mart: str,
    progress: str | None = None,
    plant: str | None = None,
) -> DataFrame:
    """Load all main runs that are not yet loaded. On the initial load, this builds the whole mart."""
    return _load_selected_runs(
        runs.missing,
        filter_store(paths.read(spark), plant=plant),
        MartTable(spark, mart),
        progress,
    )


def rebuild_stale_runs(
    spark: SparkSession,
    landing: LandingPaths,
    paths: StorePaths,
    mart: str,
    progress: str | None = None,
    days: DeliveryPeriods = None,
) -> DataFrame:
    """Rebuild loaded runs made stale by the deliveries for ``days``. Call this after loading those deliveries."""
    store = paths.read(spark)
    table = MartTable(spark, mart)
    # Runs left incomplete by an interrupted rebuild still need to be rebuilt.
    loaded_df = loaded_runs(table, progress, with_unfinished=True)
    stale_df = runs.find_stale_runs(
        loaded_df, store.run_names, clean_feed(read_landing(spark, landing, days))
    )
    return build_runs(
        store,
        table,
        runs.find_comparison_runs(store.run_names).join(
            stale_df, list(MAIN_RUN_KEY), "left_semi"
        ),
    )


def feed_to_mart(
    spark: SparkSession,
    landing: LandingPaths,
    paths: StorePaths,
    mart: str,
    progress: str | None = None,
    days: DeliveryPeriods = None,
    rebuild_stale: bool = False,
) -> DataFrame:
    """Load deliveries into the store, then load pending runs from the store into the mart.

    With ``rebuild_stale``, stale runs are rebuilt first to avoid building pending runs twice.
    """
    load_feed(spark, landing, paths, days)
    if not rebuild_stale:
        return load_pending_runs(spark, paths, mart, progress)
    rebuilt_df = rebuild_stale_runs(spark, landing, paths, mart, progress, days)
    return rebuilt_df.unionByName(load_pending_runs(spark, paths, mart, progress))


def loaded_runs(
    table: MartTable, progress: str | None, with_unfinished: bool = False
) -> DataFrame:
    """Return the plant and timestamp of each run in the mart or in ``progress``. Either table may be missing."""
    mart_runs_df = table.runs(with_unfinished)
    if progress is None:
        return mart_runs_df
    return mart_runs_df.unionByName(
        read_or_empty(table.spark, progress, PROGRESS_SCHEMA).select(*MAIN_RUN_KEY)
    )


def build_runs(store: Store, table: MartTable, target_runs_df: DataFrame) -> DataFrame:
    """Build and write the main runs in ``target_runs_df``, which holds rows of ``find_comparison_runs``."""
    selected_runs = LookupTable(target_runs_df)
    if not selected_runs.is_empty:
        table.replace_runs(
            selected_runs, build_mart_rows(store, selected_runs.rows), gathered=True
        )
    return selected_runs.rows.select(*MAIN_RUN_KEY)


def _load_selected_runs(
    select_runs: Callable[[DataFrame, DataFrame], DataFrame],
    store: Store,
    table: MartTable,
    progress: str | None,
) -> DataFrame:
    return build_runs(
        store,
        table,
        select_runs(
            runs.find_comparison_runs(store.run_names), loaded_runs(table, progress)
        ),
    )
