"""Queries that look up runs and reconstruct them by carrier and week."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from demandloom.model import MAIN_RUN_KEY, MAIN_TYPE, RUN_KEY
from demandloom.operators import history, rebuild, runs
from demandloom.operators.feed import clean_feed
from demandloom.operators.selection import (
    is_in_run,
    filter_store,
    filter_main_runs,
    filter_by_runs,
)
from demandloom.sources.lookup import LookupTable
from demandloom.sources.snapshot import Snapshot


def pending_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plant's queue of main runs that are newer than its latest run in the mart."""
    snapshot = Snapshot(spark, folder)
    return runs.pending(
        runs.main_runs(snapshot.read("stored_runs")), snapshot.progress()
    ).orderBy(*MAIN_RUN_KEY)


def comparison_runs(spark: SparkSession, folder: str) -> DataFrame:
    """For each main run, find the same plant's preceding run of each calculation type."""
    return runs.find_comparison_runs(Snapshot(spark, folder).read("stored_runs"))


def stale_mart_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find mart runs that are stale because the feed redelivers them or delivers one of their comparison runs."""
    snapshot = Snapshot(spark, folder)
    return runs.find_stale_runs(
        snapshot.progress(),
        snapshot.read("stored_runs"),
        clean_feed(snapshot.read("demand_feed")),
    )


def mart_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each plant's latest stored and latest loaded main run, with counts of pending and skipped runs."""
    snapshot = Snapshot(spark, folder)
    return runs.compute_mart_freshness(
        runs.main_runs(snapshot.read("stored_runs")), snapshot.progress()
    )


def missing_main_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find weeks that need redelivery: the plant's main run is neither stored with daily rows nor in the feed."""
    snapshot = Snapshot(spark, folder)
    stored_runs = rebuild.get_carriers_with_days(
        filter_main_runs(snapshot.store())
    ).select(*RUN_KEY)
    delivered_runs = clean_feed(snapshot.read("demand_feed")).select(*RUN_KEY)
    return runs.find_weeks_without_run(
        runs.main_runs(stored_runs.unionByName(delivered_runs))
    )


def run_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stored runs by carrier and ISO week."""
    return rebuild.build_run_weeks(Snapshot(spark, folder).store())


def run_lookup(
    spark: SparkSession,
    folder: str,
    rechnung: str = MAIN_TYPE,
    plant: str = "07",
    run_time: datetime = datetime(2026, 9, 19, 1, 46, 46, tzinfo=UTC),
) -> DataFrame:
    """Return one run by carrier and ISO week, read from the partitioned run and quantity tables."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.store()
    run_filter = is_in_run(rechnung, plant, run_time)
    if not snapshot.is_partitioned("stored_quantities"):
        # For an unpartitioned export, restore only the requested run into partition directories.
        runs_path, quantities_path = snapshot.restore(
            "stored_runs", "stored_quantities", only=run_filter
        )
        paths = replace(
            snapshot.store_paths(), runs=runs_path, quantities=quantities_path
        )
        store = replace(
            paths.read(spark), folders=paths.ledger(spark).entries_or_scan()
        )
    return rebuild.build_run_weeks(
        filter_store(store, rechnung=rechnung, plant=plant, run_time=run_time)
    )


def run_weeks_as_of(
    spark: SparkSession,
    folder: str,
    moment: datetime = datetime(2026, 9, 19, 1, 14, 35, tzinfo=UTC),
    plant: str | None = None,
    rechnung: str | None = None,
) -> DataFrame:
    """Return the point-in-time weekly plan from each plant's latest run of each type before ``moment``."""
    store = filter_store(
        Snapshot(spark, folder).store(), rechnung=rechnung, plant=plant
    )
    return rebuild.build_run_weeks(
        filter_by_runs(
            store, LookupTable(runs.get_latest_runs(store.runs, before=moment))
        )
    )


def carrier_churn(spark: SparkSession, folder: str) -> DataFrame:
    """The carriers that each run keeps, gains, regains and loses."""
    return history.carrier_churn(Snapshot(spark, folder).read("stored_runs"))


def planning_parameter_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the version history of each carrier's lead times and limits, with validity periods."""
    return history.build_parameter_history(Snapshot(spark, folder).read("stored_runs"))
