"""Run the weekly mart jobs against a snapshot, and expose the mart's components as standalone queries."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.jobs import mart as mart_job
from demandloom.jobs.foundation import load_feed
from demandloom.operators import mart
from demandloom.operators.rebuild import build_cumulative_demand, build_weekly_demand
from demandloom.operators.selection import filter_main_runs
from demandloom.sources.files import create_temp_dir
from demandloom.sources.mart_table import MartTable
from demandloom.sources.snapshot import Snapshot
from demandloom.sources.store import Store


def weekly_mart_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart for all main runs, as in an initial load, and read it back."""
    table = _create_scratch_mart(spark)
    mart_job.load_missing_runs(spark, Snapshot(spark, folder).store_paths(), table.path)
    return table.read()


def weekly_mart_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily mart job and return the rows it adds for pending runs."""
    snapshot = Snapshot(spark, folder)
    table = _create_scratch_mart(spark)
    mart_job.load_pending_runs(
        spark, snapshot.store_paths(), table.path, snapshot.path("mart_progress")
    )
    return table.read()


def weekly_mart_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Load the late-arriving main runs that the daily job skips and return their rows."""
    snapshot = Snapshot(spark, folder)
    table = _create_scratch_mart(spark)
    mart_job.load_skipped_runs(
        spark, snapshot.store_paths(), table.path, snapshot.path("mart_progress")
    )
    return table.read()


def feed_to_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed into the stored tables and return the mart rows built from them."""
    snapshot = Snapshot(spark, folder)
    table = _create_scratch_mart(spark)
    landing_root, paths = snapshot.restore_for_load()
    mart_job.feed_to_mart(
        spark, landing_root, paths, table.path, snapshot.path("mart_progress")
    )
    return table.read()


def stale_mart_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed, rebuild the mart runs it makes stale, and return the rebuilt rows."""
    snapshot = Snapshot(spark, folder)
    table = _create_scratch_mart(spark)
    landing_root, paths = snapshot.restore_for_load()
    load_feed(spark, landing_root, paths)
    mart_job.rebuild_stale_runs(
        spark, landing_root, paths, table.path, snapshot.path("mart_progress")
    )
    return table.read()


def article_mart_lookup(
    spark: SparkSession,
    folder: str,
    plant: str = "31",
    article: str = " HQ4400170",
    queue_no: int = 3,
) -> DataFrame:
    """Preview an article's mart rows for one of a plant's pending runs."""
    snapshot = Snapshot(spark, folder)
    return mart.preview_article_rows(
        snapshot.store(), snapshot.progress(), plant, article, queue_no
    )


def weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's weekly demand in each main run, over all customers and vehicle classes."""
    return mart.compute_item_totals(build_weekly_demand(_read_main_runs(spark, folder)))


def cumulative_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each item's demand before the first day of each main run, labeled with the sentinel week."""
    return mart.compute_item_totals(
        build_cumulative_demand(_read_main_runs(spark, folder))
    )


def weekly_class_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's weekly demand for pre-series, kits, scrap, replacement and class OT."""
    return mart.class_split(build_weekly_demand(_read_main_runs(spark, folder)))


def cumulative_class_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's cumulative demand for pre-series, kits, scrap, replacement and class OT."""
    return mart.class_split(
        build_cumulative_demand(_read_main_runs(spark, folder))
    ).drop("iso_week")


def last_run_demand(spark: SparkSession, folder: str) -> DataFrame:
    """For each main run, return the previous main run's ZP8 demand per item."""
    return mart.compute_comparison_demand(
        Snapshot(spark, folder).store(), mart.LAST_RUN
    )


def b2_demand(spark: SparkSession, folder: str) -> DataFrame:
    """For each main run, return the preceding B2 run's ZP8 demand for regular classes."""
    return mart.compute_comparison_demand(Snapshot(spark, folder).store(), mart.B2)


def b3_demand(spark: SparkSession, folder: str) -> DataFrame:
    """For each main run, return the preceding B3 run's RA demand for regular classes."""
    return mart.compute_comparison_demand(Snapshot(spark, folder).store(), mart.B3)


def running_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative demand at the end of each week, per item and main run."""
    return mart.compute_running_cumulative(Snapshot(spark, folder).store())


def monthly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Sum monthly demand per item and main run, assigning each week to the month in which it starts."""
    return mart.sum_demand_by_month(Snapshot(spark, folder).store())


def item_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find items whose carriers have conflicting planning attributes, causing multiple mart rows per week."""
    return mart.find_attribute_conflicts(Snapshot(spark, folder).store())


def _read_main_runs(spark: SparkSession, folder: str) -> Store:
    return filter_main_runs(Snapshot(spark, folder).store())


def _create_scratch_mart(spark: SparkSession) -> MartTable:
    return MartTable(spark, f"{create_temp_dir(spark, 'mart')}/mart")
