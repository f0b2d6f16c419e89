"""Run the streaming jobs over a snapshot until all input is processed, and return each job's output."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.model import CARRIER_SCHEMA
from demandloom.operators.audit import summarize_partitions
from demandloom.sources.files import create_temp_dir
from demandloom.sources.mart_table import MartTable
from demandloom.sources.snapshot import Snapshot
from demandloom.sources.tables import read_or_empty
from demandloom.streaming import foundation, mart, monitors, run_change
from demandloom.streaming.runner import StreamConfig, stream_feed


def stream_foundation_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed from the landing zone into the stored tables and return control totals per partition."""
    landing_path, store_paths = Snapshot(spark, folder).restore_for_load()
    foundation.start_load(
        spark, landing_path, store_paths, StreamConfig(create_temp_dir(spark, "stream"))
    ).awaitTermination()
    return summarize_partitions(store_paths.read(spark))


def stream_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the mart from a stream of run headers and return its contents."""
    store_paths = Snapshot(spark, folder).store_paths()
    output_path, config = _create_temp_sink(spark)
    headers_glob = Snapshot(spark, folder).pattern("stored_runs")
    mart.start_refresh(
        spark, headers_glob, store_paths, output_path, config
    ).awaitTermination()
    return MartTable(spark, output_path).read()


def stream_new_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one row for each carrier in the feed that is missing from the carrier table."""
    known_carriers_df = Snapshot(spark, folder).read("stored_carriers")
    output_path, config = _create_temp_sink(spark)
    monitors.start_new_carriers(
        _stream_snapshot_feed(spark, folder), known_carriers_df, output_path, config
    ).awaitTermination()
    return read_or_empty(spark, output_path, CARRIER_SCHEMA)


def stream_weekly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate incoming records and aggregate weekly demand per delivery and run."""
    return _run_monitor_to_completion(monitors.WEEKLY_DEMAND, spark, folder)


def stream_run_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in each item's total demand between the two latest main runs received."""
    output_path, config = _create_temp_sink(spark)
    run_change.start(
        _stream_snapshot_feed(spark, folder), output_path, config
    ).awaitTermination()
    return run_change.read(spark, output_path)


def stream_delivery_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and late-arriving records for each day's runs."""
    return _run_monitor_to_completion(monitors.DELIVERY_DELAYS, spark, folder)


def _run_monitor_to_completion(
    monitor: monitors.Monitor, spark: SparkSession, folder: str
) -> DataFrame:
    output_path, config = _create_temp_sink(spark)
    monitor.start(
        _stream_snapshot_feed(spark, folder), output_path, config
    ).awaitTermination()
    return monitor.read(spark, output_path)


def _stream_snapshot_feed(spark: SparkSession, folder: str) -> DataFrame:
    return stream_feed(spark, Snapshot(spark, folder).pattern("demand_feed"))


def _create_temp_sink(spark: SparkSession) -> tuple[str, StreamConfig]:
    root = create_temp_dir(spark, "stream")
    return f"{root}/output", StreamConfig(f"{root}/checkpoint")
