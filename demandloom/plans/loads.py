"""Run the load job and its three steps against a snapshot. Each query reads back the output it wrote."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandloom.jobs import foundation
from demandloom.model import (
    CARRIER_SCHEMA,
    DELIVERY_KEY,
    PARTITION_COLUMNS,
    QUANTITY_SCHEMA,
    RUN_SCHEMA,
)
from demandloom.operators.audit import summarize_partitions
from demandloom.operators.feed import clean_feed
from demandloom.operators.relational import null_safe_join
from demandloom.operators.runs import is_main_run
from demandloom.sources.files import create_temp_dir
from demandloom.sources.landing import Month, with_source_metadata
from demandloom.sources.snapshot import Snapshot
from demandloom.sources.store import STORE_TABLES, StorePaths
from demandloom.sources.tables import read_table


def foundation_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all deliveries into the existing tables and return control totals per partition."""
    landing_root, paths = Snapshot(spark, folder).restore_for_load()
    foundation.load_feed(spark, landing_root, paths)
    return summarize_partitions(paths.read(spark))


def foundation_first_load(
    spark: SparkSession, folder: str, day: date = date(2026, 10, 11)
) -> DataFrame:
    """Create the three tables from one day's delivery and return control totals per partition."""
    (landing_root,) = Snapshot(spark, folder).restore("demand_feed")
    paths = StorePaths.under(create_temp_dir(spark, "store"))
    foundation.load_feed(spark, landing_root, paths, [day])
    return summarize_partitions(paths.read(spark))


def foundation_backfill(
    spark: SparkSession, folder: str, day: date = date(2026, 10, 11)
) -> DataFrame:
    """Backfill a day's month from two landing roots, reload the day, and return each partition's source delivery."""
    snapshot = Snapshot(spark, folder)
    is_main = is_main_run().eqNullSafe(True)
    landing_roots = [
        *snapshot.restore("demand_feed", only=is_main),
        *snapshot.restore("demand_feed", only=~is_main),
    ]
    paths = StorePaths(*snapshot.restore(*STORE_TABLES))
    for period in (Month(day.year, day.month), day):
        foundation.load_feed(spark, landing_roots, paths, [period])
    loaded_deliveries = (
        paths.ledger(spark)
        .entries_or_scan()
        .select(*PARTITION_COLUMNS, *DELIVERY_KEY)
        .distinct()
    )
    return null_safe_join(
        summarize_partitions(paths.read(spark)),
        loaded_deliveries,
        PARTITION_COLUMNS,
        "left",
    )


def carrier_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new carriers from the feed and return the updated carrier table."""
    snapshot = Snapshot(spark, folder)
    (table_path,) = snapshot.restore("stored_carriers")
    foundation.add_carriers(_read_clean_records(snapshot), table_path)
    return read_table(spark, table_path, CARRIER_SCHEMA)


def run_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite each delivered partition with its latest delivery and return the updated run table."""
    snapshot = Snapshot(spark, folder)
    (table_path,) = snapshot.restore("stored_runs")
    foundation.write_headers(_build_intake(snapshot), table_path)
    return read_table(spark, table_path, RUN_SCHEMA)


def quantity_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite each delivered partition with its latest delivery and return the updated quantity table."""
    snapshot = Snapshot(spark, folder)
    (table_path,) = snapshot.restore("stored_quantities")
    foundation.write_quantities(_build_intake(snapshot), table_path)
    return read_table(spark, table_path, QUANTITY_SCHEMA)


def _build_intake(snapshot: Snapshot) -> foundation.IngestBatch:
    records = _read_clean_records(snapshot)
    return foundation.IngestBatch(records, foundation.get_latest_deliveries(records))


def _read_clean_records(snapshot: Snapshot) -> DataFrame:
    return clean_feed(with_source_metadata(snapshot.read("demand_feed")))
