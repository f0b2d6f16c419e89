"""Data quality queries on the stored tables and the impact of their issues on the mart."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.operators import audit
from demandloom.sources.snapshot import Snapshot


def store_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored records with inconsistent header, carrier and daily rows."""
    return audit.find_integrity_violations(Snapshot(spark, folder).store())


def unmatched_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored demand excluded from all reports because its run, header or carrier is missing."""
    return audit.find_unmatched_demand(Snapshot(spark, folder).store())


def repeated_day_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicate daily rows inflate each item's demand in the main runs."""
    return audit.compute_duplicate_day_inflation(Snapshot(spark, folder).store())
