"""Approximate queries that accept a small, bounded error to run in a single pass with fixed memory."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.operators import estimates
from demandloom.sources.snapshot import Snapshot


def approx_active_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct carriers and articles with demand, per calculation type and week."""
    return estimates.estimate_active_carriers(Snapshot(spark, folder).store())


def approx_daily_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of daily demand, per calculation type and plant."""
    return estimates.estimate_daily_quantiles(
        Snapshot(spark, folder).read("stored_quantities")
    )


def approx_heavy_articles(
    spark: SparkSession, folder: str, share: float = 0.01
) -> DataFrame:
    """Find articles that account for at least ``share`` of a delivery's records."""
    return estimates.find_frequent_articles(
        Snapshot(spark, folder).read("demand_feed"), share
    )
