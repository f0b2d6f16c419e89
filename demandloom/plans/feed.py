"""Queries that parse, aggregate and validate the raw feed, and report duplicates and redeliveries."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.jobs.validation import validate_feed
from demandloom.operators import feed, history, quality
from demandloom.sources.files import create_temp_dir
from demandloom.sources.snapshot import Snapshot


def feed_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed records with typed columns, carrier IDs and run IDs."""
    return _read_clean_records(spark, folder).drop("mengen")


def feed_daily_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each feed record into 217 daily rows with four quantities each."""
    return feed.build_quantity_rows(_read_clean_records(spark, folder))


def feed_weekly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the feed into weekly demand per run and item, excluding duplicates and superseded deliveries."""
    return feed.compute_weekly_item_demand(Snapshot(spark, folder).read("demand_feed"))


def feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Split the feed into accepted and quarantined records, and count validation errors per delivery."""
    return validate_feed(
        Snapshot(spark, folder).read("demand_feed"), create_temp_dir(spark, "validated")
    )


def feed_repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate records within each delivery and report whether they are identical or conflicting."""
    return quality.find_duplicate_records(Snapshot(spark, folder).read("demand_feed"))


def carrier_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find carrier IDs that map to more than one set of field values across the feed and the carrier table."""
    return quality.find_carrier_id_collisions(
        _read_clean_records(spark, folder),
        Snapshot(spark, folder).read("stored_carriers"),
    )


def redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the changes in carriers and demand for each redelivery of a run."""
    return history.compute_redelivery_changes(
        _read_clean_records(spark, folder), Snapshot(spark, folder).store()
    )


def _read_clean_records(spark: SparkSession, folder: str) -> DataFrame:
    return feed.clean_feed(Snapshot(spark, folder).read("demand_feed"))
