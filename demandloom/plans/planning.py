"""Planning and management reports, mostly based on each plant's latest main run."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.operators import daily_plan, profiles, reports, stock, supply_chains
from demandloom.operators.selection import get_current_plan
from demandloom.sources.snapshot import Snapshot
from demandloom.sources.store import Store


def latest_daily_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily demand per item, using the latest main run that covers each day."""
    return daily_plan.build_latest_daily_plan(Snapshot(spark, folder).store())


def class_demand_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate current demand per unit of measure by plant, class group and week, with all subtotals."""
    return reports.roll_up_demand_by_class(_read_current_plan(spark, folder))


def item_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each plant's items as A, B or C by current demand, with their weekly coefficient of variation."""
    return reports.assign_abc_classes(_read_current_plan(spark, folder))


def demand_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each item's current demand as smooth, erratic, intermittent or lumpy, with its first and last week."""
    return reports.classify_demand_patterns(_read_current_plan(spark, folder))


def interplant_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Current weekly demand that each plant has to supply to each other plant."""
    return reports.compute_interplant_demand(_read_current_plan(spark, folder))


def stock_cover_corridor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute minimum and maximum stock targets per item and day."""
    return stock.compute_stock_targets(_read_current_plan(spark, folder))


def minimum_lot_calloffs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the call-offs that cover each carrier's current demand, subject to its minimum lot size."""
    return stock.compute_minimum_lot_calloffs(_read_current_plan(spark, folder))


def demand_profile_clusters(
    spark: SparkSession, folder: str, clusters: int = 5
) -> DataFrame:
    """Cluster items by their current demand profile, from phase-out to ramp-up."""
    return profiles.cluster_demand_profiles(_read_current_plan(spark, folder), clusters)


def article_supply_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Find the downstream plants that an article shortage at each plant would affect, with hop counts."""
    return supply_chains.supply_chains(Snapshot(spark, folder).read("stored_carriers"))


def _read_current_plan(spark: SparkSession, folder: str) -> Store:
    return get_current_plan(Snapshot(spark, folder).store())
