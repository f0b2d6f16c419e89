"""Management reports on ``plan``, a store with one run per plant such as ``current_plan`` gives."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandloom.functions.dates import iso_week
from demandloom.functions.keys import all_not_null
from demandloom.functions.measures import class_group, total
from demandloom.operators.prefix_sum import with_prefix_sum
from demandloom.operators.rebuild import build_dated_demand
from demandloom.operators.revisions import item_weeks
from demandloom.sources.store import Store

# An item is A or B while the larger items before it make up less than this share of its plant's demand.
CLASS_A_THRESHOLD = 0.8
CLASS_B_THRESHOLD = 0.95

# Where demand counts as sporadic (weeks per week with demand) and as variable (squared coefficient of
# variation), after Syntetos, Boylan and Croston, "On the categorization of demand patterns", 2005.
DEMAND_INTERVAL_THRESHOLD = 1.32
SIZE_VARIATION_THRESHOLD = 0.49


def roll_up_demand_by_class(plan: Store) -> DataFrame:
    """Weekly demand by plant and class group with all subtotals. Units are never added together."""
    dimensions = ("werk", "class_group", "week_start")
    subtotals = [
        ["me", *kept]
        for size in range(len(dimensions) + 1)
        for kept in combinations(dimensions, size)
    ]
    carriers = build_dated_demand(plan).withColumn("class_group", class_group())
    # Every row is copied once for each subtotal, so an item's carriers are summed up before that.
    weeks = carriers.groupBy("me", *dimensions, "item_id").agg(
        total("menge_zp8").alias("menge_zp8")
    )
    cube = weeks.groupingSets(subtotals, "me", *dimensions).agg(
        total("menge_zp8").alias("menge_zp8"),
        F.count_distinct("item_id").alias("item_count"),
    )
    label = F.when(all_not_null("week_start"), iso_week("week_start"))
    return cube.select(
        "me", "werk", "class_group", label.alias("iso_week"), "menge_zp8", "item_count"
    )


def assign_abc_classes(plan: Store) -> DataFrame:
    """Class each plant's items by their share of its demand, and measure how uneven their weeks are."""
    items = (
        item_weeks(plan)
        .groupBy("werk", "item_id")
        .agg(
            F.sum("zp8").alias("total_zp8"),
            F.try_divide(F.stddev_pop("zp8"), F.avg("zp8")).alias("variation"),
        )
        .filter(F.col("total_zp8") > 0)
    )
    ranked = with_prefix_sum(
        items, ["werk"], [F.desc("total_zp8"), F.asc("item_id")], "total_zp8"
    )
    share = F.col("sum_before") / F.col("group_sum")
    abc = (
        F.when(share < CLASS_A_THRESHOLD, "A")
        .when(share < CLASS_B_THRESHOLD, "B")
        .otherwise("C")
    )
    return ranked.select(
        "werk",
        "item_id",
        "total_zp8",
        share.alias("share_before"),
        abc.alias("abc"),
        "variation",
    )


def classify_demand_patterns(plan: Store) -> DataFrame:
    """Class each item with demand as smooth, erratic, intermittent or lumpy, which decides how to stock it.

    Only the weeks from its first to its last demand count, so starting late or running out is no gap.
    """
    weeks = item_weeks(plan).filter(F.col("zp8") > 0)
    first = F.min("week_start")
    last = F.max("week_start")
    items = weeks.groupBy("werk", "item_id").agg(
        first.alias("first_week_start"),
        last.alias("last_week_start"),
        F.count("*").alias("demand_weeks"),
        ((F.datediff(last, first) / 7 + 1) / F.count("*")).alias("mean_interval"),
        (F.var_pop("zp8") / F.avg("zp8") ** 2).alias("size_variation"),
    )
    sporadic = F.col("mean_interval") > DEMAND_INTERVAL_THRESHOLD
    variable = F.col("size_variation") > SIZE_VARIATION_THRESHOLD
    pattern = (
        F.when(sporadic & variable, "lumpy")
        .when(sporadic, "intermittent")
        .when(variable, "erratic")
    )
    return items.withColumn("pattern", pattern.otherwise("smooth"))


def compute_interplant_demand(plan: Store) -> DataFrame:
    """What each plant must supply to each other plant per week, and its share of what arrives there."""
    receiver = F.trim("werk_kunde")
    supplied = build_dated_demand(plan).filter(
        (F.col("menge_zp8") > 0) & (receiver != "") & (receiver != F.col("werk"))
    )
    flows = supplied.groupBy(
        "werk", receiver.alias("to_werk"), "me", iso_week("week_start")
    ).agg(
        F.sum("menge_zp8").alias("menge_zp8"),
        F.count_distinct("item_id").alias("item_count"),
    )
    inbound = F.sum("menge_zp8").over(Window.partitionBy("to_werk", "me", "iso_week"))
    return flows.withColumn("inbound_share", F.col("menge_zp8") / inbound)
