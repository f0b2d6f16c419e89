"""Approximate aggregations: each task builds fixed-size sketches of its rows, and only the sketches are merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandloom.functions.dates import iso_week
from demandloom.functions.keys import all_not_null, padded_plant
from demandloom.model import CARRIER_ID_COLUMN, DELIVERY_KEY
from demandloom.operators.rebuild import build_dated_demand
from demandloom.sources.store import Store

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_DISTINCT_PRECISION = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Counters per unit of 1 / min_share; keeps the error in an estimated share below min_share / 10.
_COUNTERS_PER_HEAVY_HITTER = 40


def estimate_active_carriers(store: Store) -> DataFrame:
    """Estimate distinct carriers and articles with demand per calculation type, by week and across all weeks."""
    active_demand = build_dated_demand(store).filter(F.col("menge_zp8") > 0)

    def build_hll_sketch(column: Column) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), _DISTINCT_PRECISION
        )

    weekly_sketches = active_demand.groupBy("rechnung", "week_start").agg(
        build_hll_sketch(F.col(CARRIER_ID_COLUMN)).alias("carriers"),
        build_hll_sketch(F.trim("sachnr_karte")).alias("articles"),
    )
    with_iso_week = weekly_sketches.select("*", iso_week("week_start"))
    return with_iso_week.groupingSets(
        [["rechnung", "iso_week"], ["rechnung"]], "rechnung", "iso_week"
    ).agg(
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("carriers", "articles")
        ]
    )


def estimate_daily_quantiles(quantities: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive daily ZP8 quantities, per calculation type and plant."""
    demand = quantities.filter(
        all_not_null("rechnung", "werk") & (F.col("menge_zp8") > 0)
    )
    plant_stats = demand.groupBy("rechnung", padded_plant().alias("werk")).agg(
        F.count("*").alias("day_rows"),
        F.percentile_approx(
            "menge_zp8", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return plant_stats.select("rechnung", "werk", "day_rows", *quantile_cols)


def find_frequent_articles(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find articles with at least ``min_share`` of a delivery's records. None below half that share is returned."""
    article = F.trim("sachnr_karte")
    top_k = F.lit(int(2 / min_share))
    max_items_tracked = F.lit(int(_COUNTERS_PER_HEAVY_HITTER / min_share))
    deliveries = (
        feed.filter(article != "")
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.count("*").alias("delivered"),
            F.call_function("approx_top_k", article, top_k, max_items_tracked).alias(
                "top"
            ),
        )
    )
    candidates = deliveries.select(
        *DELIVERY_KEY, "delivered", F.inline("top").alias("sachnr_karte", "records")
    )
    # A threshold midway between min_share / 2 and min_share allows for sketch error in either direction.
    return candidates.filter(
        F.col("records") >= 0.75 * min_share * F.col("delivered")
    ).drop("delivered")
