"""Stock targets and call-offs. ``plan`` is a store with one run per plant, as returned by ``get_current_plan``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandloom.functions.dates import consecutive_date_ranges
from demandloom.functions.measures import sums
from demandloom.model import CARRIER_ID_COLUMN
from demandloom.operators.rebuild import (
    build_daily_series,
    get_dated_rows,
    join_headers,
)
from demandloom.operators.relational import window_by_key
from demandloom.sources.store import Store

_DAYS_OF_COVER_COLUMNS = {"min_stock": "mintage", "max_stock": "maxtage"}
_LEVEL_COLUMNS = ("carriers", *_DAYS_OF_COVER_COLUMNS)
_CALLOFFS_TYPE = "array<struct<bedarfstag:date,calloff_qty:bigint,stock_after:bigint>>"


def compute_stock_targets(plan: Store) -> DataFrame:
    """Compute daily minimum and maximum stock per item by summing its carriers' demand over their days of cover.

    Days of cover vary by carrier, so a fixed window frame cannot be used. Instead, each day's demand is
    added to a range of preceding days, encoded as a positive delta at its start and a negative one at its end.
    Deltas are summed per item and day, and their running total is the target. Cost does not grow with days of cover.
    """
    carriers = join_headers(build_daily_series(get_dated_rows(plan)), plan)
    # Pair each of a carrier's contiguous date ranges with all its demand days, plus a null sentinel for the range itself.
    entries = F.array_append(
        F.filter("series", lambda entry: entry["demand"] != 0), F.get("series", -1)
    )
    demand = carriers.select(
        "*", F.inline(consecutive_date_ranges(F.col("series.day")))
    ).select("*", F.inline(entries))

    def build_target_range(target_column: str, cover_column: str) -> Column:
        # A carrier contributes only on days it has a row for, so clip to each contiguous date range.
        lookback_days = F.least(
            F.greatest(F.col(cover_column), F.lit(0)), F.datediff("day", "first_day")
        )
        start = F.date_sub("day", lookback_days)
        end = F.least("day", F.date_add("last_day", 1))
        return _build_level_range(target_column, F.col("demand"), start, end)

    targets = F.array(
        [build_target_range(*pair) for pair in _DAYS_OF_COVER_COLUMNS.items()]
    )
    active_range = F.array(
        _build_level_range(
            "carriers", F.lit(1), F.col("first_day"), F.date_add("last_day", 1)
        )
    )
    ranges = demand.select(
        "werk",
        "item_id",
        F.inline(F.when(F.col("day").isNull(), active_range).otherwise(targets)),
    )
    days = F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("bedarfstag")
    return (
        _compute_running_levels(ranges)
        .filter(F.col("carriers") > 0)
        .select("werk", "item_id", days, *_DAYS_OF_COVER_COLUMNS)
    )


def compute_minimum_lot_calloffs(plan: Store) -> DataFrame:
    """Convert each carrier's daily demand into call-offs of at least its minimum lot size.

    Each call-off depends on the stock left from the previous one, which a window function cannot express, so each
    carrier's series is folded in date order. Days without demand do not affect the result and are filtered out.
    """
    carriers = join_headers(build_daily_series(_get_days_with_demand(plan)), plan)

    def build_state(stock: Column, calloffs: Column) -> Column:
        return F.struct(stock.alias("stock"), calloffs.alias("calloffs"))

    def apply_daily_demand(acc: Column, entry: Column) -> Column:
        balance = acc["stock"] - entry["demand"]
        lot_size = F.greatest(-balance, F.col("minmenge"))
        calloff = F.array(F.struct(entry["day"], lot_size, balance + lot_size)).cast(
            _CALLOFFS_TYPE
        )
        replenished_state = build_state(
            balance + lot_size, F.concat(acc["calloffs"], calloff)
        )
        return F.when(balance < 0, replenished_state).otherwise(
            build_state(balance, acc["calloffs"])
        )

    initial_state = build_state(F.lit(0).cast("long"), F.array().cast(_CALLOFFS_TYPE))
    calloffs = F.aggregate(
        "series", initial_state, apply_daily_demand, lambda acc: acc["calloffs"]
    )
    return carriers.select("werk", CARRIER_ID_COLUMN, F.inline(calloffs))


def _get_days_with_demand(plan: Store) -> DataFrame:
    return get_dated_rows(plan).filter(F.col("menge_zp8") != 0)


def _build_level_range(
    level_column: str, amount: Column, start: Column, end: Column
) -> Column:
    """Build a struct that adds ``amount`` to one of ``_LEVEL_COLUMNS`` over the date range ``[start, end)``."""
    amounts = [
        (amount if name == level_column else F.lit(0)).cast("long").alias(name)
        for name in _LEVEL_COLUMNS
    ]
    return F.struct(start.alias("start"), end.alias("end"), *amounts)


def _compute_running_levels(ranges: DataFrame) -> DataFrame:
    """Compute each item's levels at every range boundary, valid from ``day`` until ``next_day`` (exclusive)."""
    deltas = (
        ranges.filter(F.col("start") < F.col("end"))
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .withColumns({name: F.col("sign") * F.col(name) for name in _LEVEL_COLUMNS})
        .groupBy(
            "werk",
            "item_id",
            F.when(F.col("sign") > 0, F.col("start"))
            .otherwise(F.col("end"))
            .alias("day"),
        )
        .agg(*sums(_LEVEL_COLUMNS))
    )
    item_window = window_by_key("item_id", "werk").orderBy("day")
    running_window = item_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    levels = {name: F.sum(name).over(running_window) for name in _LEVEL_COLUMNS}
    return deltas.withColumns({**levels, "next_day": F.lead("day").over(item_window)})
