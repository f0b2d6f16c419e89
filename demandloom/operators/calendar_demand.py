"""Demand joined to the factory calendar. ``calendar_days`` is the output of ``parse_calendar_days``.

The calendar is always reduced to one row per join key first, so duplicate calendar rows never inflate demand.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandloom.functions.dates import iso_week, week_start
from demandloom.functions.keys import all_not_null
from demandloom.functions.measures import sums
from demandloom.functions.parsing import is_blank
from demandloom.model import (
    LEAD_TIME_FIELDS,
    MAIN_RUN_KEY,
    QUANTITY_COLUMNS,
    RECORD_KEY,
    RECORD_ID_COLUMN,
    RUN_ITEM_KEY,
)
from demandloom.operators.calendar import count_workdays_in_week, aggregate_plant_days
from demandloom.operators.rebuild import (
    build_dated_demand,
    get_dated_rows,
    day_rows,
    join_headers,
)
from demandloom.operators.relational import keep_smallest_per_key
from demandloom.operators.runs import clean_run_keys, is_main_run
from demandloom.operators.selection import filter_main_runs
from demandloom.sources.lookup import LookupTable
from demandloom.sources.store import Store

_PLANT_DAY_KEY = ["werk", "bedarfstag"]


def compute_demand_per_workday(store: Store, calendar_days: DataFrame) -> DataFrame:
    """Compute each item's weekly ZP8 demand per main run, with the week's workday count and demand per workday."""
    workdays = LookupTable(
        calendar_days.groupBy("werk", week_start("datum").alias("week_start")).agg(
            count_workdays_in_week()
        )
    )
    weekly_demand = build_dated_demand(filter_main_runs(store))
    item_demand = weekly_demand.groupBy(*RUN_ITEM_KEY, "week_start").agg(
        *sums(["menge_zp8"])
    )
    rate = F.try_divide("menge_zp8", "workdays").alias("per_workday")
    joined = item_demand.join(workdays.side, ["werk", "week_start"], "left")
    return joined.select(
        *RUN_ITEM_KEY, iso_week("week_start"), "menge_zp8", "workdays", rate
    )


def find_demand_on_closed_days(
    quantities: DataFrame, calendar_days: DataFrame
) -> DataFrame:
    """Find main-run demand on days when the plant is closed or has no calendar entry."""
    calendar = LookupTable(
        aggregate_plant_days(calendar_days).withColumnRenamed("datum", "bedarfstag")
    )
    demand = clean_run_keys(
        quantities.filter(
            is_main_run() & all_not_null("bedarfstag") & (F.col("menge_zp8") > 0)
        )
    )
    non_workday_demand = demand.join(calendar.side, _PLANT_DAY_KEY, "left").filter(
        ~F.col("is_working").eqNullSafe(True)
    )
    reason = F.when(F.col("is_working").isNull(), "not_in_calendar").otherwise("closed")
    return non_workday_demand.groupBy(
        *MAIN_RUN_KEY, "bedarfstag", reason.alias("reason")
    ).agg(F.count_distinct(RECORD_ID_COLUMN).alias("records"), *sums(["menge_zp8"]))


def sum_demand_by_period(store: Store, calendar_days: DataFrame) -> DataFrame:
    """Sum each item's main-run demand by its plant's planning periods.

    A day assigned to several periods counts toward the first; an unassigned day gets a null period.
    """
    period_cols = ("periode_jahr", "periode")
    assigned_days = calendar_days.filter(all_not_null("datum") & ~is_blank("periode"))
    periods = keep_smallest_per_key(
        assigned_days.select("werk", F.col("datum").alias("bedarfstag"), *period_cols),
        _PLANT_DAY_KEY,
    )
    main_runs = filter_main_runs(store)
    daily_demand = day_rows(main_runs).join(
        LookupTable(periods).side, _PLANT_DAY_KEY, "left"
    )
    record_totals = daily_demand.groupBy(*RECORD_KEY, *period_cols).agg(
        *sums(QUANTITY_COLUMNS)
    )
    return (
        join_headers(record_totals, main_runs)
        .groupBy(*RUN_ITEM_KEY, *period_cols)
        .agg(*sums(QUANTITY_COLUMNS))
    )


def shift_demand_by_lead_time(plan: Store, calendar_days: DataFrame) -> DataFrame:
    """Shift demand earlier by each carrier's lead time. ``plan`` must contain one run per plant.

    Workdays are numbered per plant, which turns the shift into a subtraction between two lookups.
    Demand outside the calendar's range is kept with a null ``need_day``, so item totals are preserved.
    """
    workdays = LookupTable(_index_workdays(calendar_days))
    covered_days = F.explode(F.sequence("need_day", "stands_until")).alias("bedarfstag")
    workday_numbers = LookupTable(
        workdays.rows.select("werk", "workday_no", covered_days)
    )

    demand = (
        get_dated_rows(plan)
        .filter(F.col("menge_zp8") != 0)
        .join(workday_numbers.side, _PLANT_DAY_KEY, "left")
    )
    workday_demand = join_headers(
        demand.groupBy(*RECORD_KEY, "workday_no").agg(*sums(["menge_zp8"])), plan
    )
    shifted = workday_demand.withColumn(
        "workday_no", F.col("workday_no") - _lead_time_in_workdays()
    )
    with_need_day = shifted.join(workdays.side, ["werk", "workday_no"], "left")
    return with_need_day.groupBy("werk", "item_id", "need_day").agg(
        *sums(["menge_zp8"])
    )


def _index_workdays(calendar_days: DataFrame) -> DataFrame:
    """Number each plant's workdays. ``stands_until`` is the day before the next workday, or the calendar's end."""
    plant_window = Window.partitionBy("werk")
    date_window = plant_window.orderBy("datum")
    workdays = (
        aggregate_plant_days(calendar_days)
        .withColumn("calendar_end", F.max("datum").over(plant_window))
        .filter("is_working")
    )
    return workdays.select(
        "werk",
        F.row_number().over(date_window).cast("long").alias("workday_no"),
        F.col("datum").alias("need_day"),
        F.coalesce(
            F.date_sub(F.lead("datum").over(date_window), 1), "calendar_end"
        ).alias("stands_until"),
    )


def _lead_time_in_workdays() -> Column:
    """Sum the positive, finite lead times, round to one decimal, then round up to whole days."""
    lead_times = [F.col(name) for name in LEAD_TIME_FIELDS]
    valid_lead_times = [
        F.when((value > 0) & (value < float("inf")), value).otherwise(0.0)
        for value in lead_times
    ]
    return F.ceil(F.round(sum(valid_lead_times), 1))
