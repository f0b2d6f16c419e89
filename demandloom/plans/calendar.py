"""Queries on the factory calendar, the plant reference and demand by working day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandloom.jobs import workdays
from demandloom.operators import calendar, calendar_demand
from demandloom.operators.mart import build_pending_rows, compute_pending_totals
from demandloom.operators.selection import get_current_plan
from demandloom.sources.files import create_temp_dir
from demandloom.sources.fixed_width import (
    CALENDAR_LAYOUT,
    PLANT_REFERENCE_LAYOUT,
    read_fixed_width,
    parse_fixed_width,
)
from demandloom.sources.snapshot import Snapshot

# Default end date (inclusive) for counting working days since the stocktake.
AS_OF = date(2026, 11, 1)


def plant_reference_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each line of the plant reference file into its twelve fields."""
    return read_fixed_width(
        spark,
        Snapshot(spark, folder).restore_text("plant_reference"),
        PLANT_REFERENCE_LAYOUT,
    )


def factory_calendar_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each line of the factory calendar file into its sixteen fields."""
    return read_fixed_width(
        spark, Snapshot(spark, folder).restore_text("factory_calendar"), CALENDAR_LAYOUT
    )


def plant_reference_lookup(
    spark: SparkSession,
    folder: str,
    calendar_plant: str = "07",
    plant: str = "07",
    usage: str = "1",
) -> DataFrame:
    """Return the plant reference rows that map the given plant and usage to the given calendar."""
    return calendar.find_assignments(
        _read_assignments(spark, folder), calendar_plant, plant, usage
    )


def calendar_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed calendar with date, planning period, weekday, ISO week and working day flag."""
    return calendar.parse_calendar_days(
        parse_fixed_width(
            Snapshot(spark, folder).read("factory_calendar"), CALENDAR_LAYOUT
        )
    )


def plant_calendar_lookup(
    spark: SparkSession,
    folder: str,
    plant: str = "46",
    period_year: str | None = "2026",
) -> DataFrame:
    """Return a plant's calendar for one period year (all years if empty), with weekly working day counts."""
    return calendar.get_plant_calendar(
        calendar_days(spark, folder), plant, period_year or None
    )


def calendar_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Find dates with missing or conflicting entries in each plant's calendar."""
    return calendar.find_calendar_issues(calendar_days(spark, folder))


def workdays_per_week(spark: SparkSession, folder: str) -> DataFrame:
    """Count working days per plant, planning period and ISO week."""
    return calendar.count_workdays_per_period_week(calendar_days(spark, folder))


def workdays_per_usage_week(spark: SparkSession, folder: str) -> DataFrame:
    """Count working days per calendar plant, usage, planning period and ISO week."""
    return calendar.expand_workdays_by_usage(
        workdays_per_week(spark, folder), _read_assignments(spark, folder)
    )


def workdays_since_stocktake(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count each plant's working days from its current stocktake through a given date."""
    stocktakes = Snapshot(spark, folder).read("stocktake_dates")
    return calendar.count_workdays_since_stocktake(
        calendar_days(spark, folder), stocktakes, as_of
    )


def workdays_since_stocktake_by_usage(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count working days since the current stocktake per calendar plant and usage."""
    return calendar.expand_workdays_by_usage(
        workdays_since_stocktake(spark, folder, as_of), _read_assignments(spark, folder)
    )


def mart_workdays(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Join the pending runs' mart rows to working day counts on plant and week, with one row per match."""
    snapshot = Snapshot(spark, folder)
    return workdays.list_workday_matches(
        compute_pending_totals(snapshot.store(), snapshot.progress()),
        _get_calendar_paths(snapshot),
        as_of,
    )


def mart_with_calendar(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each mart row of the pending runs once, with week start, month and the working days for its usage."""
    snapshot = Snapshot(spark, folder)
    return workdays.add_own_workdays(
        build_pending_rows(snapshot.store(), snapshot.progress()),
        _get_calendar_paths(snapshot),
        as_of,
    )


def feed_to_workdays(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the feed, add the pending runs to the mart, and return the working days written for those runs only."""
    snapshot = Snapshot(spark, folder)
    temp_dir = create_temp_dir(spark, "mart")
    landing, store = snapshot.restore_for_load()
    output_paths = (f"{temp_dir}/mart", f"{temp_dir}/workdays")
    workdays.feed_to_workdays(
        spark,
        landing,
        store,
        *output_paths,
        _get_calendar_paths(snapshot),
        as_of,
        snapshot.path("mart_progress"),
    )
    return (
        workdays.get_workday_table(spark, output_paths[1])
        .read()
        .orderBy("werk", "iso_week", "item_id")
    )


def demand_per_workday(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's weekly demand per working day of its plant."""
    return calendar_demand.compute_demand_per_workday(
        Snapshot(spark, folder).store(), calendar_days(spark, folder)
    )


def demand_on_closed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find demand on days when the plant is closed or has no calendar entry."""
    quantities = Snapshot(spark, folder).read("stored_quantities")
    return calendar_demand.find_demand_on_closed_days(
        quantities, calendar_days(spark, folder)
    )


def period_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each item's demand by its plant's planning periods, splitting weeks at period boundaries."""
    return calendar_demand.sum_demand_by_period(
        Snapshot(spark, folder).store(), calendar_days(spark, folder)
    )


def lead_time_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Shift current demand back by its lead time to the working day on which the material is needed."""
    plan = get_current_plan(Snapshot(spark, folder).store())
    return calendar_demand.shift_demand_by_lead_time(plan, calendar_days(spark, folder))


def _get_calendar_paths(snapshot: Snapshot) -> workdays.CalendarPaths:
    text_files = map(snapshot.restore_text, ("factory_calendar", "plant_reference"))
    return workdays.CalendarPaths(*text_files, snapshot.path("stocktake_dates"))


def _read_assignments(spark: SparkSession, folder: str) -> DataFrame:
    return parse_fixed_width(
        Snapshot(spark, folder).read("plant_reference"), PLANT_REFERENCE_LAYOUT
    )
