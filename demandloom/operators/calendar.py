"""Factory calendar parsing and workday counts.

``calendar_days`` is the output of :func:`parse_calendar_days`, and ``assignments`` holds the fields of the
plant reference.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandloom.functions.dates import iso_week, monday_of_label
from demandloom.functions.keys import all_not_null
from demandloom.functions.parsing import is_blank, parse_date, read_integer
from demandloom.model import CUMULATIVE_WEEK
from demandloom.operators.relational import keep_first_per_key
from demandloom.sources.lookup import LookupTable

# Calendar date format, century prefix for two-digit years, and sentinel end date for open stocktake rows.
DATE_FORMAT = "dd.MM.yyyy"
CENTURY = "20"
OPEN_END_DATE = date(9999, 12, 31)

_PERIOD_KEY = ("periode", "periode_jahr")
_PLANT_WEEK_KEY = ["werk", "iso_week"]


def parse_calendar_days(raw_calendar: DataFrame) -> DataFrame:
    """Parse plant-wide calendar rows into typed columns. Duplicate and malformed rows are kept."""
    plant_rows = raw_calendar.filter(is_blank("tma")).withColumn(
        "datum", parse_date("datum", DATE_FORMAT)
    )
    explicit_year = F.when(
        ~is_blank("periode_jahr"), F.concat(F.lit(CENTURY), "periode_jahr")
    )
    shift_count = F.zeroifnull(read_integer("anzahl_schichten"))
    return plant_rows.select(
        "werk",
        "datum",
        "periode",
        F.coalesce(explicit_year, F.year("datum").cast("string")).alias("periode_jahr"),
        F.dayofweek("datum").alias("dow"),
        iso_week("datum"),
        (shift_count > 0).cast("int").alias("workday"),
    )


def aggregate_plant_days(calendar_days: DataFrame) -> DataFrame:
    """Aggregate to one row per plant and date. ``is_working`` is true if any source row has a shift."""
    dated = calendar_days.filter(all_not_null("datum"))
    return dated.groupBy("werk", "datum").agg(
        (F.max("workday") == 1).alias("is_working")
    )


def count_workdays_in_week() -> Column:
    """Return an aggregate expression that counts distinct workdays. Each group must lie within one ISO week.

    Within a week the weekday identifies the date, so a weekday bitmask can replace a distinct count.
    """
    weekday_bit = F.call_function("shiftleft", F.col("workday"), F.zeroifnull("dow"))
    return F.bit_count(F.bit_or(weekday_bit)).cast("long").alias("workdays")


def count_workdays_per_period_week(calendar_days: DataFrame) -> DataFrame:
    """Count workdays per plant, planning period and week. A week spanning two periods yields two rows."""
    return calendar_days.groupBy("werk", *_PERIOD_KEY, "iso_week").agg(
        count_workdays_in_week()
    )


def get_plant_calendar(
    calendar_days: DataFrame, plant: str, period_year: str | None = None
) -> DataFrame:
    """Return one row per date and planning period for a plant, with the week's workday count in that period."""
    plant_days = calendar_days.filter(F.col("werk") == plant)
    if period_year is not None:
        plant_days = plant_days.filter(F.col("periode_jahr") == period_year)
    deduplicated = plant_days.groupBy(
        "werk", "datum", *_PERIOD_KEY, "dow", "iso_week"
    ).agg(F.max("workday").alias("workday"))
    week_workdays = F.sum("workday").over(Window.partitionBy(*_PERIOD_KEY, "iso_week"))
    return deduplicated.withColumn("week_workdays", week_workdays).orderBy(
        "iso_week", "datum", "periode"
    )


def count_workdays_since_stocktake(
    calendar_days: DataFrame, stocktakes: DataFrame, as_of: date
) -> DataFrame:
    """Count each plant's workdays from its open stocktake through ``as_of``, reported under ``CUMULATIVE_WEEK``."""
    open_stocktakes = stocktakes.filter(F.col("valid_to") == OPEN_END_DATE)
    start_dates = open_stocktakes.groupBy("werk").agg(F.min("invdate").alias("invdate"))
    in_range = calendar_days.join(start_dates, "werk").filter(
        F.col("datum").between(F.col("invdate"), as_of)
    )
    workday_key = F.when(F.col("workday") == 1, F.struct("datum", *_PERIOD_KEY))
    counts = in_range.groupBy("werk").agg(
        F.count_distinct(workday_key).alias("workdays")
    )
    return counts.select("werk", F.lit(CUMULATIVE_WEEK).alias("iso_week"), "workdays")


def find_assignments(
    assignments: DataFrame, calendar_plant: str, plant: str, usage: str
) -> DataFrame:
    """Return the plant reference rows that map a plant and usage to a calendar, ignoring space padding."""
    filters = {
        "fabrikkalenderwerk": calendar_plant,
        "tgn_sis_werk": plant,
        "fsd_verwendung": usage,
    }
    for field, value in filters.items():
        assignments = assignments.filter(F.trim(field) == value.strip(" "))
    return assignments


def expand_workdays_by_usage(workdays: DataFrame, assignments: DataFrame) -> DataFrame:
    """Repeat each plant's workday counts for every usage assigned to its calendar."""
    usages = (
        _get_usage_calendars(assignments).select("calendar_werk", "verwenkz").distinct()
    )
    return usages.toDF("werk", "fsd_verwendung").join(workdays, "werk")


def join_workday_counts(
    calendar_days: DataFrame, assignments: DataFrame, stocktakes: DataFrame, as_of: date
) -> DataFrame:
    """Full outer join the four workday counts on plant and week, producing one row per combination.

    ``workdays`` is the first non-null count of: per week, per week and usage, since the stocktake, and
    since the stocktake per usage.
    """
    weekly = count_workdays_per_period_week(calendar_days)
    since_stocktake = count_workdays_since_stocktake(calendar_days, stocktakes, as_of)
    counts_by_priority = {
        "weekly": weekly,
        "weekly_by_usage": expand_workdays_by_usage(weekly, assignments),
        "since_stocktake": since_stocktake,
        "since_stocktake_by_usage": expand_workdays_by_usage(
            since_stocktake, assignments
        ),
    }
    counts = [
        df.select(*_PLANT_WEEK_KEY, F.col("workdays").alias(name))
        for name, df in counts_by_priority.items()
    ]
    combined = reduce(
        lambda left, right: left.join(right, _PLANT_WEEK_KEY, "full"), counts
    )
    return combined.select(
        *_PLANT_WEEK_KEY, F.coalesce(*counts_by_priority).alias("workdays")
    )


def join_workday_matches(mart: DataFrame, workday_counts: DataFrame) -> DataFrame:
    """Left join the mart to :func:`join_workday_counts` output on plant and week. Rows repeat once per match."""
    return mart.join(LookupTable(workday_counts).side, _PLANT_WEEK_KEY, "left")


def attach_workdays(mart: DataFrame, workday_counts: DataFrame) -> DataFrame:
    """Return each mart row's item once per matching workday count, sorted by plant and week.

    The sort key includes the item so that sorting a large plant's week can be spread across tasks.
    """
    return (
        join_workday_matches(mart, workday_counts)
        .select(*_PLANT_WEEK_KEY, "workdays", "item_id")
        .orderBy(*_PLANT_WEEK_KEY, "item_id")
    )


def with_assigned_calendar(
    mart: DataFrame,
    calendar_days: DataFrame,
    assignments: DataFrame,
    stocktakes: DataFrame,
    as_of: date,
) -> DataFrame:
    """Add the week's Monday, its month and the usage's workday count to each mart row, without duplicating rows.

    ``calendar_werk`` is the calendar that the plant reference assigns to the row's plant and usage, falling
    back to the plant's own. Cumulative rows count that calendar's workdays since its plant's stocktake.
    """
    weekly = (
        calendar_days.filter(all_not_null("datum"))
        .groupBy(_PLANT_WEEK_KEY)
        .agg(count_workdays_in_week())
    )
    counts = weekly.filter(F.col("iso_week") != CUMULATIVE_WEEK).unionByName(
        count_workdays_since_stocktake(calendar_days, stocktakes, as_of)
    )
    workdays = LookupTable(counts.withColumnRenamed("werk", "calendar_werk"))
    calendars = LookupTable(_resolve_assigned_calendars(assignments, workdays.rows))
    monday = F.when(F.col("iso_week") != CUMULATIVE_WEEK, monday_of_label("iso_week"))
    return (
        mart.join(calendars.side, ["werk", "verwenkz"], "left")
        .withColumns(
            {"calendar_werk": F.coalesce("calendar_werk", "werk"), "week_start": monday}
        )
        .withColumn("demand_month", F.date_format("week_start", "yyyy-MM"))
        .join(workdays.side, ["calendar_werk", "iso_week"], "left")
        .select(
            *mart.columns, "week_start", "demand_month", "calendar_werk", "workdays"
        )
    )


def find_calendar_issues(calendar_days: DataFrame) -> DataFrame:
    """Find dates that are missing from a plant's calendar or have conflicting workday flags or periods."""
    period = F.struct(*_PERIOD_KEY)
    dates = (
        calendar_days.filter(all_not_null("datum"))
        .groupBy("werk", "datum")
        .agg(
            (F.min("workday") != F.max("workday")).alias("shift_conflict"),
            (F.min(period) != F.max(period)).alias("period_conflict"),
        )
        .withColumn(
            "next_listed",
            F.lead("datum").over(Window.partitionBy("werk").orderBy("datum")),
        )
    )

    def build_issue_range(problem: str, start: Column, end: Column) -> Column:
        return F.struct(
            F.lit(problem).alias("problem"), start.alias("first"), end.alias("last")
        )

    day = F.col("datum")
    conflicts = [
        F.when(F.col(name), build_issue_range(name, day, day))
        for name in ("shift_conflict", "period_conflict")
    ]
    gap = build_issue_range("missing", F.date_add(day, 1), F.date_sub("next_listed", 1))
    issue_ranges = dates.select("werk", F.inline(F.array(*conflicts, gap))).filter(
        F.col("first") <= F.col("last")
    )
    return issue_ranges.select(
        "werk", F.explode(F.sequence("first", "last")).alias("datum"), "problem"
    )


def _get_usage_calendars(assignments: DataFrame) -> DataFrame:
    """Select plant, two-character usage code and calendar from rows where ``fsd_werk`` matches ``tgn_sis_werk``."""
    return assignments.filter(F.trim("fsd_werk") == F.trim("tgn_sis_werk")).select(
        F.trim("fsd_werk").alias("werk"),
        F.lpad(F.trim("fsd_verwendung"), 2, "0").alias("verwenkz"),
        F.trim("fabrikkalenderwerk").alias("calendar_werk"),
    )


def _resolve_assigned_calendars(
    assignments: DataFrame, existing_calendars: DataFrame
) -> DataFrame:
    """Select one existing calendar per plant and usage, preferring the plant's own, then the lowest code."""
    candidates = _get_usage_calendars(assignments).join(
        existing_calendars, "calendar_werk", "left_semi"
    )
    return keep_first_per_key(
        candidates, ["werk", "verwenkz"], ["calendar_werk <> werk", "calendar_werk"]
    )
