"""Final stage of the mart job, which enriches mart rows with working days from the factory calendar."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandloom.jobs.mart import feed_to_mart
from demandloom.model import MAIN_RUN_KEY, STOCKTAKE_SCHEMA, WORKDAY_SCHEMA
from demandloom.operators import calendar
from demandloom.sources.fixed_width import (
    CALENDAR_LAYOUT,
    PLANT_REFERENCE_LAYOUT,
    read_fixed_width,
)
from demandloom.sources.landing import DeliveryPeriods, LandingPaths
from demandloom.sources.lookup import LookupTable
from demandloom.sources.mart_table import MartTable
from demandloom.sources.store import StorePaths
from demandloom.sources.tables import read_table


@dataclass(frozen=True)
class CalendarPaths:
    """Paths to the two fixed-width text files and the Parquet table of stocktakes."""

    factory_calendar: str
    plant_reference: str
    stocktakes: str

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the parsed calendar days, the plant reference and the stocktakes."""
        return (
            calendar.parse_calendar_days(
                read_fixed_width(spark, self.factory_calendar, CALENDAR_LAYOUT)
            ),
            read_fixed_width(spark, self.plant_reference, PLANT_REFERENCE_LAYOUT),
            read_table(spark, self.stocktakes, STOCKTAKE_SCHEMA),
        )


def list_workday_matches(
    mart: DataFrame, paths: CalendarPaths, as_of: date
) -> DataFrame:
    """Return each mart row's plant, week and item once per working-day count matching that plant and week."""
    return calendar.attach_workdays(
        mart, calendar.join_workday_counts(*paths.read(mart.sparkSession), as_of)
    )


def add_own_workdays(mart: DataFrame, paths: CalendarPaths, as_of: date) -> DataFrame:
    """Add working days from the calendar for each mart row's plant and usage, preserving row count and columns."""
    return calendar.with_assigned_calendar(mart, *paths.read(mart.sparkSession), as_of)


def get_workday_table(spark: SparkSession, path: str) -> MartTable:
    """Return the table maintained by :func:`refresh_workdays`."""
    return MartTable(spark, path, WORKDAY_SCHEMA)


def refresh_workdays(
    spark: SparkSession, mart: str, target: str, paths: CalendarPaths, as_of: date
) -> DataFrame:
    """Write working days for mart runs added or rebuilt since the last refresh, and return those runs."""
    source_table = MartTable(spark, mart)
    target_table = get_workday_table(spark, target)
    changed_runs = LookupTable(
        source_table.editions().subtract(target_table.editions())
    )
    if not changed_runs.is_empty:
        mart_df = (
            source_table.read()
            .filter(changed_runs.covers(*MAIN_RUN_KEY))
            .join(changed_runs.side, list(MAIN_RUN_KEY), "left_semi")
        )
        counts_df = calendar.join_workday_counts(*paths.read(spark), as_of)
        target_table.replace_runs(
            changed_runs,
            calendar.join_workday_matches(mart_df, counts_df).select(
                WORKDAY_SCHEMA.names
            ),
        )
    return changed_runs.rows.select(*MAIN_RUN_KEY)


def feed_to_workdays(
    spark: SparkSession,
    landing: LandingPaths,
    store: StorePaths,
    mart: str,
    target: str,
    paths: CalendarPaths,
    as_of: date,
    progress: str | None = None,
    days: DeliveryPeriods = None,
    rebuild_stale: bool = False,
) -> DataFrame:
    """Run the end-to-end daily refresh. Stages derive pending work from table state, so a rerun resumes safely."""
    feed_to_mart(spark, landing, store, mart, progress, days, rebuild_stale)
    return refresh_workdays(spark, mart, target, paths, as_of)
