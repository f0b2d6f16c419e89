"""Operators that list runs, find their predecessors and identify those not yet loaded into the mart.

Inputs are first reduced to one row per run. Window partitions therefore hold only a plant's
runs (a few per week), never its carrier-level rows.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from demandloom.functions.dates import (
    iso_week,
    utc_date,
    utc_timestamp_literal,
    week_start,
)
from demandloom.functions.keys import all_not_null, any_of, padded_plant
from demandloom.model import CALCULATION_TYPES, MAIN_RUN_KEY, MAIN_TYPE, RUN_KEY

# Default last-loaded timestamp for a plant that has never been loaded.
NEVER_LOADED_TS = datetime(1900, 1, 1, tzinfo=UTC)


def is_main_run() -> Column:
    """Return a predicate matching rows of a weekly main run."""
    return F.col("rechnung") == MAIN_TYPE


def clean_run_keys(df: DataFrame) -> DataFrame:
    """Drop rows with an incomplete run key and zero-pad the plant code."""
    return df.filter(all_not_null(*RUN_KEY)).withColumn("werk", padded_plant())


def list_runs(df: DataFrame) -> DataFrame:
    """Return the distinct run keys of headers or feed records."""
    return clean_run_keys(df).select(*RUN_KEY).distinct()


def main_runs(headers: DataFrame) -> DataFrame:
    """Return the plant and timestamp of each distinct main run."""
    return list_runs(headers.filter(is_main_run())).drop("rechnung")


def get_latest_runs(df: DataFrame, before: datetime | None = None) -> DataFrame:
    """Return the latest run per calculation type and plant, strictly earlier than ``before`` if given."""
    if before is not None:
        df = df.filter(F.col("laufdatum_ts") < utc_timestamp_literal(before))
    return (
        clean_run_keys(df)
        .groupBy("rechnung", "werk")
        .agg(F.max("laufdatum_ts").alias("laufdatum_ts"))
    )


def find_comparison_runs(headers: DataFrame) -> DataFrame:
    """Return each main run with the timestamp of its plant's latest strictly earlier run of each type."""
    run_flags = (
        clean_run_keys(headers)
        .groupBy(*MAIN_RUN_KEY)
        .agg(
            *[
                F.bool_or(F.col("rechnung") == calc_type).alias(calc_type)
                for calc_type in CALCULATION_TYPES
            ]
        )
    )
    last_run_times = {
        _last_run_column_name(calc_type): F.max(
            F.when(F.col(calc_type), F.col("laufdatum_ts"))
        ).over(_preceding_runs_window())
        for calc_type in CALCULATION_TYPES
    }
    return (
        run_flags.withColumns(last_run_times)
        .filter(F.col(MAIN_TYPE))
        .select(*MAIN_RUN_KEY, *last_run_times)
    )


def unpivot_source_runs(
    comparison_runs: DataFrame, calc_types: Sequence[str], with_own: bool
) -> DataFrame:
    """Unpivot the output of :func:`find_comparison_runs` to one row per main run and source run.

    The run key columns identify the source run and ``target_ts`` the main run, so a single join matches
    each source row to all main runs that need it. ``is_own`` flags the main run itself.
    """
    sources = [
        (calc_type, _last_run_column_name(calc_type), False) for calc_type in calc_types
    ]
    if with_own:
        sources.append((MAIN_TYPE, "laufdatum_ts", True))
    entries = [
        F.struct(
            F.lit(calc_type).alias("rechnung"),
            F.col(ts_column).alias("laufdatum_ts"),
            F.lit(is_own).alias("is_own"),
        )
        for calc_type, ts_column, is_own in sources
    ]
    unpivoted = comparison_runs.select(
        "werk", F.col("laufdatum_ts").alias("target_ts"), F.inline(F.array(entries))
    )
    return unpivoted.filter(all_not_null("laufdatum_ts"))


def pending(candidates: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return main runs newer than their plant's latest loaded run, numbered per plant in ``queue_no``."""
    plant_window = Window.partitionBy("werk").orderBy("laufdatum_ts")
    return (
        candidates.join(_get_last_loaded_times(loaded), "werk", "left")
        .withColumn(
            "last_loaded_ts",
            F.coalesce("last_loaded_ts", utc_timestamp_literal(NEVER_LOADED_TS)),
        )
        .filter(F.col("laufdatum_ts") > F.col("last_loaded_ts"))
        .withColumn("queue_no", F.row_number().over(plant_window))
    )


def missing(candidates: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return main runs that have not been loaded, regardless of age."""
    return candidates.join(
        loaded.select(*MAIN_RUN_KEY).distinct(), list(MAIN_RUN_KEY), "left_anti"
    )


def skipped(candidates: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return missing main runs that will never be :func:`pending` because a later run is already loaded."""
    is_superseded = F.col("laufdatum_ts") < F.col("last_loaded_ts")
    return (
        missing(candidates, loaded)
        .join(_get_last_loaded_times(loaded), "werk")
        .filter(is_superseded)
    )


def find_stale_runs(
    loaded: DataFrame, headers: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Return loaded main runs for which ``delivered`` contains the run itself or one of its comparison runs."""
    events = (
        clean_run_keys(headers)
        .select(*RUN_KEY, F.lit(False).alias("delivered"))
        .unionByName(
            clean_run_keys(delivered).select(*RUN_KEY, F.lit(True).alias("delivered"))
        )
        .unionByName(
            loaded.select(*MAIN_RUN_KEY, F.lit(True).alias("is_loaded")),
            allowMissingColumns=True,
        )
    )
    # One flag per plant, timestamp and type: true if the run was delivered, false if only stored, null if absent.
    flags = [
        F.bool_or(F.when(F.col("rechnung") == t, F.col("delivered"))).alias(t)
        for t in CALCULATION_TYPES
    ]
    run_flags = events.groupBy(*MAIN_RUN_KEY).agg(
        F.bool_or("is_loaded").alias("is_loaded"), *flags
    )
    stale_reasons = {
        "own_run": F.col(MAIN_TYPE),
        **{
            f"last_{t.lower()}": F.last(t, ignorenulls=True).over(
                _preceding_runs_window()
            )
            for t in CALCULATION_TYPES
        },
    }
    return (
        run_flags.withColumns(stale_reasons)
        .fillna(False, subset=list(stale_reasons))
        .filter(F.col("is_loaded") & any_of(map(F.col, stale_reasons)))
        .select(*MAIN_RUN_KEY, *stale_reasons)
    )


def compute_mart_freshness(candidates: DataFrame, loaded: DataFrame) -> DataFrame:
    """Summarize mart freshness per plant, with counts of total, pending and skipped main runs."""
    run_flags = candidates.select(*MAIN_RUN_KEY, F.lit(True).alias("is_stored")).join(
        loaded.select(*MAIN_RUN_KEY, F.lit(True).alias("is_loaded")).distinct(),
        list(MAIN_RUN_KEY),
        "full",
    )
    run_ts = F.col("laufdatum_ts")
    last_loaded_ts = F.max(F.when(F.col("is_loaded"), run_ts)).over(
        Window.partitionBy("werk")
    )
    stored_runs = run_flags.withColumn("last_loaded_ts", last_loaded_ts).filter(
        "is_stored"
    )
    return stored_runs.groupBy("werk", "last_loaded_ts").agg(
        F.max(run_ts).alias("newest_ts"),
        F.count("*").alias("main_runs"),
        F.count_if(
            run_ts
            > F.coalesce("last_loaded_ts", utc_timestamp_literal(NEVER_LOADED_TS))
        ).alias("pending"),
        F.count_if(F.isnull("is_loaded") & (run_ts < F.col("last_loaded_ts"))).alias(
            "skipped"
        ),
    )


def find_weeks_without_run(candidates: DataFrame) -> DataFrame:
    """Return the ISO weeks missing between a plant's consecutive main runs, with both runs' timestamps."""
    next_ts = F.lead("laufdatum_ts").over(
        Window.partitionBy("werk").orderBy("laufdatum_ts")
    )
    run_pairs = candidates.select(
        "werk", F.col("laufdatum_ts").alias("previous_ts"), next_ts.alias("next_ts")
    )
    gap_start = F.date_add(week_start(utc_date("previous_ts")), 7)
    gap_end = F.date_sub(week_start(utc_date("next_ts")), 7)
    week_starts = F.sequence(gap_start, gap_end, F.expr("INTERVAL 7 DAYS"))
    missing_weeks = run_pairs.withColumn(
        "monday", F.explode(F.when(gap_start <= gap_end, week_starts))
    )
    return missing_weeks.select("werk", iso_week("monday"), "previous_ts", "next_ts")


def _last_run_column_name(calc_type: str) -> str:
    return f"last_{calc_type.lower()}_ts"


def _preceding_runs_window() -> WindowSpec:
    return (
        Window.partitionBy("werk")
        .orderBy("laufdatum_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _get_last_loaded_times(loaded: DataFrame) -> DataFrame:
    return loaded.groupBy("werk").agg(F.max("laufdatum_ts").alias("last_loaded_ts"))
