"""Reconcile changes in cumulative demand against planned demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandloom.functions.keys import all_not_null
from demandloom.model import CARRIER_ID_COLUMN, MAIN_RUN_KEY
from demandloom.operators.rebuild import build_daily_series, day_rows, join_headers
from demandloom.operators.relational import window_by_key
from demandloom.operators.runs import clean_run_keys
from demandloom.operators.selection import filter_main_runs
from demandloom.sources.lookup import LookupTable
from demandloom.sources.store import Store


def reconcile_cumulatives(store: Store) -> DataFrame:
    """Compare each carrier's change in cumulative ZP8 between consecutive main runs with the earlier run's plan.

    Only the days before the next run's start date matter, about a week of the horizon. Later days are
    collapsed into one undated entry before the shuffle, so a carrier with only later days is not dropped.
    """
    main_store = filter_main_runs(store)
    next_runs = LookupTable(_get_next_runs(main_store.runs))
    date_if_in_range = F.when(
        F.col("bedarfstag") < F.col("next_start"), F.col("bedarfstag")
    )
    days = (
        day_rows(main_store)
        .join(next_runs.side, list(MAIN_RUN_KEY))
        .withColumn("bedarfstag", date_if_in_range)
    )
    carriers = join_headers(build_daily_series(days), main_store).join(
        next_runs.side, list(MAIN_RUN_KEY)
    )

    carrier_window = window_by_key(CARRIER_ID_COLUMN, "werk").orderBy("laufdatum_ts")
    previous_run = F.lag(
        F.struct("next_ts", "startdatum", "menge_kum_zp8", "series")
    ).over(carrier_window)
    run_pairs = carriers.withColumn("earlier", previous_run).filter(
        (F.col("earlier.next_ts") == F.col("laufdatum_ts"))
        & all_not_null(
            "startdatum", "menge_kum_zp8", "earlier.startdatum", "earlier.menge_kum_zp8"
        )
    )

    def add_if_elapsed(acc: Column, entry: Column) -> Column:
        is_elapsed = (entry["day"] >= F.col("earlier.startdatum")) & (
            entry["day"] < F.col("startdatum")
        )
        return acc + F.when(is_elapsed, entry["demand"]).otherwise(0)

    return run_pairs.select(
        *MAIN_RUN_KEY,
        CARRIER_ID_COLUMN,
        (F.col("menge_kum_zp8").cast("long") - F.col("earlier.menge_kum_zp8")).alias(
            "booked"
        ),
        F.aggregate("earlier.series", F.lit(0).cast("long"), add_if_elapsed).alias(
            "planned"
        ),
    ).withColumn("deviation", F.col("booked") - F.col("planned"))


def _get_next_runs(headers: DataFrame) -> DataFrame:
    """Return each run with the timestamp and latest header start date of the same plant's next run."""
    start_dates = (
        clean_run_keys(headers)
        .groupBy(*MAIN_RUN_KEY)
        .agg(F.max("startdatum").alias("startdatum"))
    )
    plant_window = Window.partitionBy("werk").orderBy("laufdatum_ts")
    return start_dates.select(
        *MAIN_RUN_KEY,
        F.lead("laufdatum_ts").over(plant_window).alias("next_ts"),
        F.lead("startdatum").over(plant_window).alias("next_start"),
    )
