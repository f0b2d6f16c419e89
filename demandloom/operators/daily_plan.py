"""Consolidation of the main runs into a single daily plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandloom.functions.dates import decode_day_mask
from demandloom.functions.measures import sums
from demandloom.model import MAIN_RUN_KEY, QUANTITY_COLUMNS
from demandloom.operators.rebuild import (
    get_dated_rows,
    build_day_masks,
    sum_by_day,
    join_headers,
)
from demandloom.operators.selection import filter_main_runs
from demandloom.sources.lookup import LookupTable
from demandloom.sources.store import Store


def build_latest_daily_plan(store: Store) -> DataFrame:
    """Build one daily series per item, taking each day from the plant's latest main run that covers it.

    Coverage is computed on bitmasks, so only the rows from each day's latest run are shuffled.
    """
    main_runs = filter_main_runs(store)
    latest_run_per_day = (
        join_headers(build_day_masks(main_runs), main_runs)
        .groupBy(*MAIN_RUN_KEY, "block")
        .agg(F.bit_or("mask").alias("mask"))
        .withColumn(
            "bedarfstag", F.explode(decode_day_mask(F.col("block"), F.col("mask")))
        )
        .groupBy("werk", "bedarfstag")
        .agg(F.max("laufdatum_ts").alias("laufdatum_ts"))
    )
    latest_rows = get_dated_rows(main_runs).join(
        LookupTable(latest_run_per_day).side, [*MAIN_RUN_KEY, "bedarfstag"], "left_semi"
    )
    carrier_days = join_headers(sum_by_day(latest_rows), main_runs)
    return carrier_days.groupBy("werk", "item_id", "bedarfstag", "laufdatum_ts").agg(
        *sums(QUANTITY_COLUMNS)
    )
