"""Rebuild runs from the carrier, run and quantity tables.

The quantity table has 217 rows for each header. Where possible, its rows are pre-aggregated
per record before the join to the headers, so only the aggregates are shuffled and joined.

The results are *demand rows*: one row per run, carrier and week, with all header and carrier
fields. The ``WEEK_KEY`` columns identify the week, and its label is added only in the final result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandloom import model
from demandloom.functions.dates import day_block, day_mask, iso_week
from demandloom.functions.keys import all_not_null, item_id, padded_plant
from demandloom.functions.measures import sums
from demandloom.model import (
    CARRIER_ID_COLUMN,
    CUMULATIVE_WEEK,
    CUMULATIVE_COLUMNS,
    LEAD_TIME_FIELDS,
    QUANTITY_COLUMNS,
    RECORD_KEY,
    RUN_KEY,
)
from demandloom.operators.relational import keep_smallest_per_key
from demandloom.operators.runs import clean_run_keys, is_main_run
from demandloom.operators.week_blocks import (
    sum_into_blocks,
    explode_blocks_to_weeks,
    with_cumulative_blocks,
)
from demandloom.sources.store import Store

# ``week_start`` is the week's Monday, or null for undated and cumulative rows. ``is_cumulative`` distinguishes the two.
WEEK_KEY = ("week_start", "is_cumulative")

# The columns that hold a demand row's attribute set. Spark copies, hashes and compares the ``attributes``
# struct as a single value. It would decompose a struct with floating-point fields, so lead times are kept separate.
ATTRIBUTE_SET_KEY = ("attributes", *LEAD_TIME_FIELDS)

_SLOT_DAYS = 16

_RUN_WEEK_FIELDS = (
    "item_id",
    CARRIER_ID_COLUMN,
    model.RECORD_ID_COLUMN,
    "rechnung",
    "laufdatum",
    "laufdatum_ts",
    *model.CARRIER_FIELDS,
    *model.HEADER_FIELDS,
)


def get_valid_headers(store: Store) -> DataFrame:
    """Return one header per run and known carrier, with the carrier's fields, ``item_id`` and ``attributes``."""
    carriers = (
        store.carriers.drop("laufdatum_ts")
        .withColumn("werk", padded_plant())
        .withColumn("item_id", item_id())
    )
    headers = keep_smallest_per_key(
        clean_run_keys(store.runs), [CARRIER_ID_COLUMN, *RUN_KEY]
    )
    attributes = F.struct(
        "laufdatum",
        *[name for name in model.ITEM_ATTRIBUTES if name not in LEAD_TIME_FIELDS],
    )
    # Only main runs are reported by attribute set, so it is left null for other runs.
    return headers.join(carriers, [CARRIER_ID_COLUMN, "werk"]).withColumn(
        "attributes", F.when(is_main_run(), attributes)
    )


def day_rows(store: Store) -> DataFrame:
    """Return the daily quantity rows that belong to a run, including duplicates."""
    return clean_run_keys(store.quantities).select(
        *RECORD_KEY, "bedarfstag", *QUANTITY_COLUMNS
    )


def get_dated_rows(store: Store) -> DataFrame:
    """Return the :func:`day_rows` with a non-null demand date."""
    return day_rows(store).filter(all_not_null("bedarfstag"))


def build_day_masks(store: Store) -> DataFrame:
    """Build a bitmask of the days present (``mask``) and a row count (``day_rows``) per record and day ``block``."""
    grouped = get_dated_rows(store).groupBy(
        *RECORD_KEY, day_block("bedarfstag").alias("block")
    )
    return grouped.agg(
        day_mask("bedarfstag").alias("mask"), F.count("*").alias("day_rows")
    )


def join_headers(
    facts: DataFrame, store: Store, num_buckets: int | None = None
) -> DataFrame:
    """Join header and carrier fields to ``facts`` on the record key, dropping unmatched rows.

    If ``facts`` is already split into ``num_buckets``, the headers are co-partitioned to avoid reshuffling it.
    """
    return facts.join(
        _repartition_into_buckets(get_valid_headers(store), num_buckets),
        [*RECORD_KEY, *get_bucket_key(num_buckets)],
    )


def get_carriers_with_days(store: Store) -> DataFrame:
    """Return the valid headers that have at least one daily row."""
    return join_headers(day_rows(store).select(*RECORD_KEY).distinct(), store)


def sum_by_day(days: DataFrame) -> DataFrame:
    """Sum quantities per record and day. Partial aggregation reduces even millions of duplicates before the shuffle."""
    return days.groupBy(*RECORD_KEY, "bedarfstag").agg(*sums(QUANTITY_COLUMNS))


def aggregate_into_day_slots(
    days: DataFrame, daily_agg_sql: str, *block_aggs: Column
) -> DataFrame:
    """Aggregate dated rows per record and day, shuffling only one row per block of ``_SLOT_DAYS`` days.

    ``slots`` holds the ``daily_agg_sql`` result for each day from ``first_day``. ``block_aggs`` cover the whole block.
    """
    slot_index_sql = f"pmod(unix_date(bedarfstag), {_SLOT_DAYS})"
    indexed_days = days.selectExpr(
        "*",
        f"{slot_index_sql} AS slot",
        f"date_sub(bedarfstag, {slot_index_sql}) AS first_day",
    )
    slot_aggs_sql = ", ".join(
        f"{daily_agg_sql} FILTER (WHERE slot = {i})" for i in range(_SLOT_DAYS)
    )
    return indexed_days.groupBy(*RECORD_KEY, "first_day").agg(
        F.expr(f"array({slot_aggs_sql}) AS slots"), *block_aggs
    )


def build_daily_series(days: DataFrame) -> DataFrame:
    """Collect each record's ZP8 demand into ``series``, an array of (day, demand) structs sorted by day.

    Duplicates are summed first, so the array has one entry per day of the horizon regardless of how
    often the record is duplicated.
    """
    entries_sql = "transform(slots, (demand, slot) -> named_struct('day', date_add(first_day, slot), 'demand', demand))"
    entries = F.filter(F.expr(entries_sql), lambda entry: entry["demand"].isNotNull())
    day_blocks = aggregate_into_day_slots(days, "sum(coalesce(menge_zp8, 0))")
    return day_blocks.groupBy(*RECORD_KEY).agg(
        F.sort_array(F.flatten(F.collect_list(entries))).alias("series")
    )


def build_weekly_demand(store: Store) -> DataFrame:
    """Build the non-cumulative weekly demand rows. A carrier's undated rows are grouped into a separate week."""
    return explode_blocks_to_weeks(
        join_headers(sum_into_blocks(day_rows(store), RECORD_KEY), store)
    )


def build_dated_demand(store: Store) -> DataFrame:
    """Build the weekly demand rows, excluding undated demand."""
    return explode_blocks_to_weeks(
        join_headers(sum_into_blocks(get_dated_rows(store), RECORD_KEY), store)
    )


def build_cumulative_demand(store: Store) -> DataFrame:
    """Build one demand row per run and carrier, using its cumulative totals as the quantities."""
    week_columns = {
        "week_start": F.lit(None).cast("date"),
        "is_cumulative": F.lit(True),
    }
    return get_carriers_with_days(store).withColumns(
        week_columns
        | dict(zip(QUANTITY_COLUMNS, map(F.col, CUMULATIVE_COLUMNS), strict=True))
    )


def build_weekly_and_cumulative_demand(store: Store) -> DataFrame:
    """Return the union of :func:`build_weekly_demand` and :func:`build_cumulative_demand` in one quantity table scan."""
    return explode_blocks_to_weeks(
        _build_numbered_blocks(store), adds_cumulatives=F.col("block_no") == 1
    ).drop("block_no")


def build_weekly_and_cumulative_blocks(
    store: Store, num_buckets: int | None = None
) -> DataFrame:
    """Return :func:`build_weekly_and_cumulative_demand` still packed in week blocks, for downstream shuffles.

    If ``num_buckets`` is set, each task holds the records of one ``bucket``, so grouping by it needs no shuffle.
    """
    blocks = _build_numbered_blocks(store, num_buckets)
    return with_cumulative_blocks(blocks, adds_cumulatives=F.col("block_no") == 1).drop(
        "block_no"
    )


def get_bucket_key(num_buckets: int | None) -> list[str]:
    """Return the extra key columns that let a join, window or grouping reuse the bucket partitioning, if any."""
    return [] if num_buckets is None else ["bucket"]


def week_label() -> Column:
    """Derive ``iso_week`` from ``WEEK_KEY``: the ISO week, empty if undated, or the cumulative pseudo-week."""
    return (
        F.when(F.col("is_cumulative"), CUMULATIVE_WEEK)
        .otherwise(iso_week("week_start"))
        .alias("iso_week")
    )


def build_run_weeks(store: Store) -> DataFrame:
    """Return demand per run, carrier and ISO week, with all header and carrier fields."""
    return build_weekly_demand(store).select(
        *_RUN_WEEK_FIELDS, week_label(), *QUANTITY_COLUMNS
    )


def _build_numbered_blocks(store: Store, num_buckets: int | None = None) -> DataFrame:
    """Build each record's week blocks with header fields and ``block_no``. Block 1 supplies the cumulative totals.

    The row-number window and the header join share a single shuffle.
    """
    blocks = _repartition_into_buckets(
        sum_into_blocks(day_rows(store), RECORD_KEY), num_buckets
    )
    block_no = F.row_number().over(
        Window.partitionBy(*RECORD_KEY, *get_bucket_key(num_buckets)).orderBy(
            "block_start"
        )
    )
    return join_headers(blocks.withColumn("block_no", block_no), store, num_buckets)


def _repartition_into_buckets(df: DataFrame, num_buckets: int | None) -> DataFrame:
    """Hash-partition rows by record key, one ``bucket`` per task. No-op if ``num_buckets`` is None."""
    if num_buckets is None:
        return df
    return df.withColumn(
        "bucket", F.pmod(F.hash(*RECORD_KEY), num_buckets)
    ).repartitionById(num_buckets, "bucket")
