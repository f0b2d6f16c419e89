"""Build the weekly mart: item demand per main run, split by vehicle class and compared with three other runs.

``demand`` refers to the demand rows defined in :mod:`demandloom.operators.rebuild`.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandloom import model
from demandloom.functions.measures import sum_demand_by_class, has_regular_class, sums
from demandloom.model import (
    CLASS_MEASURES,
    ITEM_ATTRIBUTES,
    QUANTITY_COLUMNS,
    RUN_KEY,
    RUN_ITEM_KEY,
    TOTAL_COLUMNS,
)
from demandloom.operators.rebuild import (
    ATTRIBUTE_SET_KEY,
    WEEK_KEY,
    get_bucket_key,
    get_carriers_with_days,
    build_dated_demand,
    week_label,
    build_weekly_and_cumulative_blocks,
    build_weekly_and_cumulative_demand,
)
from demandloom.operators.relational import window_by_key
from demandloom.operators.runs import find_comparison_runs, pending, unpivot_source_runs
from demandloom.operators.selection import (
    filter_store,
    filter_known_carrier_days,
    filter_main_runs,
    filter_by_runs,
)
from demandloom.operators.week_blocks import aggregate_blocks, explode_blocks_to_weeks
from demandloom.session import count_tasks
from demandloom.sources.lookup import LookupTable
from demandloom.sources.store import Store


@dataclass(frozen=True)
class Comparison:
    """A mart measure taken from the most recent prior run of a given calculation type."""

    rechnung: str
    measure: str
    quantity: str
    regular_classes_only: bool

    def counts(self) -> Column:
        """Return a predicate matching the carrier rows that contribute to the measure."""
        matches_type = F.col("rechnung") == self.rechnung
        return (
            matches_type & has_regular_class()
            if self.regular_classes_only
            else matches_type
        )


# The three comparison runs: which quantity each contributes, and whether special classes are excluded.
LAST_RUN = Comparison(
    "SY", "menge_zp8_lastrun", "menge_zp8", regular_classes_only=False
)
B2 = Comparison("B2", "menge_b2", "menge_zp8", regular_classes_only=True)
B3 = Comparison("B3", "menge_b3", "menge_ra", regular_classes_only=True)
COMPARISONS = (LAST_RUN, B2, B3)

_ITEM_WEEK_KEY = ("item_id", *WEEK_KEY)

# Minimum and maximum records per task when converting weekly demand to mart rows.
_RECORDS_PER_TASK = (100, 10_000)
# Maximum records per task when joining blocks to their headers and aggregating by item.
_RECORDS_PER_BUCKET = 5_000


def compute_item_totals(demand: DataFrame) -> DataFrame:
    """Sum main-run demand over all carriers of an item that share the same planning attributes."""
    totals = demand.groupBy(*RUN_ITEM_KEY, *ATTRIBUTE_SET_KEY, *WEEK_KEY).agg(
        *_build_total_aggregates()
    )
    return _with_attributes_and_week_label(totals).selectExpr(
        *model.MART_KEY, *TOTAL_COLUMNS
    )


def class_split(demand: DataFrame) -> DataFrame:
    """Sum main-run ZP8 demand per item and week for each group of special vehicle classes."""
    return (
        demand.groupBy(*RUN_ITEM_KEY, *WEEK_KEY)
        .agg(*sum_demand_by_class())
        .select(*RUN_ITEM_KEY, week_label(), *CLASS_MEASURES)
    )


def compute_comparison_demand(store: Store, comparison: Comparison) -> DataFrame:
    """For each main run, compute the weekly and cumulative demand per item in the given comparison run."""
    source_runs = LookupTable(
        unpivot_source_runs(
            find_comparison_runs(store.run_names), [comparison.rechnung], with_own=False
        )
    )
    item_demand = (
        build_weekly_and_cumulative_demand(filter_by_runs(store, source_runs))
        .filter(comparison.counts())
        .groupBy(*RUN_KEY, *_ITEM_WEEK_KEY)
        .agg(F.sum(comparison.quantity).alias(comparison.measure))
    )
    return item_demand.join(source_runs.side, list(RUN_KEY)).select(
        "werk",
        F.col("target_ts").alias("laufdatum_ts"),
        "item_id",
        week_label(),
        "is_cumulative",
        F.col("laufdatum_ts").alias("source_ts"),
        comparison.measure,
    )


def get_mart_source_runs(target_runs: DataFrame) -> DataFrame:
    """Return the source runs for each of ``target_runs``: the run itself and its three comparison runs."""
    return unpivot_source_runs(
        target_runs, [comparison.rechnung for comparison in COMPARISONS], with_own=True
    )


def build_mart_rows(store: Store, target_runs: DataFrame) -> DataFrame:
    """Build the mart rows for ``target_runs``, which are rows returned by ``find_comparison_runs``.

    Each source run is read once and pre-aggregated by item, attribute set and special class, which reduces skew even
    when one item has a third of all carriers. Large builds pre-aggregate only within each bucket of records, in the
    task that joins them to their headers, which avoids a shuffle. The sums are then fanned out to the target runs that
    use them and combined in one window per item and week. Weeks stay packed in blocks until after the final shuffle,
    which leaves the rows clustered by run, ready for writing.
    """
    source_runs = LookupTable(get_mart_source_runs(target_runs))
    source_store = filter_by_runs(store, source_runs)
    target_offsets = _compute_target_offsets(source_runs, source_store.runs)
    num_buckets = _choose_bucket_count(source_store, target_offsets)
    merged_class = F.when(has_regular_class(), "series").otherwise(F.col("fzgklasse"))
    source_blocks = aggregate_blocks(
        build_weekly_and_cumulative_blocks(source_store, num_buckets).withColumn(
            "fzgklasse", merged_class
        ),
        [
            *get_bucket_key(num_buckets),
            *RUN_KEY,
            "item_id",
            "is_cumulative",
            "fzgklasse",
            *ATTRIBUTE_SET_KEY,
        ],
    )

    target_totals = (
        explode_blocks_to_weeks(
            _distribute_blocks_to_targets(source_blocks, source_runs, target_offsets)
        )
        .groupBy(
            "task", *model.MAIN_RUN_KEY, *_ITEM_WEEK_KEY, "is_own", *ATTRIBUTE_SET_KEY
        )
        .agg(
            *_build_total_aggregates(),
            *sum_demand_by_class(),
            *[
                F.sum(F.when(c.counts() & ~F.col("is_own"), F.col(c.quantity))).alias(
                    c.measure
                )
                for c in COMPARISONS
            ],
        )
        .withColumns(
            {name: F.when(F.col("is_own"), F.col(name)) for name in CLASS_MEASURES}
        )
    )

    item_week_window = window_by_key(*_ITEM_WEEK_KEY, *model.MAIN_RUN_KEY, "task")
    item_measures = {
        name: F.sum(name).over(item_week_window)
        for name in (*model.COMPARISON_MEASURES, *CLASS_MEASURES)
    }
    return _with_attributes_and_week_label(
        target_totals.withColumns(item_measures).filter("is_own")
    ).selectExpr(*model.MART_SCHEMA.names)


def build_pending_rows(store: Store, loaded_runs: DataFrame) -> DataFrame:
    """Build the mart rows for all pending runs."""
    return build_mart_rows(
        store, pending(find_comparison_runs(store.run_names), loaded_runs)
    )


def preview_article_rows(
    store: Store, loaded_runs: DataFrame, plant: str, article: str, queue_no: int
) -> DataFrame:
    """Preview the mart rows of one article in the ``queue_no``-th pending run of a plant."""
    article_store = filter_store(store, plant=plant, article=article)
    target_run = LookupTable(
        pending(find_comparison_runs(article_store.run_names), loaded_runs).filter(
            F.col("queue_no") == queue_no
        )
    ).rows
    return build_mart_rows(
        filter_known_carrier_days(
            filter_by_runs(article_store, LookupTable(get_mart_source_runs(target_run)))
        ),
        target_run,
    )


def compute_pending_totals(store: Store, loaded_runs: DataFrame) -> DataFrame:
    """Compute mart rows for pending runs without the class split or comparisons, so no other runs are read."""
    pending_runs = LookupTable(
        unpivot_source_runs(
            pending(find_comparison_runs(store.run_names), loaded_runs),
            [],
            with_own=True,
        )
    )
    return compute_item_totals(
        build_weekly_and_cumulative_demand(filter_by_runs(store, pending_runs))
    )


def compute_running_cumulative(store: Store) -> DataFrame:
    """Compute weekly running totals per main run and item, starting from the item's cumulative demand."""
    demand = build_weekly_and_cumulative_demand(filter_main_runs(store))
    filtered_demand = demand.filter(
        F.col("is_cumulative") | (F.col("week_start") > model.CUMULATIVE_WEEK_START)
    )
    weekly_totals = filtered_demand.groupBy(*RUN_ITEM_KEY, *WEEK_KEY).agg(
        *sums(QUANTITY_COLUMNS)
    )
    ordered_window = window_by_key(*RUN_ITEM_KEY).orderBy(
        F.asc_nulls_first("week_start")
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = [
        F.sum(f"menge_{stage}").over(running_window).alias(f"running_{stage}")
        for stage in model.STAGES
    ]
    return weekly_totals.select(*RUN_ITEM_KEY, week_label(), *running_totals)


def sum_demand_by_month(store: Store) -> DataFrame:
    """Sum each item's main-run demand by month. Each week is assigned entirely to the month of its Monday."""
    weekly_demand = build_dated_demand(filter_main_runs(store))
    # A Monday's day of month identifies its week within that month, so a bitmask can count distinct weeks.
    monday_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("week_start"))
    )
    monthly_totals = weekly_demand.groupBy(
        *RUN_ITEM_KEY, F.trunc("week_start", "month").alias("demand_month")
    ).agg(
        F.min("week_start").alias("first_week_start"),
        F.bit_count(monday_mask).cast("long").alias("week_count"),
        *sums(QUANTITY_COLUMNS),
    )
    return monthly_totals.withColumn(
        "demand_month", F.date_format("demand_month", "yyyy-MM")
    )


def find_attribute_conflicts(store: Store) -> DataFrame:
    """Find items whose carriers have conflicting planning attributes within a main run.

    The mart has multiple rows per week for such an item, each repeating the item-level class split and
    comparison measures, so summing those columns would double-count them.
    """
    attribute_sets = (
        get_carriers_with_days(filter_main_runs(store))
        .groupBy(*RUN_ITEM_KEY, *ITEM_ATTRIBUTES)
        .count()
    )

    def get_name_if_conflicting(name: str) -> Column:
        partly_null = f"count({name}) NOT IN (0, count(*))"
        return F.expr(
            f"CASE WHEN {partly_null} OR min({name}) <> max({name}) THEN '{name}' END"
        )

    conflicting_names = F.concat_ws(
        ",", *map(get_name_if_conflicting, sorted(ITEM_ATTRIBUTES))
    )
    items = attribute_sets.groupBy(*RUN_ITEM_KEY).agg(
        F.count("*").alias("attribute_sets"),
        F.sum("count").alias("carriers"),
        conflicting_names.alias("differing"),
    )
    return items.filter(F.col("attribute_sets") > 1)


def _compute_target_offsets(
    source_runs: LookupTable, headers: DataFrame
) -> LookupTable:
    """Compute each target run's source record count (``records``) and cumulative end offset (``end``)."""
    source_counts = (
        headers.groupBy(*RUN_KEY).count().join(source_runs.side, list(RUN_KEY))
    )
    target_counts = LookupTable(
        source_counts.groupBy("werk", "target_ts").agg(F.sum("count").alias("records"))
    ).rows
    return LookupTable(
        target_counts.coalesce(1).withColumn(
            "end", F.sum("records").over(Window.orderBy("werk", "target_ts"))
        )
    )


def _choose_bucket_count(store: Store, target_offsets: LookupTable) -> int | None:
    """Size buckets by header count, with at least one per quantity scan task because headers may arrive late.

    Return None if the build cannot fill two buckets per core. Such a build shuffles its few sums instead, because
    a task that both joins and aggregates would reserve more memory than any of its other tasks.
    """
    num_buckets = math.ceil(
        max(target_offsets.values("end"), default=0) / _RECORDS_PER_BUCKET
    )
    if num_buckets < 2 * store.runs.sparkSession.sparkContext.defaultParallelism:
        return None
    return max(num_buckets, count_tasks(store.quantities))


def _distribute_blocks_to_targets(
    blocks: DataFrame, source_runs: LookupTable, target_offsets: LookupTable
) -> DataFrame:
    """Copy each block to every target run that uses it, with the target's timestamp, and repartition by ``task``.

    The target offsets are split into equal ranges, one per task. Each task therefore writes only a few runs, and a
    large run is spread across tasks by a hash of item and block.
    """
    total_records = max(target_offsets.values("end"), default=1)
    num_cores = blocks.sparkSession.sparkContext.defaultParallelism
    min_records, max_records = _RECORDS_PER_TASK
    num_tasks = max(
        2,
        math.ceil(total_records / max_records),
        min(2 * num_cores, total_records // min_records),
    )

    offset_sql = f"end - 1 - IF(records < {min_records}, 0, pmod(xxhash64(item_id, block_start), records))"
    target_columns = {
        "task": F.expr(f"int(({offset_sql}) * {num_tasks} DIV {total_records})"),
        "laufdatum_ts": F.col("target_ts"),
        **{name: F.when(F.col("is_own"), F.col(name)) for name in ATTRIBUTE_SET_KEY},
    }
    source_to_target = LookupTable(
        source_runs.rows.join(target_offsets.side, ["werk", "target_ts"])
    )
    return (
        blocks.join(source_to_target.side, list(RUN_KEY))
        .withColumns(target_columns)
        .repartitionById(num_tasks, "task")
    )


def _with_attributes_and_week_label(df: DataFrame) -> DataFrame:
    return df.select("*", "attributes.*", week_label())


def _build_total_aggregates() -> list[Column]:
    return [
        F.expr(f"sum({quantity}) AS {name}")
        for name, quantity in zip(TOTAL_COLUMNS, QUANTITY_COLUMNS, strict=True)
    ]
