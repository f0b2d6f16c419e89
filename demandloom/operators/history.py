"""Track changes to carriers and their parameters across runs and deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandloom.functions.keys import all_not_null
from demandloom.functions.measures import total
from demandloom.model import (
    CARRIER_ID_COLUMN,
    DELIVERY_KEY,
    LEAD_TIME_FIELDS,
    LIMIT_FIELDS,
    PARTITION_COLUMNS,
)
from demandloom.operators.feed import unpack_days_for_aggregation
from demandloom.operators.relational import keep_smallest_per_key, window_by_key
from demandloom.operators.runs import clean_run_keys, is_main_run
from demandloom.sources.lookup import LookupTable
from demandloom.sources.store import Store


def carrier_churn(headers: DataFrame) -> DataFrame:
    """Count the carriers that each run keeps, gains, regains and loses against the run before it."""
    return _compute_carrier_turnover(
        clean_run_keys(headers), ["rechnung", "werk"], "laufdatum_ts"
    )


def build_parameter_history(headers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each carrier's lead times and limits across main runs."""
    tracked_columns = (*LEAD_TIME_FIELDS, *LIMIT_FIELDS)
    main_headers = headers.filter(is_main_run() & all_not_null("laufdatum_ts"))
    carrier_window = window_by_key(CARRIER_ID_COLUMN)
    ordered_window = carrier_window.orderBy("laufdatum_ts")
    tracked_values = F.struct(*tracked_columns)
    numbered = keep_smallest_per_key(
        main_headers, [CARRIER_ID_COLUMN, "laufdatum_ts"]
    ).withColumns(
        {
            "starts_version": ~tracked_values.eqNullSafe(
                F.lag(tracked_values).over(ordered_window)
            ),
            "run_no": F.row_number().over(ordered_window),
            "run_count": F.count("*").over(carrier_window),
        }
    )
    next_version_start = F.coalesce(
        F.lead("run_no").over(ordered_window), F.col("run_count") + 1
    )
    return numbered.filter("starts_version").select(
        CARRIER_ID_COLUMN,
        F.col("laufdatum_ts").alias("valid_from"),
        F.lead("laufdatum_ts").over(ordered_window).alias("valid_to"),
        *tracked_columns,
        (next_version_start - F.col("run_no")).alias("runs"),
    )


def compute_redelivery_changes(records: DataFrame, store: Store) -> DataFrame:
    """Compute the changes each delivery makes to a previously stored or delivered partition.

    Redelivered partitions are rare, so they are identified first and only their daily rows are unpacked or read.
    """
    records = records.filter(all_not_null(*PARTITION_COLUMNS))
    versions = LookupTable(_number_redelivered_versions(records, store.runs))
    delivered = records.join(versions.side, [*PARTITION_COLUMNS, *DELIVERY_KEY])
    stored_versions = versions.side.filter(F.col("etl_year").isNull())

    def union_with_stored(
        table: DataFrame, delivered_rows: DataFrame, column: str
    ) -> DataFrame:
        columns = [*PARTITION_COLUMNS, "version_no", column]
        stored_rows = table.filter(versions.covers("laufdatum")).join(
            stored_versions, list(PARTITION_COLUMNS)
        )
        return stored_rows.select(columns).unionByName(delivered_rows.select(columns))

    version_key = [*PARTITION_COLUMNS, "version_no"]
    turnover = _compute_carrier_turnover(
        union_with_stored(store.runs, delivered, CARRIER_ID_COLUMN),
        PARTITION_COLUMNS,
        "version_no",
    )
    days = union_with_stored(
        store.quantities, unpack_days_for_aggregation(delivered), "menge_zp8"
    )
    demand = days.groupBy(version_key).agg(F.sum("menge_zp8").alias("zp8"))
    changes = turnover.join(demand, version_key, "left").join(
        versions.side, version_key
    )
    previous_demand = F.lag("zp8").over(
        Window.partitionBy(*PARTITION_COLUMNS).orderBy("version_no")
    )
    return (
        changes.withColumn("zp8_before", F.zeroifnull(previous_demand))
        .filter(F.col("version_no") > 1)
        .select(
            *PARTITION_COLUMNS,
            *DELIVERY_KEY,
            (F.col("carriers") - F.col("kept")).alias("added"),
            "dropped",
            "kept",
            "zp8_before",
            F.zeroifnull("zp8").alias("zp8_after"),
        )
    )


def _number_redelivered_versions(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Number the versions of each partition that has more than one. The stored version has a null delivery key."""
    stored = headers.filter(all_not_null(*PARTITION_COLUMNS)).select(*PARTITION_COLUMNS)
    versions = (
        records.select(*PARTITION_COLUMNS, *DELIVERY_KEY)
        .unionByName(stored, allowMissingColumns=True)
        .distinct()
    )
    partition_window = Window.partitionBy(*PARTITION_COLUMNS)
    numbered = versions.withColumns(
        {
            "version_no": F.row_number().over(
                partition_window.orderBy(*map(F.asc_nulls_first, DELIVERY_KEY))
            ),
            "version_count": F.count("*").over(partition_window),
        }
    )
    return numbered.filter(F.col("version_count") > 1).drop("version_count")


def _compute_carrier_turnover(
    df: DataFrame, group_key: Sequence[str], order_column: str
) -> DataFrame:
    """Compare the carriers in each snapshot (``order_column`` value) with earlier snapshots per ``group_key``.

    Carrier sets are never collected. A window finds each carrier's previous occurrence, and only the
    resulting counts are aggregated per snapshot.
    """
    last_seen = F.lag(order_column).over(
        window_by_key(CARRIER_ID_COLUMN, *group_key).orderBy(order_column)
    )
    occurrences = (
        df.select(*group_key, order_column, CARRIER_ID_COLUMN)
        .distinct()
        .withColumn("last_seen", last_seen)
    )
    snapshot_counts = (
        occurrences.groupBy(*group_key, order_column, "last_seen")
        .count()
        .groupBy(*group_key, order_column)
        .agg(
            F.sum("count").alias("carriers"),
            total(F.when(F.col("last_seen").isNull(), F.col("count"))).alias(
                "first_seen"
            ),
            F.max(F.struct("last_seen", "count")).alias("most_recent"),
        )
    )
    ordered_window = Window.partitionBy(*group_key).orderBy(order_column)
    seen_in_previous = F.col("most_recent.last_seen") == F.lag(order_column).over(
        ordered_window
    )
    return snapshot_counts.withColumn(
        "kept", F.when(seen_in_previous, F.col("most_recent.count")).otherwise(0)
    ).select(
        *group_key,
        order_column,
        "carriers",
        "kept",
        (F.col("carriers") - F.col("kept") - F.col("first_seen")).alias("returned"),
        "first_seen",
        (F.lag("carriers", default=0).over(ordered_window) - F.col("kept")).alias(
            "dropped"
        ),
    )
