"""Data quality checks on the stored tables: control totals and demand that the mart drops or double-counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandloom.functions.dates import day_block, day_mask
from demandloom.functions.keys import all_not_null, any_of, padded_plant
from demandloom.functions.measures import sums, total
from demandloom.model import (
    CARRIER_ID_COLUMN,
    HORIZON_DAYS,
    PARTITION_COLUMNS,
    QUANTITY_COLUMNS,
    RECORD_KEY,
    RECORD_ID_COLUMN,
    RUN_KEY,
    RUN_ITEM_KEY,
)
from demandloom.operators.rebuild import (
    get_valid_headers,
    get_dated_rows,
    aggregate_into_day_slots,
    join_headers,
)
from demandloom.operators.runs import clean_run_keys
from demandloom.operators.selection import filter_main_runs
from demandloom.sources.store import Store


def find_integrity_violations(store: Store) -> DataFrame:
    """Find record IDs that do not have exactly one header, a known carrier and exactly one row per day."""
    day_counts = store.quantities.groupBy(
        RECORD_ID_COLUMN, day_block("bedarfstag").alias("block")
    ).agg(
        F.count("*").alias("day_rows"),
        F.bit_count(day_mask("bedarfstag")).alias("distinct_days"),
    )
    combined = _count_headers_per_carrier(store, RECORD_ID_COLUMN).unionByName(
        day_counts, allowMissingColumns=True
    )
    expected_counts = {
        "header_rows": 1,
        "day_rows": HORIZON_DAYS,
        "distinct_days": HORIZON_DAYS,
    }
    records = combined.groupBy(RECORD_ID_COLUMN).agg(
        *[total(name).alias(name) for name in expected_counts],
        F.bool_and("carrier_known").alias("carrier_known"),
    )
    has_count_mismatch = any_of(
        F.col(name) != count for name, count in expected_counts.items()
    )
    return records.filter(has_count_mismatch | ~F.col("carrier_known"))


def summarize_partitions(store: Store) -> DataFrame:
    """Compute control totals per partition: header and day row counts, known carriers and the four quantities."""
    quantity_totals = store.quantities.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("day_rows"), *sums(QUANTITY_COLUMNS)
    )
    combined = _count_headers_per_carrier(store, *PARTITION_COLUMNS).unionByName(
        quantity_totals, allowMissingColumns=True
    )
    return combined.groupBy(*PARTITION_COLUMNS).agg(
        total("header_rows").alias("run_rows"),
        total("day_rows").alias("day_rows"),
        F.count_if("carrier_known").alias("carriers"),
        *sums(QUANTITY_COLUMNS),
    )


def find_unmatched_demand(store: Store) -> DataFrame:
    """Summarize, per run and ``reason``, the day rows that are silently dropped when runs are rebuilt.

    The reason is ``no_run`` if type, plant or timestamp is null, ``no_header`` if the run has no header with
    the row's ID, and ``no_carrier`` if none of those headers is valid for a carrier of the plant.
    """
    quantities = store.quantities.withColumn("werk", padded_plant())
    records = quantities.groupBy(*RECORD_KEY).agg(
        F.count("*").alias("day_rows"), *sums(QUANTITY_COLUMNS)
    )
    headers = (
        clean_run_keys(store.runs)
        .select(*RECORD_KEY, F.lit(False).alias("is_counted"))
        .unionByName(
            get_valid_headers(store).select(
                *RECORD_KEY, F.lit(True).alias("is_counted")
            )
        )
        .groupBy(*RECORD_KEY)
        .agg(F.bool_or("is_counted").alias("is_counted"))
    )
    reason = (
        F.when(~all_not_null(*RUN_KEY), "no_run")
        .when(F.isnull("is_counted"), "no_header")
        .otherwise("no_carrier")
    )
    return (
        records.join(headers, list(RECORD_KEY), "left")
        .filter(~F.col("is_counted").eqNullSafe(True))
        .groupBy(*RUN_KEY, reason.alias("reason"))
        .agg(F.count("*").alias("records"), *sums(["day_rows", *QUANTITY_COLUMNS]))
    )


def compute_duplicate_day_inflation(store: Store) -> DataFrame:
    """Compute the excess ZP8 demand caused by duplicate day rows, per item and main run.

    The maximum quantity per record and day is treated as correct. The day rows are scanned only once.
    """
    main_runs = filter_main_runs(store)
    surplus_rows = (F.count("*") - F.bit_count(day_mask("bedarfstag"))).alias(
        "surplus_rows"
    )
    deduplicated_zp8 = F.expr(
        "aggregate(slots, 0L, (so_far, zp8) -> so_far + coalesce(zp8, 0))"
    )
    inflated_records = (
        aggregate_into_day_slots(
            get_dated_rows(main_runs),
            "max(menge_zp8)",
            surplus_rows,
            total("menge_zp8").alias("stored_zp8"),
        )
        .filter(F.col("surplus_rows") > 0)
        .groupBy(*RECORD_KEY)
        .agg(
            *sums(["surplus_rows"]),
            F.sum(F.col("stored_zp8") - deduplicated_zp8).alias("surplus_zp8"),
        )
    )
    return (
        join_headers(inflated_records, main_runs)
        .groupBy(*RUN_ITEM_KEY)
        .agg(
            F.count("*").alias("carriers"),
            *sums(["surplus_rows"]),
            total("surplus_zp8").alias("surplus_zp8"),
        )
    )


def deduplicate_days(store: Store) -> Store:
    """Return a store, usable by any operator, with one row of maximum quantities per record and day.

    This shuffles every day row, so filter the store first. Undated rows cannot be deduplicated and are kept.
    """
    quantities = store.quantities.withColumn("werk", padded_plant())
    dedup_key = [*RECORD_KEY, "bedarfstag"]
    max_quantities = [F.max(name).alias(name) for name in QUANTITY_COLUMNS]
    dated = (
        quantities.filter(all_not_null("bedarfstag"))
        .groupBy(dedup_key)
        .agg(*max_quantities)
    )
    undated = quantities.filter(~all_not_null("bedarfstag"))
    return Store(
        store.carriers, store.runs, undated.unionByName(dated, allowMissingColumns=True)
    )


def _count_headers_per_carrier(store: Store, *group_cols: str) -> DataFrame:
    """Count headers per ``group_cols`` and carrier, and flag whether the carrier exists in the carrier table."""
    header_counts = store.runs.groupBy(*group_cols, CARRIER_ID_COLUMN).agg(
        F.count("*").alias("header_rows")
    )
    known_carriers = store.carriers.select(
        CARRIER_ID_COLUMN, F.lit(True).alias("carrier_known")
    )
    return header_counts.join(known_carriers, CARRIER_ID_COLUMN, "left").fillna(
        {"carrier_known": False}
    )
