"""Batch job that loads the landed feed into the carrier, run and quantity tables."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandloom.model import CARRIER_SCHEMA, DELIVERY_KEY, PARTITION_COLUMNS, RUN_SCHEMA
from demandloom.operators import feed
from demandloom.operators.relational import keep_first_per_key, null_safe_join
from demandloom.session import run_concurrently
from demandloom.sources.landing import DeliveryPeriods, LandingPaths, read_landing
from demandloom.sources.lookup import LookupTable
from demandloom.sources.store import StorePaths
from demandloom.sources.tables import (
    MAX_PARTITIONS_WITHOUT_SORT,
    append_rows,
    repartition_for_write,
    read_or_empty,
    replace_partitions,
)

TableWriter = Callable[[DataFrame, str, Sequence[str]], None]

# Minimum and maximum records per quantity write task. The maximum expands to about ten million daily rows.
_RECORDS_PER_TASK = (100, 50_000)


def load_feed(
    spark: SparkSession,
    landing: LandingPaths,
    paths: StorePaths,
    days: DeliveryPeriods = None,
) -> None:
    """Load deliveries for the given days and months (default: all), creating any missing tables.

    New carriers are appended, and each delivered partition is overwritten with its latest delivery unless the ledger
    shows that it already holds a newer one. Days can therefore be loaded in any order, and every write is idempotent.
    The ledger is updated last because the mart job treats an entry as the signal that a run is available.
    """
    records_df = feed.clean_feed(read_landing(spark, landing, days))
    ledger = paths.ledger(spark)
    batch, existing_entries, _ = run_concurrently(
        spark,
        lambda: IngestBatch(
            records_df, ledger.without_outdated(get_latest_deliveries(records_df))
        ),
        ledger.entries_or_scan,
        lambda: add_carriers(records_df, paths.carriers),
    )
    write_quantities(batch, paths.quantities)
    write_headers(batch, paths.runs)
    ledger.record(batch.deliveries, existing_entries)


def count_delivery_records(records_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Count records by partition, run timestamp, delivery and any ``extra_keys``."""
    grouped = feed.normalize_partition_values(records_df).groupBy(
        *PARTITION_COLUMNS, "laufdatum_ts", *DELIVERY_KEY, *extra_keys
    )
    return grouped.agg(F.count("*").alias("records"))


def get_latest_deliveries(records_df: DataFrame) -> DataFrame:
    """Return the :func:`count_delivery_records` row for each partition's latest delivery."""
    return keep_first_per_key(
        count_delivery_records(records_df),
        PARTITION_COLUMNS,
        [f"{name} DESC" for name in DELIVERY_KEY],
    )


class IngestBatch:
    """Landed records to write, selected by ``deliveries_df`` (rows of :func:`count_delivery_records`).

    Deliveries are sorted by partition and assigned consecutive ranges. Each record gets a ``place`` in its
    delivery's range by hashing ``file`` and ``row_no``, so even duplicates are spread across the whole range.
    ``partition_no`` is the zero-based partition index in that order.
    """

    def __init__(self, records_df: DataFrame, deliveries_df: DataFrame) -> None:
        join_keys = [
            name
            for name in deliveries_df.columns
            if name not in ("laufdatum_ts", "records")
        ]
        self.deliveries = LookupTable(deliveries_df).rows
        range_columns = {
            "end": F.sum("records").over(Window.orderBy(join_keys)),
            "partition_no": F.dense_rank().over(Window.orderBy(*PARTITION_COLUMNS)) - 1,
        }
        delivery_ranges = LookupTable(
            self.deliveries.coalesce(1).withColumns(range_columns)
        )
        self.count = max(delivery_ranges.values("end"), default=0)
        self.last_partition_no = max(delivery_ranges.values("partition_no"), default=0)
        selected_df = null_safe_join(
            feed.normalize_partition_values(records_df),
            delivery_ranges.side.drop("laufdatum_ts"),
            join_keys,
        )
        self.records = selected_df.withColumn(
            "place", F.expr("end - 1 - pmod(xxhash64(file, row_no), records)")
        )


def add_carriers(records_df: DataFrame, path: str) -> None:
    """Append new carriers. Existing rows are never rewritten, so an interruption cannot lose data."""
    existing_df = read_or_empty(records_df.sparkSession, path, CARRIER_SCHEMA)
    append_rows(feed.find_new_carriers(records_df, existing_df).hint("rebalance"), path)


def write_headers(
    batch: IngestBatch, path: str, writer: TableWriter = replace_partitions
) -> None:
    """Write one run header per record."""
    writer(
        repartition_for_write(
            batch.records.select(RUN_SCHEMA.names), PARTITION_COLUMNS
        ),
        path,
        PARTITION_COLUMNS,
    )


def write_quantities(
    batch: IngestBatch, path: str, writer: TableWriter = replace_partitions
) -> None:
    """Write daily quantity rows. Only this step reads the packed text, which is unpacked in the write tasks.

    Tasks are balanced by record count rather than bytes: all-zero or duplicate records compress to almost nothing,
    yet each expands to 217 rows. Extra splits limit the table partitions per task, since many tiny partitions
    would force the task to sort millions of rows.
    """
    parallelism = batch.records.sparkSession.sparkContext.defaultParallelism
    min_records, max_records = _RECORDS_PER_TASK
    num_tasks = max(
        2,
        math.ceil(batch.count / max_records),
        min(2 * parallelism, batch.count // min_records),
    )
    extra_splits = batch.last_partition_no // MAX_PARTITIONS_WITHOUT_SORT
    task_id = F.expr(
        f"int(place * {num_tasks} DIV {max(1, batch.count)} + partition_no DIV {MAX_PARTITIONS_WITHOUT_SORT})"
    )
    writer(
        feed.build_quantity_rows(
            batch.records.repartitionById(num_tasks + extra_splits, task_id)
        ),
        path,
        PARTITION_COLUMNS,
    )
