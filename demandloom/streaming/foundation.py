"""Streaming version of the load job."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandloom.jobs.foundation import (
    IngestBatch,
    TableWriter,
    add_carriers,
    count_delivery_records,
    write_headers,
    write_quantities,
)
from demandloom.model import DELIVERY_KEY, PARTITION_COLUMNS
from demandloom.operators.feed import clean_feed
from demandloom.sources.files import create_marker_if_absent
from demandloom.sources.landing import read_landing, with_source_metadata
from demandloom.sources.ledger import partition_name
from demandloom.sources.lookup import LookupTable
from demandloom.sources.store import StorePaths
from demandloom.sources.tables import append_rows, replace_partitions
from demandloom.streaming.batch_log import BatchLog
from demandloom.streaming.runner import StreamConfig, stream_feed

_ARRIVAL = (*PARTITION_COLUMNS, *DELIVERY_KEY, "file")


def start_load(
    spark: SparkSession,
    landing: str,
    paths: StorePaths,
    schedule: StreamConfig,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start loading feed files into the three store tables. Deliveries may be out of order or span batches.

    Each partition holds its latest delivery: a newer one overwrites it, more files of the same one are appended,
    and an older one only adds its carriers. Landing files must be retained until their delivery is complete.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each step rereads the batch's files, because a cached copy would be about 15 times their size.
        _load_batch(clean_feed(batch_df), batch_id, landing, paths, schedule.checkpoint)

    feed = with_source_metadata(stream_feed(spark, landing, files_per_batch))
    return schedule.start(
        spark, feed.writeStream.foreachBatch(process_batch), keeps_state=False
    )


def _load_batch(
    records: DataFrame, batch_id: int, landing: str, paths: StorePaths, checkpoint: str
) -> None:
    """Log each file's partitions and delivery, then write the latest delivery of each affected partition.

    Appending keeps the cost proportional to the batch size but is not idempotent, so a retried batch
    overwrites its partitions instead, using all the files logged for them.
    """
    spark = records.sparkSession
    add_carriers(records, paths.carriers)

    arrivals = count_delivery_records(records, "file")
    ledger = paths.ledger(spark)
    batch_log = BatchLog(f"{checkpoint}/arrivals", arrivals.schema, _ARRIVAL)
    batch_log.write(arrivals, batch_id)
    latest_files = _get_latest_delivery_files(
        batch_log.read(spark), batch_id
    ).withColumn("partition_name", partition_name())
    current_files = LookupTable(ledger.without_outdated(latest_files))
    if current_files.is_empty:
        return

    ledger_entries = ledger.entries_or_scan(
        replaced=current_files.values("partition_name")
    )
    if create_marker_if_absent(spark, f"{checkpoint}/begun/{batch_id}"):
        for is_new_delivery in current_files.values("begins_delivery"):
            batch_files = current_files.rows.filter(
                (F.col("begins_delivery") == is_new_delivery)
                & (F.col("batch_id") == batch_id)
            )
            _write_store_tables(
                records,
                batch_files,
                paths,
                replace_partitions if is_new_delivery else append_rows,
            )
    else:
        raw_records = read_landing(spark, landing).filter(
            current_files.covers(*DELIVERY_KEY)
        )
        _write_store_tables(
            clean_feed(raw_records), current_files.rows, paths, replace_partitions
        )
    ledger.record(current_files.rows, ledger_entries)


def _get_latest_delivery_files(arrivals: DataFrame, batch_id: int) -> DataFrame:
    """Return the logged files of each partition's latest delivery, if this batch contains any of them."""
    partition_window = Window.partitionBy(*PARTITION_COLUMNS)
    delivery = F.struct(*DELIVERY_KEY)
    in_current_batch = F.col("batch_id") == batch_id
    return (
        arrivals.withColumn(
            "is_latest", delivery == F.max(delivery).over(partition_window)
        )
        .filter("is_latest")
        .withColumn(
            "begins_delivery", F.bool_and(in_current_batch).over(partition_window)
        )
        .withColumn("is_touched", F.bool_or(in_current_batch).over(partition_window))
        .filter("is_touched")
    )


def _write_store_tables(
    records: DataFrame, arrivals: DataFrame, paths: StorePaths, writer: TableWriter
) -> None:
    ingest_batch = IngestBatch(records, arrivals.select(*_ARRIVAL, "records"))
    write_quantities(ingest_batch, paths.quantities, writer)
    write_headers(ingest_batch, paths.runs, writer)
