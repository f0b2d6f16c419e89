"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from demandloom.model import DELIVERY_KEY, FEED_SCHEMA, PARTITION_COLUMNS, RUN_SCHEMA
from demandloom.session import default_settings

# Without a watermark, state grows with the number of keys, so keep it on disk and checkpoint only the changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# This volume of feed files unpacks to about 20 million daily rows.
_BATCH_BYTES_PER_CORE = 32 << 20


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw records from a directory or glob pattern, either unpartitioned or partitioned by day.

    A backlog is processed in batches of ``files_per_batch`` files. By default, batch size scales with the cluster.
    """
    return _stream_files(spark, path, FEED_SCHEMA, DELIVERY_KEY, files_per_batch)


def stream_headers(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream run headers, partitioned or not, in the same way as :func:`stream_feed`.

    A file is skipped if a new delivery replaces it before its batch is read.
    """
    return _stream_files(
        spark,
        path,
        RUN_SCHEMA,
        PARTITION_COLUMNS,
        files_per_batch,
        ignoreMissingFiles=True,
    )


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as ``"5 minutes"``, the query processes all available files and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, keeps_state: bool = True
    ) -> StreamingQuery:
        """Start the query or resume it from the checkpoint. If ``keeps_state`` is false, batch shuffle settings apply."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # State partitions are never coalesced, so Spark's default of 200 rarely suits the cluster.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        with default_settings(
            spark, _STATE_SETTINGS | shuffle_settings if keeps_state else {}
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def _stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_columns: Sequence[str],
    files_per_batch: int | None,
    **options
) -> DataFrame:
    # Spark puts partition columns last and matches batches to the schema by position. It cannot infer
    # them when it starts on an empty directory, so they must be declared last.
    data_fields = [column for column in schema if column.name not in partition_columns]
    reader = spark.readStream.schema(
        StructType([*data_fields, *[schema[name] for name in partition_columns]])
    )
    if files_per_batch is None:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE,
        )
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files over a week older than the newest one, which could drop late-arriving copies.
    return (
        reader.options(maxFileAge="36500d", **options)
        .parquet(path)
        .selectExpr(*schema.names)
    )
