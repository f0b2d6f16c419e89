"""Parquet table I/O: reads with a declared schema and retry-safe writes."""

import secrets
from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandloom.session import default_settings
from demandloom.sources.files import exists, create_temp_dir

_MAX_OPEN_FILES = 32
# Once a task reaches the concurrent writer limit, Spark falls back to sorting its remaining rows.
MAX_PARTITIONS_WITHOUT_SORT = _MAX_OPEN_FILES - 1
_MIN_ROWS_PER_FILE = 500
_WRITE_SETTINGS = {
    # Spark's default timestamp encoding has no statistics, which prevents data skipping on run timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_PARTITIONED_WRITE_SETTINGS = {
    **_WRITE_SETTINGS,
    # Concurrent writers let a task write its rows without first sorting them by partition.
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES),
    # Per-file overhead dominates for small partitions, so keep them spread across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Spark sizes tasks by compressed bytes, but demand rows are many times larger in memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
}
# Keep row groups small: a row group is the smallest unit a task can read and may hold millions of daily rows.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "timeZone": "UTC",
}
# Partition keys are hashed into this many buckets, which AQE then coalesces or splits into evenly sized tasks.
_WRITE_BUCKETS = 512


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned or unpartitioned table, matching columns by name and filling missing ones with null.

    The declared schema also applies to partition columns, so ``werk=07`` is read as the string ``07``.
    """
    reader = spark.read.schema(schema).options(timeZone="UTC", ignoreCorruptFiles=False)
    return reader.parquet(path).selectExpr(*schema.names)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet. An unreadable table still raises."""
    return (
        read_table(spark, path, schema)
        if exists(spark, path)
        else empty_table(spark, schema)
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def repartition_for_write(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns before a write. Spark splits large partitions across tasks."""
    return rows.hint("rebalance", _WRITE_BUCKETS, *columns)


def repartition_if_fragmented(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply :func:`repartition_for_write` to a plain scan if writing it directly would create many small files.

    The check takes one pass over ``columns`` only. An export of a partitioned table usually needs no shuffle.
    """
    file_row_counts_df = (
        rows.select(F.spark_partition_id().alias("task"), *columns)
        .groupBy("task", *columns)
        .count()
    )
    aggregations = (
        F.count("*"),
        F.count_distinct("task"),
        F.count_distinct(F.struct(*columns)),
        F.avg("count"),
    )
    num_files, num_tasks, num_partitions, avg_rows_per_file = file_row_counts_df.agg(
        *aggregations
    ).first()
    if num_files and avg_rows_per_file >= _MIN_ROWS_PER_FILE:
        # Each partition needs at least one file, so a shuffle can only eliminate the extra files.
        can_skip_shuffle = num_files - num_partitions <= _MAX_OPEN_FILES * num_tasks
    else:
        can_skip_shuffle = (
            num_files == num_partitions and num_files <= _MAX_OPEN_FILES * num_tasks
        )
    return rows if can_skip_shuffle else repartition_for_write(rows, columns)


def replace_partitions(rows: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Replace only the partitions present in ``rows``, using dynamic partition overwrite."""
    if not columns:
        raise ValueError("Without partition columns the whole table would be replaced.")
    _write_parquet(
        rows, path, columns, "overwrite", {"partitionOverwriteMode": "dynamic"}
    )


def write_empty_partitions(
    partitions_df: DataFrame, path: str, schema: StructType
) -> None:
    """Truncate the partitions listed in ``partitions_df``, for which :func:`replace_partitions` had no rows.

    Dynamic overwrite skips partitions with no new rows, so each one is overwritten with a schema-only file.
    """
    spark = partitions_df.sparkSession
    if not partitions_df.columns:
        raise ValueError("Without partition columns the whole table would be replaced.")
    format_path_segment = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    )
    for partition in partitions_df.distinct().toArrow().to_pylist():
        partition_dir = "/".join(
            format_path_segment(name, _format_partition_value(value))
            for name, value in partition.items()
        )
        _write_parquet(
            empty_table(spark, schema).drop(*partition),
            f"{path}/{partition_dir}",
            (),
            "overwrite",
            {},
        )


def append_rows(rows: DataFrame, path: str, columns: Sequence[str] = ()) -> None:
    """Append rows to a table, creating it if needed. Existing files are never modified.

    By default, all appends to a table share one staging directory, so files left by a killed job
    would be committed along with the next job's output. Each write therefore uses its own staging directory.
    """
    staging_options = {
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))
    }
    _write_parquet(rows, path, columns, "append", staging_options)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed once and survive executor loss."""
    spark = rows.sparkSession
    path = f"{create_temp_dir(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_settings(
    spark: SparkSession, partitioned: bool = True
) -> AbstractContextManager[None]:
    """Return a context manager that applies the default write settings. Enter it once around concurrent writes."""
    return default_settings(
        spark, _PARTITIONED_WRITE_SETTINGS if partitioned else _WRITE_SETTINGS
    )


def _format_partition_value(value: object) -> str | None:
    if isinstance(value, datetime):
        return (
            value.astimezone(UTC)
            .replace(tzinfo=None)
            .isoformat(" ", "microseconds")
            .rstrip("0")
            .rstrip(".")
        )
    return None if value is None else str(value)


def _write_parquet(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    mode: str,
    options: dict[str, str],
) -> None:
    with write_settings(rows.sparkSession, partitioned=bool(columns)):
        rows.write.mode(mode).partitionBy(*columns).options(
            **_FILE_OPTIONS, **options
        ).parquet(path)
