"""Landing zone reader for raw feed files partitioned by ``etl_year=/etl_month=/etl_day=`` under one or more roots."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandloom.model import FEED_SCHEMA
from demandloom.sources.files import exists
from demandloom.sources.tables import empty_table, read_table

_LANDING_SCHEMA = (
    StructType(list(FEED_SCHEMA)).add("file", "string").add("row_no", "long")
)
# Spark parses numeric partition values the same with or without a leading zero.
_NUMBER_FORMATS = ("d", "02d")


class Month(NamedTuple):
    """A period covering all delivery days in a month."""

    year: int
    month: int


LandingPaths = str | Sequence[str]
DeliveryPeriods = Collection[date | Month] | None


def read_landing(
    spark: SparkSession, paths: LandingPaths, periods: DeliveryPeriods = None
) -> DataFrame:
    """Read raw records for the given delivery days and months (default: all), applying :func:`with_source_metadata`.

    Only the selected partitions are listed. Missing partitions are skipped; duplicate roots or days are read once.
    """
    roots = dict.fromkeys(
        root.rstrip("/") for root in ([paths] if isinstance(paths, str) else paths)
    )
    return reduce(
        DataFrame.unionByName,
        [_read_landing_root(spark, root, periods) for root in roots],
    )


def with_source_metadata(feed_df: DataFrame) -> DataFrame:
    """Add the source ``file`` and ``row_no`` to records read from Parquet. Both are stable across retries."""
    return feed_df.selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.row_index AS row_no"
    )


def _read_landing_root(
    spark: SparkSession, root: str, periods: DeliveryPeriods
) -> DataFrame:
    if periods is None:
        return with_source_metadata(read_table(spark, root, FEED_SCHEMA))
    if not exists(spark, root):
        raise FileNotFoundError(f"No landing folder at {root}")
    disjoint_periods = [
        period
        for period in periods
        if isinstance(period, Month) or Month(period.year, period.month) not in periods
    ]
    candidate_paths = {
        f"{root}/{_format_partition_path(period, fmt)}"
        for period in disjoint_periods
        for fmt in _NUMBER_FORMATS
    }
    existing_paths = [path for path in sorted(candidate_paths) if exists(spark, path)]
    if not existing_paths:
        return empty_table(spark, _LANDING_SCHEMA)
    reader = spark.read.schema(FEED_SCHEMA).options(
        basePath=root, ignoreCorruptFiles=False
    )
    return with_source_metadata(
        reader.parquet(*existing_paths).selectExpr(*FEED_SCHEMA.names)
    )


def _format_partition_path(period: date | Month, fmt: str) -> str:
    month_path = f"etl_year={period.year}/etl_month={period.month:{fmt}}"
    return (
        month_path
        if isinstance(period, Month)
        else f"{month_path}/etl_day={period.day:{fmt}}"
    )
