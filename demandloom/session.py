"""Spark session creation and tuning. These settings affect performance only, never results."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_STATIC_BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"

# Demand tables compress about 100x, so file size is a poor estimate of data size. Choose join strategies
# from runtime statistics only, preferring broadcast, then shuffled hash join, then sort-merge join.
_JOIN_TUNING = {
    _STATIC_BROADCAST_LIMIT: "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "48m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Split skewed join partitions at a lower threshold, even if that adds a shuffle downstream.
_SKEW_TUNING = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_SCAN_TUNING = {
    # Use smaller input splits than Spark's default: 32 MB already holds about ten million daily rows.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    # A feed record is 6 kB, so Spark's default batch size would allocate a 25 MB array.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Spark's small first-level aggregation hash map does not help with millions of groups and long IDs.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}

# Runs are stored in time order, so filtering for the latest runs concentrates the work in a few scan tasks.
_TASKS_PER_CORE = 5


def build_session(
    app_name: str = "demandloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session in UTC. ``settings`` and the cluster configuration override the defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    _set_missing_configs(spark, {"spark.sql.session.timeZone": "UTC"})
    apply_default_tuning(spark)
    return spark


def apply_default_tuning(spark: SparkSession) -> None:
    """Apply the default scan, shuffle and join tuning to a session without overriding explicit settings."""
    num_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = (
        _SCAN_TUNING
        | _SKEW_TUNING
        | {"spark.sql.files.minPartitionNum": str(num_tasks)}
    )
    if _is_unset(spark, _STATIC_BROADCAST_LIMIT):
        settings |= _JOIN_TUNING
    if _is_unset(spark, "spark.sql.shuffle.partitions"):
        # AQE coalesces small shuffle partitions but never splits those of an aggregation, so start with many.
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            max(num_tasks, 256)
        )
    _set_missing_configs(spark, settings)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied_keys = _set_missing_configs(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def required_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply all ``settings``, restoring the session's original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs can use cores that large jobs leave idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def count_tasks(df: DataFrame) -> int:
    """Return the number of tasks that would produce ``df``. Temporarily disables AQE to avoid running shuffles."""
    with required_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return df.select().rdd.getNumPartitions()


def _is_unset(spark: SparkSession, key: str) -> bool:
    return spark.conf.get(key, None) is None


def _set_missing_configs(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if _is_unset(spark, key)]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
