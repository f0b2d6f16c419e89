"""Spark runtime helpers for the corpus operators, including code distribution and checkpointing."""

import io
import math
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path
from weakref import WeakKeyDictionary, WeakSet

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from demandloom.session import default_settings
from demandloom.sources.files import create_temp_dir, write_bytes
from demandloom.sources.tables import materialize

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_STEP_CONF = {
    # A step's shuffle files are never read again once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both sides of each join scale with the corpus, and even a broadcast of a few rows allocates megabytes.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    # Spark regenerates the plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Default text batches are tens of megabytes, and each batch sent to Python has several off-heap copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}
_MIN_SALT_BUCKETS = 64
_TASKS_PER_CORE = (4, 50)
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_heap_bytes_after_gc: WeakKeyDictionary[SparkContext, int] = WeakKeyDictionary()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors, once per application."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_temp_dir(spark, 'code')}/{_PACKAGE_DIR.name}-code.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that limit disk and memory growth in multi-step jobs.

    On exit, release the driver memory used to plan and schedule the enclosed actions.
    """
    with default_settings(spark, _STEP_CONF):
        yield
    _shrink_heap(spark)
    _trim_native_memory(spark)
    release_memory()


def checkpoint(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up the shuffle files used to compute it."""
    with step_settings(df.sparkSession):
        return materialize(df, label)


def checkpoint_ids(df: DataFrame, label: str) -> DataFrame:
    """Coalesce and :func:`checkpoint` narrow numeric rows, since partitions sized for text would write small files."""
    return checkpoint(
        df.coalesce(2 * df.sparkSession.sparkContext.defaultParallelism), label
    )


def release_memory() -> None:
    """Return the Python process's unused memory to the operating system.

    Arrow and NumPy each retain freed memory, and workers are reused across steps. Without this call, a worker
    permanently holds the sum of both libraries' peak usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types the text operators expect."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns, escaped so that names containing dots or backticks resolve correctly."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes. File sizes are unreliable because compression ratios vary."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def compute_num_partitions(total_size: float, partition_size: float) -> int:
    """Return the number of partitions needed for ``total_size``, with a minimum of one."""
    return max(1, math.ceil(total_size / partition_size))


def hash_bucket(num_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash ``columns`` into ``[0, num_buckets)`` deterministically, so retried tasks partition rows identically."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def fingerprint(column: str | Column) -> Column:
    """Return the first 16 bytes of the SHA-256 digest for use as a join key. Null maps to empty bytes."""
    return F.unhex(F.coalesce(F.substring(F.sha2(column, 256), 1, 32), F.lit("")))


def row_key(digest: Column | None = None) -> Column:
    """Build a composite key from the text and id, so that duplicate texts are distributed across all tasks.

    Pass the text's :func:`fingerprint` as ``digest`` when the text column is unavailable.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.concat(
        fingerprint("text") if digest is None else digest, doc_id.cast("binary")
    )


def merge_join(
    left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that scale with the corpus, avoiding a broadcast even if their files are small."""
    return left.join(right.hint("merge"), key, how)


def with_group_aggregate(
    df: DataFrame,
    key: str,
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    spread_by: str,
) -> DataFrame:
    """Add a column with the sum, minimum or maximum of ``value`` per ``key``, like a window aggregate.

    To avoid skew, rows are salted by ``spread_by`` and pre-aggregated, so the window sees one row per key and salt.
    """
    num_salts = max(
        _MIN_SALT_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salted = df.withColumn("_salt", hash_bucket(num_salts, spread_by))
    partial_aggs = salted.groupBy(key, "_salt").agg(agg_func(value).alias(output_col))
    totals = partial_aggs.withColumn(
        output_col, agg_func(F.col(output_col)).over(Window.partitionBy(key))
    )
    return merge_join(salted, totals, [key, "_salt"]).drop("_salt")


def apply_to_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with any callable; Spark itself accepts only plain functions with type hints."""

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return groups.applyInArrow(apply, schema)


def compute_num_tasks(
    spark: SparkSession, num_groups: int, groups_per_task: int
) -> int:
    """Choose a task count for evenly sized groups that uses every core and keeps tasks short where possible.

    A task processes its groups sequentially, so the number of groups does not affect its memory usage.
    """
    min_tasks, max_tasks = (
        per_core * spark.sparkContext.defaultParallelism for per_core in _TASKS_PER_CORE
    )
    return min(
        num_groups,
        max_tasks,
        max(min_tasks, compute_num_partitions(num_groups, groups_per_task)),
    )


def _shrink_heap(spark: SparkSession) -> None:
    """Trigger garbage collection on the driver JVM if its heap has grown since the last forced collection.

    Spark allocates a 4 MB buffer to broadcast each stage and scan. Many in quick succession grow the heap to its
    limit, even if little of it is in use. Skipped in local mode, where the tasks need that heap space.
    """
    context = spark.sparkContext
    runtime = spark._jvm.java.lang.Runtime.getRuntime()
    if context.master.partition("[")[
        0
    ] != "local" and runtime.totalMemory() > _heap_bytes_after_gc.get(context, 0):
        runtime.gc()
        _heap_bytes_after_gc[context] = runtime.totalMemory()


def _trim_native_memory(spark: SparkSession) -> None:
    """Release the driver JVM's freed off-heap memory, which the C allocator would otherwise retain indefinitely.

    This is a no-op on JVMs that do not support the diagnostic command.
    """
    jvm = spark._jvm
    # The MBean server's implementation class is inaccessible from Python, so invoke it through its interface.
    methods = jvm.java.lang.Class.forName(
        "javax.management.MBeanServer"
    ).getDeclaredMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(
        jvm.java.lang.Object, invoke_method.getParameterCount()
    )
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )
