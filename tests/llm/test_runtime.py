"""Tests for skew handling, per-step memory usage and release, and recovery from task failures."""

import mmap
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F

from demandloom.llm.runtime import checkpoint, step_settings, with_group_aggregate
from tests.llm.texts import make_df

# Runs in a separate JVM with Spark's default garbage collector. The cluster master URL is a dummy value.
STEPS_AROUND_BURST_SCRIPT = """
import sys
from demandloom.llm.runtime import step_settings
from demandloom.session import build_session

settings = {"spark.driver.memory": "1g", "spark.driver.extraJavaOptions": "-XX:+UseG1GC"}
spark = build_session(settings=settings | {"spark.master": "local[1]", "spark.ui.enabled": "false"})
for master in sys.argv[1:]:
    spark.sparkContext.master = master
    with step_settings(spark):
        spark._jvm.java.util.ArrayList(150 << 20).trimToSize()
    print(spark._jvm.java.lang.Runtime.getRuntime().totalMemory() >> 20)
"""


def test_group_aggregate_sums_hot_key_without_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(4000).withColumn(
        "key", F.when(F.col("id") < 10, 0).otherwise(1)
    )
    totals_df = with_group_aggregate(
        skewed_df, "key", "total", F.sum, F.col("id"), spread_by="id"
    )
    assert sorted(totals_df.select("key", "total").distinct().collect()) == [
        (0, 45),
        (1, sum(range(10, 4000))),
    ]
    assert (
        max(
            row["count"]
            for row in totals_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1500
    )


def test_checkpoint_recovers_from_task_failure_during_write(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    df = make_df(spark, [(n,) for n in range(50)], n=pa.int64())
    checkpointed_df = checkpoint(
        df.repartition(3, "n").mapInArrow(fail_on_first_attempt, df.schema), "test"
    )
    assert sorted(checkpointed_df.collect()) == sorted(df.collect())


def test_step_limits_arrow_batch_bytes_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    texts_df = spark.range(3000, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), 10_000, "x").alias("text")
    )
    batch_sizes = checkpoint(
        texts_df.mapInArrow(measure_batches, "rows long, bytes long"), "test"
    ).collect()
    assert sum(size.rows for size in batch_sizes) == 3000
    assert max(size.bytes for size in batch_sizes) < 5 << 20
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_step_returns_freed_off_heap_memory_to_os(spark):
    def get_rss_bytes():
        pid = (
            spark._jvm.java.lang.management.ManagementFactory.getRuntimeMXBean().getPid()
        )
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * mmap.PAGESIZE

    # Each compressor uses 64 kB off-heap. Leaving some open prevents the C allocator from shrinking its pool.
    compressors = [spark._jvm.java.util.zip.Deflater() for _ in range(2001)]
    with step_settings(spark):
        for index, compressor in enumerate(compressors):
            if index % 50:
                compressor.end()
        rss_before = get_rss_bytes()
    assert rss_before - get_rss_bytes() > 64 << 20


def test_driver_heap_shrinks_after_step_except_in_local_mode():
    command = [
        sys.executable,
        "-c",
        STEPS_AROUND_BURST_SCRIPT,
        "spark://cluster:7077",
        "spark://cluster:7077",
        "local[1]",
    ]
    output = subprocess.check_output(
        command, cwd=Path(__file__).parents[2], timeout=300
    )
    first_heap_mb, second_heap_mb, local_heap_mb = map(int, output.split())
    assert max(first_heap_mb, second_heap_mb) < 300
    assert local_heap_mb >= 600
