"""Tests for shuffle behavior and task sizing of the jobs under default Spark settings."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from demandloom.jobs.foundation import load_feed
from demandloom.model import FEED_SCHEMA, HORIZON_DAYS, QUANTITY_SCHEMA
from demandloom.plans.catalog import QUERIES
from demandloom.sources.store import StorePaths
from tests.building import (
    StoreRows,
    write_landing_file,
    record,
    write_parquet_file,
    write_snapshot,
)
from tests.comparing import get_query_plan


@pytest.fixture
def untuned(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    return session


@pytest.fixture
def snapshot(tmp_path):
    rows = StoreRows().add("A1", -7, {0: 1, 9: 2}).add("A1", 0, {0: 3, 40: 4})
    return write_snapshot(
        tmp_path,
        demand_feed=[record(run=0), record(run=7, delivered=8)],
        stored_carriers=rows.carriers.values(),
        stored_runs=rows.runs,
        stored_quantities=rows.quantities,
        mart_progress=rows.runs,
    )


@pytest.fixture
def long_history(tmp_path_factory):
    """A snapshot with daily quantities ordered by run and more runs per file than a task's open-file limit."""
    rows = StoreRows()
    for run in range(-39, 1):
        for article in ("A1", "A2", "A3"):
            rows.add(article, run, dict.fromkeys(range(217), 1))
    return write_snapshot(
        tmp_path_factory.mktemp("history"),
        demand_feed=[record(run=0)],
        stored_carriers=rows.carriers.values(),
        stored_runs=rows.runs,
        stored_quantities=rows.quantities,
        mart_progress=rows.runs,
    )


@pytest.fixture
def many_files(tmp_path_factory):
    """A snapshot with daily quantities exported in three batches, each ordered by plant with four plants per file."""
    snapshot_dir = tmp_path_factory.mktemp("files")
    write_parquet_file(
        snapshot_dir / "demand_feed.parquet", FEED_SCHEMA, [record(run=7)]
    )
    # Spark packs similarly sized files into a task, so varying the name length keeps each batch's files together.
    for batch, name_length in enumerate((1, 100, 200)):
        for file_index in range(20):
            rows = StoreRows()
            for plant in range(4 * file_index, 4 * file_index + 4):
                for article in "ABC":
                    rows.add(
                        article * name_length,
                        0,
                        dict.fromkeys(range(217), 1),
                        werk=f"{plant:02d}",
                    )
            write_parquet_file(
                snapshot_dir
                / f"stored_quantities.parquet/{batch}-{file_index}.parquet",
                QUANTITY_SCHEMA,
                rows.quantities,
            )
    return str(snapshot_dir)


@pytest.fixture
def writes(untuned, snapshot, monkeypatch):
    """Return a function that runs a query and captures the plan and Spark config of each write to a given table."""

    def capture_writes(query_name, table, snapshot_dir=snapshot):
        original_parquet = DataFrameWriter.parquet
        captured_writes = []

        def parquet_spy(writer, path):
            if path.endswith(f"/{table}"):
                captured_writes.append(
                    (get_query_plan(writer._df), writer._df.sparkSession.conf.getAll)
                )
            original_parquet(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
        assert QUERIES[query_name](untuned, snapshot_dir).count() > 0
        return captured_writes

    return capture_writes


def test_weeks_are_aggregated_by_item_before_blocks_are_exploded(writes):
    ((plan, _),) = writes("feed_to_workdays", "mart")
    assert "partial_sum(menge_zp8_3" in plan
    assert not re.search("Exchange.*week_start", plan)


def test_mart_rows_are_not_shuffled_after_explode(writes):
    ((plan, _),) = writes("feed_to_mart", "mart")
    assert plan.index("Generate") < plan.index("Exchange")


def test_quantities_clustered_by_partition_are_restored_without_shuffle(writes):
    (restore_plan, _), *_ = writes("foundation_backfill", "stored_quantities")
    assert "Exchange" not in restore_plan


def test_quantities_are_restored_with_small_input_partitions(writes, untuned):
    (_, conf), _ = writes("quantity_table_load", "stored_quantities")
    assert conf.get("spark.sql.files.maxPartitionBytes") == "4m"
    assert untuned.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_stale_run_rebuild_does_not_shuffle_daily_quantities(writes):
    (restore_plan, _), (load_plan, _) = writes(
        "stale_mart_rebuild", "stored_quantities"
    )
    assert "Exchange" not in restore_plan + load_plan[: load_plan.index("Generate")]


def test_load_restores_landing_directory_without_shuffle(writes):
    ((restore_plan, _),) = writes("foundation_load", "demand_feed")
    assert "Exchange" not in restore_plan


def test_load_with_long_history_does_not_shuffle_stored_quantities(
    writes, long_history
):
    (restore_plan, _), _ = writes("foundation_load", "stored_quantities", long_history)
    assert "Exchange" not in restore_plan


def test_rebuild_with_long_history_does_not_shuffle_stored_quantities(
    writes, long_history
):
    (restore_plan, _), _ = writes(
        "stale_mart_rebuild", "stored_quantities", long_history
    )
    assert "Exchange" not in restore_plan


def test_load_with_large_max_partition_bytes_does_not_shuffle_stored_quantities(
    writes, untuned, many_files
):
    untuned.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    untuned.conf.set("spark.sql.files.minPartitionNum", "1")
    original_conf = untuned.conf.getAll
    (restore_plan, _), _ = writes("foundation_load", "stored_quantities", many_files)
    assert "Exchange" not in restore_plan
    assert untuned.conf.getAll == original_conf


def test_load_limits_output_partitions_per_task_to_avoid_sort(untuned, tmp_path):
    multi_plant_records = [
        record(rechnung=None, fsd_werk=f"{plant:02d}") for plant in range(70)
    ]
    paths = StorePaths.under(str(tmp_path / "store"))
    load_feed(
        untuned,
        write_landing_file(
            tmp_path / "landing", *multi_plant_records, *[record()] * 100
        ),
        paths,
    )
    quantities_df = paths.read(untuned).quantities
    files_per_task = Counter(
        re.search(r"/part-(\d+)", file_path)[1]
        for file_path in quantities_df.inputFiles()
    )
    assert max(files_per_task.values()) < 32
    assert quantities_df.count() == 170 * HORIZON_DAYS


def test_streaming_load_does_not_cache_micro_batch(writes):
    _, (load_plan, _) = writes("stream_foundation_load", "stored_quantities")
    assert "InMemory" not in load_plan


def test_streaming_mart_refresh_is_not_limited_to_one_task_per_core(writes):
    ((plan, conf),) = writes("stream_mart_refresh", "output")
    assert conf.get("spark.sql.shuffle.partitions", "200") == "200"
    assert "AdaptiveSparkPlan" in plan


def test_mart_build_uses_small_partitions(writes):
    ((_, conf),) = writes("weekly_mart_build", "mart")
    assert conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
    assert conf.get("spark.sql.files.maxPartitionBytes") == "16m"
