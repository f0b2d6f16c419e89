"""Tests for table reads and writes, the shared checkpoint directory and size-limited broadcast joins."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.types import StructType

from demandloom import session
from demandloom.model import FEED_SCHEMA, RUN_SCHEMA
from demandloom.plans import calendar, calendar_sql, loads, loads_sql, mart, mart_sql
from demandloom.sources import files, lookup, tables
from demandloom.sources.landing import read_landing
from demandloom.sources.snapshot import Snapshot
from tests.building import day, make_df, write_landing_file, record, write_parquet_file
from tests.comparing import assert_matches_sql, get_query_plan, collect_sorted_tuples


@pytest.fixture(scope="module")
def schema(spark):
    return StructType.fromDDL("werk string, value int")


def test_missing_table_reads_as_empty_but_corrupt_table_raises(spark, schema, tmp_path):
    empty_df = tables.read_or_empty(spark, str(tmp_path / "missing"), schema)
    assert (empty_df.schema, empty_df.count()) == (schema, 0)

    (tmp_path / "part-0.parquet").write_text(
        "made up for the test, and no Parquet file"
    )
    lenient_session = spark.newSession()
    lenient_session.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        tables.read_or_empty(lenient_session, str(tmp_path), schema).collect()


def test_columns_are_matched_by_name_and_missing_columns_are_null(
    spark, schema, tmp_path
):
    write_parquet_file(
        tmp_path / "old.parquet",
        StructType.fromDDL("retired int, value int"),
        [{"retired": 9, "value": 1}],
    )
    tables.append_rows(make_df(spark, schema, [("07", 2)]), str(tmp_path))
    assert collect_sorted_tuples(tables.read_table(spark, str(tmp_path), schema)) == [
        (None, 1),
        ("07", 2),
    ]


def test_overwrites_only_written_partitions_and_keeps_partition_values_as_strings(
    spark, schema, tmp_path
):
    initial_rows = [(None, 1), (" 7", 2), ("07", 3), ("7", 4), ("a/b=%", 5)]
    tables.replace_partitions(
        make_df(spark, schema, initial_rows), str(tmp_path), ["werk"]
    )
    tables.replace_partitions(
        make_df(spark, schema, [(None, 10), ("07", 30)]), str(tmp_path), ["werk"]
    )
    result_df = tables.read_table(spark, str(tmp_path), schema)
    assert collect_sorted_tuples(result_df) == [
        (None, 10),
        (" 7", 2),
        ("07", 30),
        ("7", 4),
        ("a/b=%", 5),
    ]
    with pytest.raises(ValueError, match="whole table"):
        tables.replace_partitions(result_df, str(tmp_path), [])


def test_append_does_not_commit_temp_files_from_killed_job(spark, schema, tmp_path):
    write_parquet_file(
        tmp_path / "_temporary/0/task_20260907_0001_m_000000/part-0.parquet",
        schema,
        [{"value": 1}],
    )
    tables.append_rows(make_df(spark, schema, [("07", 2)]), str(tmp_path))
    assert collect_sorted_tuples(tables.read_table(spark, str(tmp_path), schema)) == [
        ("07", 2)
    ]


@pytest.mark.parametrize("write", [tables.append_rows, tables.replace_partitions])
def test_retried_write_task_does_not_duplicate_rows(spark, schema, tmp_path, write):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    rows = [("07", value) for value in range(50)]
    write(
        make_df(spark, schema, rows)
        .coalesce(2)
        .mapInArrow(fail_on_first_attempt, schema),
        str(tmp_path),
        ["werk"],
    )
    assert (
        collect_sorted_tuples(tables.read_table(spark, str(tmp_path), schema)) == rows
    )


def test_reads_only_requested_landing_partitions(spark, tmp_path):
    write_landing_file(tmp_path, record("OTHER DAY", delivered=2))
    landing_dir = write_landing_file(tmp_path, record("A", delivered=1))
    write_landing_file(tmp_path, record("B", etl_month="09", etl_day="08"))
    selected_df = read_landing(spark, landing_dir, [day(1), day(1), day(30)])
    assert collect_sorted_tuples(selected_df, "sachnr_karte", "etl_day", "row_no") == [
        (" A   ", 8, 0),
        (" B   ", 8, 0),
    ]
    assert len(selected_df.inputFiles()) == 2
    assert read_landing(spark, landing_dir, [day(30)]).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_landing(spark, f"{landing_dir}/mistyped", [day(1)])


@pytest.mark.parametrize("is_scrambled", [False, True])
def test_restore_preserves_rows_and_writes_one_file_per_partition(
    spark, tmp_path, is_scrambled
):
    num_partitions = 2 * spark.sparkContext.defaultParallelism + 6
    for file_index in range(num_partitions):
        rows = [
            {
                "werk": f"{row_index if is_scrambled else file_index:02d}",
                "mintage": row_index,
            }
            for row_index in range(num_partitions)
        ]
        write_parquet_file(
            tmp_path / f"stored_runs.parquet/{file_index}.parquet", RUN_SCHEMA, rows
        )
    snapshot = Snapshot(spark, str(tmp_path))
    restored_df = tables.read_table(spark, *snapshot.restore("stored_runs"), RUN_SCHEMA)
    assert collect_sorted_tuples(restored_df) == collect_sorted_tuples(
        snapshot.read("stored_runs")
    )
    assert len(restored_df.inputFiles()) == num_partitions


def test_initial_load_accepts_snapshot_without_store_tables(spark, tmp_path):
    write_parquet_file(tmp_path / "demand_feed.parquet", FEED_SCHEMA, [record(zp8=5)])
    assert collect_sorted_tuples(
        loads.foundation_load(spark, str(tmp_path)), "carriers", "menge_zp8"
    ) == [(1, 5)]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    written_files = tables.materialize(spark.range(3), "test").inputFiles()
    assert written_files and all(
        str(Path(checkpoint_dir.removeprefix("file:"))) in path
        for path in written_files
    )


def test_create_temp_dir_raises_on_cluster_without_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.create_temp_dir(
            SimpleNamespace(conf={}, sparkContext=stub_context), "test"
        )


@pytest.mark.parametrize("limit", ["MAX_ROWS", "MAX_BYTES"])
def test_lookup_is_broadcast_only_within_size_limits(spark, monkeypatch, limit):
    facts_df = spark.range(1000)
    keys_df = spark.range(20)
    assert "BroadcastHashJoin" in get_query_plan(
        facts_df.join(lookup.LookupTable(keys_df).side, "id")
    )

    monkeypatch.setattr(lookup, limit, 10)
    joined_df = facts_df.join(lookup.LookupTable(keys_df).side, "id")
    assert "Broadcast" not in get_query_plan(joined_df)
    assert joined_df.count() == 20


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (loads.run_table_load, loads_sql.RUN_TABLE_LOAD),
        (mart.weekly_mart_load, mart_sql.WEEKLY_MART_LOAD),
        (calendar.lead_time_shift, calendar_sql.LEAD_TIME_SHIFT),
    ],
    ids=["load", "mart", "calendar"],
)
def test_results_are_unchanged_when_lookups_exceed_broadcast_limit(
    spark, odd_snapshot, monkeypatch, query, statement
):
    monkeypatch.setattr(lookup, "MAX_ROWS", 0)
    assert assert_matches_sql(query(spark, odd_snapshot), odd_snapshot, statement) > 0


def test_query_leaves_session_config_unchanged(spark, odd_snapshot):
    isolated_session = spark.newSession()
    original_conf = isolated_session.conf.getAll
    loads.run_table_load(isolated_session, odd_snapshot).count()
    assert isolated_session.conf.getAll == original_conf


def test_default_tuning_does_not_override_user_settings(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.apply_default_tuning(isolated_session)
    assert isolated_session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert (
        isolated_session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
        is None
    )

    with session.default_settings(
        isolated_session,
        {"spark.sql.files.maxPartitionBytes": "2g", "spark.sql.cbo.enabled": "true"},
    ):
        assert isolated_session.conf.get("spark.sql.cbo.enabled") == "true"
    assert isolated_session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert isolated_session.conf.get("spark.sql.cbo.enabled") == "false"
