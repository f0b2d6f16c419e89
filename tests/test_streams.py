"""Tests for the streaming jobs with incremental input, out-of-order data and mid-batch failures."""

from pathlib import Path
from random import Random
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from demandloom.jobs.foundation import load_feed
from demandloom.jobs.mart import load_missing_runs
from demandloom.model import (
    CARRIER_SCHEMA,
    DAY_WIDTH,
    DELIVERY_KEY,
    FEED_SCHEMA,
    HORIZON_DAYS,
    RECORD_ID_COLUMN,
    RUN_SCHEMA,
)
from demandloom.operators.audit import summarize_partitions
from demandloom.operators.feed import (
    aggregate_week_sums,
    clean_feed,
    sum_by_week,
    with_week_sums,
)
from demandloom.plans import streams_sql
from demandloom.sources import mart_table
from demandloom.sources.mart_table import MartTable
from demandloom.sources.snapshot import Snapshot
from demandloom.sources.store import STORE_TABLES, StorePaths
from demandloom.sources.tables import read_table
from demandloom.streaming import batch_log, foundation, mart, monitors, run_change
from demandloom.streaming.runner import StreamConfig, stream_feed
from tests.building import (
    StoreRows,
    day,
    make_df,
    write_landing_file,
    pack_quantities,
    record,
    run_time,
    write_parquet_file,
)
from tests.comparing import assert_matches_sql, get_query_plan, collect_sorted_tuples
from tests.stopping import stopped_at


@pytest.fixture(scope="module")
def spark(spark):
    """Create a session with only two state partitions, since each writes several files per micro-batch."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def schedule(tmp_path):
    return StreamConfig(str(tmp_path / "checkpoint"))


def split_into_random_batches(snapshot_dir, table_name, count=3):
    rows = pq.read_table(f"{snapshot_dir}/{table_name}.parquet").to_pylist()
    Random(6).shuffle(rows)
    return [rows[batch_index::count] for batch_index in range(count)]


def test_partition_reflects_latest_delivery_after_each_batch(spark, schedule, tmp_path):
    paths = StorePaths.under(str(tmp_path / "store"))

    def ingest_and_get_totals(*records):
        foundation.start_load(
            spark, write_landing_file(tmp_path / "landing", *records), paths, schedule
        ).awaitTermination()
        return collect_sorted_tuples(
            summarize_partitions(paths.read(spark)), "run_rows", "menge_zp8"
        )

    assert ingest_and_get_totals(record("A", delivered=2, zp8=1)) == [(1, 1)]
    assert ingest_and_get_totals(record("A", delivered=2, zp8=1)) == [(2, 2)]
    assert ingest_and_get_totals(record("OLDER", delivered=1, zp8=10)) == [(2, 2)]
    assert ingest_and_get_totals(record("NEWER", delivered=3, zp8=100)) == [(1, 100)]
    assert collect_sorted_tuples(paths.read(spark).carriers, "sachnr_karte") == [
        (" A",),
        (" NEWER",),
        (" OLDER",),
    ]


def test_running_stream_picks_up_first_file_in_empty_landing_dir(spark, tmp_path):
    paths = StorePaths.under(str(tmp_path / "store"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = foundation.start_load(
        spark,
        str(landing_dir),
        paths,
        StreamConfig(str(tmp_path / "checkpoint"), "1 second"),
    )
    try:
        write_landing_file(tmp_path / "in transit", record(zp8=5))
        (tmp_path / "in transit/etl_year=2026").rename(landing_dir / "etl_year=2026")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(
        summarize_partitions(paths.read(spark)), "run_rows", "menge_zp8"
    ) == [(1, 5)]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "checkpoint/arrivals")), *DELIVERY_KEY
    ) == [(2026, 9, 8)]


@pytest.mark.parametrize("step", ["add_carriers", "write_quantities", "write_headers"])
def test_replayed_batch_does_not_append_duplicates(spark, schedule, tmp_path, step):
    paths = StorePaths.under(str(tmp_path / "store"))
    landing_dir = tmp_path / "landing zone"
    foundation.start_load(
        spark, write_landing_file(landing_dir, record("A", zp8=1)), paths, schedule
    ).awaitTermination()
    with stopped_at(foundation, step, after=True):
        foundation.start_load(
            spark, write_landing_file(landing_dir, record("B", zp8=10)), paths, schedule
        ).awaitTermination()
    foundation.start_load(
        spark, write_landing_file(landing_dir, record("C", zp8=100)), paths, schedule
    ).awaitTermination()
    store = paths.read(spark)
    assert collect_sorted_tuples(
        summarize_partitions(store), "run_rows", "day_rows", "menge_zp8"
    ) == [(3, 651, 111)]
    assert store.carriers.count() == 3


def test_streaming_load_matches_batch_load(spark, odd_snapshot, schedule, tmp_path):
    paths = StorePaths(*Snapshot(spark, odd_snapshot).restore(*STORE_TABLES))
    landing_dir = tmp_path / "landing"
    for batch in split_into_random_batches(odd_snapshot, "demand_feed", count=2):
        deliveries = {}
        for row in batch:
            deliveries.setdefault(
                tuple(row[column] for column in DELIVERY_KEY), []
            ).append(row)
        for records in deliveries.values():
            write_landing_file(landing_dir, *records)
    query = foundation.start_load(
        spark, str(landing_dir), paths, schedule, files_per_batch=2
    )
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    assert_matches_sql(
        summarize_partitions(paths.read(spark)),
        odd_snapshot,
        streams_sql.STREAM_FOUNDATION_LOAD,
    )


def test_first_batch_does_not_read_partitions_it_overwrites(spark, schedule, tmp_path):
    StoreRows().add("A", -7, {0: 1}).add("A", 0, {0: 2}).add(
        "A", 0, {0: 4}, werk="31"
    ).write(tmp_path / "export")
    paths = StorePaths(
        *Snapshot(spark, str(tmp_path / "export")).restore(*STORE_TABLES)
    )
    store = paths.read(spark)
    for df in (store.runs, store.quantities):
        (file_uri,) = [
            uri for uri in df.inputFiles() if "laufdatum=07092026020000/werk=07" in uri
        ]
        Path(unquote(urlparse(file_uri).path)).write_text(
            "made up for the test: reading this file would fail"
        )
    foundation.start_load(
        spark, write_landing_file(tmp_path / "landing", record(zp8=8)), paths, schedule
    ).awaitTermination()
    assert collect_sorted_tuples(
        summarize_partitions(paths.read(spark)), "menge_zp8"
    ) == [(1,), (4,), (8,)]


def test_streaming_and_batch_loads_initialize_same_ledger(
    spark, odd_snapshot, schedule
):
    snapshot = Snapshot(spark, odd_snapshot)
    (landing_dir, stream_paths), batch_paths = snapshot.restore_for_load(), StorePaths(
        *snapshot.restore(*STORE_TABLES)
    )
    foundation.start_load(spark, landing_dir, stream_paths, schedule).awaitTermination()
    load_feed(spark, landing_dir, batch_paths)
    assert collect_sorted_tuples(
        stream_paths.ledger(spark).entries()
    ) == collect_sorted_tuples(batch_paths.ledger(spark).entries())


def test_streaming_mart_matches_batch_mart(spark, odd_snapshot, schedule, tmp_path):
    paths = Snapshot(spark, odd_snapshot).store_paths()
    table = MartTable(spark, str(tmp_path / "mart"))

    def ingest_batch(file_index, rows):
        write_parquet_file(tmp_path / f"headers/{file_index}.parquet", RUN_SCHEMA, rows)
        mart.start_refresh(
            spark, str(tmp_path / "headers"), paths, table.path, schedule
        ).awaitTermination()

    first_batch, second_batch, third_batch = split_into_random_batches(
        odd_snapshot, "stored_runs"
    )
    ingest_batch(1, first_batch)
    with stopped_at(mart_table, "replace_partitions", after=True):
        ingest_batch(2, second_batch)
    ingest_batch(3, third_batch)
    assert_matches_sql(table.read(), odd_snapshot, streams_sql.STREAM_MART_REFRESH)


def test_late_side_run_refreshes_only_subsequent_main_runs(spark, schedule, tmp_path):
    rows = (
        StoreRows()
        .add("A", 0, {7: 1})
        .add("A", 7, {7: 2})
        .add("A", 3, {7: 5}, rechnung="B2")
    )
    paths = rows.write(tmp_path / "store")
    table = MartTable(spark, str(tmp_path / "mart"))
    files_after_batch = []
    for file_index, headers in enumerate([rows.runs[:2], rows.runs[2:]]):
        write_parquet_file(
            tmp_path / f"headers/{file_index}.parquet", RUN_SCHEMA, headers
        )
        mart.start_refresh(
            spark, str(tmp_path / "headers"), paths, table.path, schedule
        ).awaitTermination()
        files_after_batch.append(set(table.read().inputFiles()))
    weekly_df = table.read().filter("iso_week = '2026-38'")
    assert collect_sorted_tuples(weekly_df, "laufdatum_ts", "menge_b2") == [
        (run_time(0), None),
        (run_time(7), 5),
    ]
    assert len(files_after_batch[0] & files_after_batch[1]) == 1


def test_streaming_mart_refreshes_redelivered_run(spark, schedule, tmp_path):
    paths = StorePaths.under(str(tmp_path / "the store"))
    landing_dir = tmp_path / "landing"
    stream_mart, batch_mart = (
        MartTable(spark, str(tmp_path / name)) for name in ("streamed", "batch")
    )
    deliveries = [
        [
            record("A", delivered=8),
            record("B", delivered=8),
            record("A", run=7, delivered=8),
        ],
        [record("A", delivered=9, zp8=40, menge_kum_zp8="500")],
    ]
    for records in deliveries:
        foundation.start_load(
            spark, write_landing_file(landing_dir, *records), paths, schedule
        ).awaitTermination()
        mart.start_refresh(
            spark,
            paths.runs,
            paths,
            stream_mart.path,
            StreamConfig(f"{tmp_path}/refresh"),
        ).awaitTermination()

    load_missing_runs(spark, paths, batch_mart.path)
    assert collect_sorted_tuples(stream_mart.read()) == collect_sorted_tuples(
        batch_mart.read()
    )
    cumulatives_df = stream_mart.read().filter("iso_week = '1900-01'")
    assert collect_sorted_tuples(
        cumulatives_df, "menge_ges_zp8", "menge_zp8_lastrun"
    ) == [(10, 500), (500, None)]


def test_streaming_mart_reads_only_required_header_files(spark, schedule, tmp_path):
    rows = StoreRows().add("A", 0, {14: 1}).add("A", 7, {14: 2}).add("A", 14, {14: 3})
    paths = rows.write(tmp_path / "store")
    table = MartTable(spark, str(tmp_path / "mart"))

    def ingest_headers(*indices):
        for index in indices:
            write_parquet_file(
                tmp_path / f"headers/{index}.parquet", RUN_SCHEMA, [rows.runs[index]]
            )
        mart.start_refresh(
            spark, str(tmp_path / "headers"), paths, table.path, schedule
        ).awaitTermination()

    ingest_headers(0, 1)
    (tmp_path / "headers/0.parquet").write_text(
        "made up for the test: reading this file would fail"
    )
    ingest_headers(2)
    weekly_df = table.read().filter("iso_week = '2026-39'")
    assert collect_sorted_tuples(weekly_df, "menge_ges_zp8", "menge_zp8_lastrun") == [
        (1, None),
        (2, 1),
        (3, 2),
    ]


def test_stream_does_not_overwrite_newer_delivery_from_batch_load(
    spark, schedule, tmp_path
):
    paths = StorePaths.under(str(tmp_path / "store"))
    load_feed(
        spark,
        write_landing_file(tmp_path / "daily", record(delivered=2, zp8=100)),
        paths,
        [day(2)],
    )
    foundation.start_load(
        spark, write_landing_file(tmp_path / "late", record(zp8=1)), paths, schedule
    ).awaitTermination()
    assert collect_sorted_tuples(
        summarize_partitions(paths.read(spark)), "menge_zp8"
    ) == [(100,)]


def test_batch_log_compaction_limits_file_count_and_preserves_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_log, "BATCHES_PER_SUMMARY", 2)
    for batch_id in [*range(12), 11]:
        batch_df = make_df(
            spark,
            "key int, value int",
            [(batch_id, batch_id), (-1, batch_id)] if batch_id != 5 else [],
        )
        log = batch_log.BatchLog(str(tmp_path / "log"), batch_df.schema, ["key"])
        log.write(batch_df.coalesce(1), batch_id)
    assert len(log.read(spark).inputFiles()) == 4
    assert collect_sorted_tuples(log.read(spark), "key", "value") == [
        (-1, 11),
        *[(n, n) for n in range(12) if n != 5],
    ]


@pytest.mark.parametrize(
    ("monitor", "statement"),
    [
        (monitors.WEEKLY_DEMAND, streams_sql.STREAM_WEEKLY_DEMAND),
        (monitors.DELIVERY_DELAYS, streams_sql.STREAM_DELIVERY_MONITOR),
        (run_change, streams_sql.STREAM_RUN_CHANGE),
    ],
    ids=["weekly demand", "delivery delays", "run change"],
)
def test_monitors_count_each_record_exactly_once(
    spark, odd_snapshot, schedule, tmp_path, monitor, statement
):
    output_path = str(tmp_path / "monitor")

    def ingest_batch(file_index, rows):
        write_parquet_file(tmp_path / f"feed/{file_index}.parquet", FEED_SCHEMA, rows)
        monitor.start(
            stream_feed(spark, str(tmp_path / "feed")), output_path, schedule
        ).awaitTermination()

    first_batch, second_batch, third_batch = split_into_random_batches(
        odd_snapshot, "demand_feed"
    )
    ingest_batch(1, first_batch)
    with stopped_at(batch_log, "replace_partitions", after=True):
        ingest_batch(2, second_batch)
    ingest_batch(3, third_batch)
    assert_matches_sql(monitor.read(spark, output_path), odd_snapshot, statement)


def test_per_record_week_sums_match_aggregated_days_for_any_start_weekday(
    spark, odd_snapshot
):
    feed_df = clean_feed(Snapshot(spark, odd_snapshot).read("demand_feed"))
    feed_df = feed_df.withColumn(
        "startdatum",
        F.explode_outer(F.sequence("startdatum", F.date_add("startdatum", 6))),
    )
    group_keys = [RECORD_ID_COLUMN, "startdatum"]
    week_sums_df = with_week_sums(feed_df)
    assert "mengen" not in week_sums_df.columns
    assert collect_sorted_tuples(
        aggregate_week_sums(week_sums_df, group_keys)
    ) == collect_sorted_tuples(sum_by_week(feed_df, group_keys))


def test_packed_string_is_not_reparsed_for_each_weekly_field(spark, odd_snapshot):
    feed_df = clean_feed(Snapshot(spark, odd_snapshot).read("demand_feed")).select(
        "startdatum", "mengen"
    )
    lambda_exprs = "".join(
        line.partition("lambdafunction")[2]
        for line in get_query_plan(with_week_sums(feed_df)).splitlines()
    )
    assert "try_cast" in lambda_exprs and "mengen#" not in lambda_exprs


def test_week_sum_is_null_only_if_no_day_can_be_parsed(spark):
    # These strings are synthetic, and most are deliberately malformed. Their first week contains only a Sunday.
    packed_ones = pack_quantities(dict.fromkeys(range(HORIZON_DAYS), (1, 1, 1, 1)))
    cases = [
        (None, [None] * 32),
        ("", [None] * 32),
        (" " * len(packed_ones), [None] * 32),
        (pack_quantities({}), [0] * 32),
        (packed_ones, [1, *[7] * 30, 6]),
        (packed_ones + "9" * 500, [1, *[7] * 30, 6]),
        (packed_ones + "x", [1, *[7] * 30, 6]),
        (packed_ones[: 2 * DAY_WIDTH] + "05", [1, 6, *[None] * 30]),
        ("0" * DAY_WIDTH, [0, *[None] * 31]),
        ("ä" + packed_ones[1:], [None, *[7] * 30, 6]),
        ("    -12" + pack_quantities({})[7:], [-12, *[0] * 31]),
    ]
    rows = [(case_id, day(6), packed) for case_id, (packed, _) in enumerate(cases)]
    week_sums_df = with_week_sums(
        make_df(spark, "number int, startdatum date, mengen string", rows)
    )
    assert collect_sorted_tuples(week_sums_df, "number", "menge_ra") == [
        (case_id, expected) for case_id, (_, expected) in enumerate(cases)
    ]


def test_run_change_keeps_latest_two_runs_per_item_regardless_of_arrival_order(
    spark, schedule, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_log, "BATCHES_PER_SUMMARY", 2)
    landing_dir = tmp_path / "landing"
    output_path = str(tmp_path / "change")

    def ingest_and_get_totals(*records):
        for feed_record in records:
            write_landing_file(landing_dir, feed_record)
        run_change.start(
            stream_feed(spark, str(landing_dir)), output_path, schedule
        ).awaitTermination()
        return collect_sorted_tuples(
            run_change.read(spark, output_path), "latest_zp8", "previous_zp8"
        )

    first_batch = [
        record("A", run=0, delivered=20, zp8=10),
        record("A", run=7, delivered=20, zp8=20),
        record("B", zp8=1),
    ]
    assert ingest_and_get_totals(*first_batch) == [(1, None), (20, 10)]
    with stopped_at(batch_log, "replace_partitions", after=True):
        ingest_and_get_totals(
            record("A", run=14, delivered=20, zp8=30),
            record("A", run=7, delivered=20, zp8=2),
        )
    evicted_run = record("A", run=0, delivered=21, zp8=999)
    superseded_delivery = record("A", run=7, delivered=19, zp8=999)
    assert ingest_and_get_totals(evicted_run, superseded_delivery) == [
        (1, None),
        (30, 22),
    ]
    assert ingest_and_get_totals(record("A", rechnung="B2", zp8=999)) == [
        (1, None),
        (30, 22),
    ]
    assert ingest_and_get_totals(record("A", run=7, delivered=21, zp8=5)) == [
        (1, None),
        (30, 5),
    ]
    assert spark.read.parquet(output_path).agg(F.max(F.size("runs"))).first()[0] == 2


def test_each_new_carrier_is_emitted_once_with_fields_from_single_record(
    spark, odd_snapshot, schedule, tmp_path
):
    snapshot = Snapshot(spark, odd_snapshot)
    output_path = str(tmp_path / "new")
    known_carriers_df = snapshot.read("stored_carriers")
    first_batch, second_batch = split_into_random_batches(
        odd_snapshot, "demand_feed", count=2
    )

    def ingest_batch(file_index, rows):
        write_parquet_file(tmp_path / f"feed/{file_index}.parquet", FEED_SCHEMA, rows)
        feed_df = stream_feed(spark, str(tmp_path / "feed"))
        monitors.start_new_carriers(
            feed_df, known_carriers_df, output_path, schedule
        ).awaitTermination()

    with stopped_at(monitors, "replace_partitions", after=False):
        ingest_batch(1, first_batch)
    with stopped_at(monitors, "replace_partitions", after=True):
        ingest_batch(2, second_batch)
    ingest_batch(3, first_batch)

    emitted = collect_sorted_tuples(read_table(spark, output_path, CARRIER_SCHEMA))
    delivered = set(
        collect_sorted_tuples(
            clean_feed(snapshot.read("demand_feed")), *CARRIER_SCHEMA.names
        )
    )
    new_ids = {row[0] for row in delivered} - {
        row[0] for row in collect_sorted_tuples(known_carriers_df)
    }
    assert new_ids and [row[0] for row in emitted] == sorted(new_ids)
    assert set(emitted) <= delivered
