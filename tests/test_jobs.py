"""Tests for batch job output, preservation of unaffected data and failure recovery."""

import pytest

from demandloom.jobs import foundation, mart, validation, workdays
from demandloom.model import FEED_SCHEMA, PROGRESS_SCHEMA, STOCKTAKE_SCHEMA
from demandloom.operators.audit import summarize_partitions
from demandloom.sources import mart_table, register
from demandloom.sources.landing import Month, read_landing
from demandloom.sources.mart_table import MartTable
from demandloom.sources.store import StorePaths
from tests.building import (
    StoreRows,
    make_calendar_line,
    day,
    make_df,
    write_landing_file,
    record,
    run_time,
    write_parquet_file,
)
from tests.comparing import collect_sorted_tuples
from tests.stopping import stopped_at

FULL_LOAD_TOTALS = [("07092026020000", 2, 434, 1, 20), ("14092026020000", 1, 217, 1, 7)]


@pytest.fixture
def landing(tmp_path):
    """Deliver two runs on one day, then redeliver the first run with a duplicate record and without carrier B."""
    write_landing_file(
        tmp_path / "landing",
        record("A", 0, 8, zp8=1),
        record("B", 0, 8, zp8=2),
        record("A", 7, 8, zp8=7),
    )
    return write_landing_file(
        tmp_path / "landing", record("C", 0, 9, zp8=10), record("C", 0, 9, zp8=10)
    )


@pytest.fixture
def paths(tmp_path):
    return StorePaths.under(str(tmp_path / "store"))


@pytest.fixture
def table(spark, tmp_path):
    return MartTable(spark, str(tmp_path / "mart"))


def read_control_totals(spark, paths):
    return collect_sorted_tuples(
        summarize_partitions(paths.read(spark)),
        "laufdatum",
        "run_rows",
        "day_rows",
        "carriers",
        "menge_zp8",
    )


def read_weekly_rows(table):
    return collect_sorted_tuples(
        table.read().filter("iso_week > '1900-01'"),
        "laufdatum_ts",
        "menge_ges_zp8",
        "menge_zp8_lastrun",
    )


def make_three_runs():
    return StoreRows().add("A", 0, {14: 1}).add("A", 7, {14: 2}).add("A", 14, {14: 3})


def test_incremental_load_and_full_reload_produce_same_tables(
    spark, landing, paths, tmp_path
):
    foundation.load_feed(spark, landing, paths, [day(8)])
    assert read_control_totals(spark, paths) == [
        ("07092026020000", 2, 434, 2, 3),
        FULL_LOAD_TOTALS[1],
    ]
    unaffected_files = set(tmp_path.rglob("laufdatum=14092026020000/**/*.parquet"))

    foundation.load_feed(spark, landing, paths, [day(9)])
    assert read_control_totals(spark, paths) == FULL_LOAD_TOTALS
    assert unaffected_files and all(file.exists() for file in unaffected_files)

    foundation.load_feed(spark, landing, paths)
    assert read_control_totals(spark, paths) == FULL_LOAD_TOTALS
    assert collect_sorted_tuples(paths.read(spark).carriers, "sachnr_karte") == [
        (" A",),
        (" B",),
        (" C",),
    ]
    assert not [*tmp_path.rglob("_temporary"), *tmp_path.rglob(".spark-staging*")]


@pytest.mark.parametrize("step", ["add_carriers", "write_quantities", "write_headers"])
def test_failed_load_exposes_no_partial_runs_and_completes_on_retry(
    spark, landing, paths, tmp_path, step
):
    with stopped_at(foundation, step, after=False):
        foundation.load_feed(spark, landing, paths)
    assert not (tmp_path / "store/stored_runs.parquet").exists()

    foundation.load_feed(spark, landing, paths)
    assert read_control_totals(spark, paths) == FULL_LOAD_TOTALS
    assert paths.read(spark).carriers.count() == 3


def test_older_delivery_does_not_overwrite_newer_even_after_failure(
    spark, landing, paths
):
    with stopped_at(register, "replace_partitions", after=False):
        foundation.load_feed(spark, landing, paths, [day(9)])
    for delivery_day in (9, 8):
        foundation.load_feed(spark, landing, paths, [day(delivery_day)])
    assert read_control_totals(spark, paths) == FULL_LOAD_TOTALS
    assert collect_sorted_tuples(
        paths.ledger(spark).entries(), "laufdatum_ts", "etl_day"
    ) == [(run_time(0), 16), (run_time(7), 15)]


def test_loads_month_from_multiple_roots_into_store_without_ledger(
    spark, paths, table, tmp_path
):
    existing_store = StoreRows().add("OLD", -7, {0: 5}).store(spark)
    existing_store.carriers.write.parquet(paths.carriers)
    for df, path in (
        (existing_store.runs, paths.runs),
        (existing_store.quantities, paths.quantities),
    ):
        df.write.partitionBy("rechnung", "laufdatum", "werk").parquet(path)
    write_landing_file(tmp_path / "one", record("NEXT MONTH", delivered=30))
    roots = [
        write_landing_file(tmp_path / "one", record("A", zp8=1)),
        write_landing_file(tmp_path / "two", record("B", zp8=2)),
    ]

    foundation.load_feed(spark, [*roots, roots[0]], paths, [Month(2026, 9), day(1)])
    assert read_control_totals(spark, paths) == [
        ("07092026020000", 2, 434, 2, 3),
        ("31082026020000", 1, 1, 1, 5),
    ]
    assert collect_sorted_tuples(mart.load_pending_runs(spark, paths, table.path)) == [
        ("07", run_time(-7)),
        ("07", run_time(0)),
    ]


def test_daily_job_prunes_partitions_of_unneeded_runs(spark, paths, table, tmp_path):
    landing = write_landing_file(
        tmp_path / "landing", record(run=0, delivered=8), record(run=7, delivered=8)
    )
    mart.feed_to_mart(spark, landing, paths, table.path)
    old_files = [
        *tmp_path.glob("store/*/*/laufdatum=07092026020000/*/*.parquet"),
        *tmp_path.glob("mart/werk=07/*/*.parquet"),
    ]
    assert len(old_files) == 4
    for file in old_files:
        file.write_text("made up for the test: reading this file would fail")

    write_landing_file(tmp_path / "landing", record(run=14, delivered=15))
    assert collect_sorted_tuples(
        mart.feed_to_mart(spark, landing, paths, table.path, days=[day(15)])
    ) == [("07", run_time(14))]


def test_refreshes_workdays_for_new_and_rebuilt_runs_after_failure(
    spark, landing, paths, table, tmp_path
):
    (tmp_path / "calendar.txt").write_text(
        "\n".join(make_calendar_line("07", day(n))["raw_line"] for n in (7, 8))
    )
    (tmp_path / "plants.txt").write_text("")
    write_parquet_file(tmp_path / "stocktakes", STOCKTAKE_SCHEMA, [])
    calendar_paths = workdays.CalendarPaths(
        *[f"{tmp_path}/{name}" for name in ("calendar.txt", "plants.txt", "stocktakes")]
    )
    workday_table = workdays.get_workday_table(spark, f"{tmp_path}/workdays")

    def run_job(delivery_day, **kwargs):
        table_paths = (landing, paths, table.path, workday_table.path)
        return workdays.feed_to_workdays(
            spark,
            *table_paths,
            calendar_paths,
            day(9),
            days=[day(delivery_day)],
            **kwargs,
        ).count()

    with stopped_at(workdays, "refresh_workdays", after=False):
        run_job(8)
    assert [run_job(8), run_job(9, rebuild_stale=True)] == [2, 2]
    assert workdays.refresh_workdays(
        spark, table.path, workday_table.path, calendar_paths, day(9)
    ).isEmpty()
    actual = collect_sorted_tuples(
        workday_table.read().dropna(), "laufdatum_ts", "item_id", "iso_week", "workdays"
    )
    assert actual == [
        (run_time(0), "07|01|C", "2026-38", 2),
        (run_time(7), "07|01|A", "2026-38", 2),
    ]


def test_daily_job_and_backfill_load_each_missing_run_once(spark, table, tmp_path):
    paths = make_three_runs().write(tmp_path)
    progress_path = tmp_path / "progress.parquet"
    write_parquet_file(
        progress_path, PROGRESS_SCHEMA, [{"werk": "07", "laufdatum_ts": run_time(7)}]
    )

    assert collect_sorted_tuples(
        mart.load_pending_runs(spark, paths, table.path, str(progress_path))
    ) == [("07", run_time(14))]
    initial_files = set(table.read().inputFiles())
    assert collect_sorted_tuples(
        mart.load_skipped_runs(spark, paths, table.path, str(progress_path))
    ) == [("07", run_time(0))]
    all_files = set(table.read().inputFiles())
    for job in (mart.load_pending_runs, mart.load_skipped_runs, mart.load_missing_runs):
        assert job(spark, paths, table.path, str(progress_path)).isEmpty()

    assert read_weekly_rows(table) == [(run_time(0), 1, None), (run_time(14), 3, 2)]
    assert initial_files < all_files == set(table.read().inputFiles())


def test_mart_can_be_loaded_per_plant(spark, table, tmp_path):
    paths = (
        StoreRows()
        .add("A", 0, {0: 1}, werk="7")
        .add("B", 0, {0: 2}, werk="31")
        .write(tmp_path)
    )
    assert collect_sorted_tuples(
        mart.load_pending_runs(spark, paths, table.path, plant="7")
    ) == [("07", run_time(0))]
    assert collect_sorted_tuples(mart.load_pending_runs(spark, paths, table.path)) == [
        ("31", run_time(0))
    ]
    assert read_weekly_rows(table) == [(run_time(0), 1, None), (run_time(0), 2, None)]


def test_retries_partial_mart_load_that_wrote_only_latest_run(
    spark, table, tmp_path, monkeypatch
):
    paths = make_three_runs().write(tmp_path)
    original_replace = mart_table.replace_partitions
    with monkeypatch.context() as patch:
        patch.setattr(
            mart_table,
            "replace_partitions",
            lambda df, *args: original_replace(df.filter("menge_ges_zp8 = 3"), *args),
        )
        with stopped_at(mart_table, "replace_partitions", after=True):
            mart.load_pending_runs(spark, paths, table.path)
    assert spark.read.parquet(table.path).select("laufdatum_ts").distinct().count() == 1
    assert table.read().isEmpty() and table.runs().isEmpty()

    mart.load_pending_runs(spark, paths, table.path)
    assert read_weekly_rows(table) == [
        (run_time(0), 1, None),
        (run_time(7), 2, 1),
        (run_time(14), 3, 2),
    ]
    assert collect_sorted_tuples(
        table.runs(with_unfinished=True)
    ) == collect_sorted_tuples(table.runs())


def test_unreadable_mart_is_not_treated_as_empty(spark, table, tmp_path):
    partition_dir = tmp_path / "mart/werk=07/laufdatum_ts=2026-09-07 02%3A00%3A00"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0.parquet").write_text(
        "made up for the test, and no Parquet file"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        mart.load_pending_runs(spark, make_three_runs().write(tmp_path), table.path)


def test_rebuilding_run_with_empty_result_deletes_old_rows(spark, table, tmp_path):
    mart.load_missing_runs(
        spark, make_three_runs().write(tmp_path / "before"), table.path
    )
    updated_paths = (
        StoreRows()
        .add("A", 0, {14: 1})
        .add("A", 7, {})
        .add("A", 14, {14: 3})
        .write(tmp_path / "after")
    )
    mart.rebuild_stale_runs(
        spark,
        write_landing_file(tmp_path / "landing", record(run=7)),
        updated_paths,
        table.path,
    )
    assert read_weekly_rows(table) == [(run_time(0), 1, None), (run_time(14), 3, None)]
    assert collect_sorted_tuples(
        spark.read.parquet(table.path).select("item_id").distinct()
    ) == [("07|01|A",)]
    assert collect_sorted_tuples(table.runs(with_unfinished=True), "laufdatum_ts") == [
        (run_time(0),),
        (run_time(14),),
    ]


def test_redelivery_updates_loaded_runs_only_on_rebuild_and_recovers_from_failure(
    spark, landing, paths, table
):
    def read_articles():
        return collect_sorted_tuples(
            table.read().select("laufdatum_ts", "sachnr_karte").distinct()
        )

    for delivery_day in (8, 9):
        mart.feed_to_mart(spark, landing, paths, table.path, days=[day(delivery_day)])
    assert read_articles() == [
        (run_time(0), " A"),
        (run_time(0), " B"),
        (run_time(7), " A"),
    ]

    with stopped_at(mart_table, "replace_partitions", after=True):
        mart.rebuild_stale_runs(spark, landing, paths, table.path, days=[day(9)])
    rebuilt_runs_df = mart.rebuild_stale_runs(
        spark, landing, paths, table.path, days=[day(9)]
    )
    assert collect_sorted_tuples(rebuilt_runs_df) == [
        ("07", run_time(0)),
        ("07", run_time(7)),
    ]
    assert read_articles() == [(run_time(0), " C"), (run_time(7), " A")]


def test_validation_writes_each_record_unchanged_to_either_accepted_or_quarantine(
    spark, tmp_path
):
    valid_records = [record("A"), record("A"), record("B", delivered=2)]
    invalid_records = [record("C", rechnung=None, mengen="made up: cut short")]
    for _ in range(2):
        report_df = validation.validate_feed(
            make_df(spark, FEED_SCHEMA, valid_records + invalid_records), str(tmp_path)
        )
    assert collect_sorted_tuples(
        report_df, "etl_day", "records", "faulty", "bad_length"
    ) == [(8, 3, 1, 1), (9, 1, 0, 0)]

    accepted_path = validation.get_output_folder(str(tmp_path), validation.ACCEPTED)
    quarantine_path = validation.get_output_folder(str(tmp_path), validation.QUARANTINE)
    assert collect_sorted_tuples(
        read_landing(spark, accepted_path), *FEED_SCHEMA.names
    ) == collect_sorted_tuples(make_df(spark, FEED_SCHEMA, valid_records))
    assert collect_sorted_tuples(
        read_landing(spark, quarantine_path), *FEED_SCHEMA.names
    ) == collect_sorted_tuples(make_df(spark, FEED_SCHEMA, invalid_records))
    assert collect_sorted_tuples(spark.read.parquet(quarantine_path), "faults") == [
        (["unknown_type", "bad_length", "bad_quantity"],)
    ]


def test_revalidating_delivery_overwrites_its_accepted_and_quarantine_partitions(
    spark, tmp_path
):
    def validate(*records):
        report_df = validation.validate_feed(
            make_df(spark, FEED_SCHEMA, records), str(tmp_path)
        )
        stored_df = spark.read.parquet(str(tmp_path))
        return collect_sorted_tuples(
            report_df, "etl_day", "records", "faulty"
        ), collect_sorted_tuples(stored_df, "etl_day", "verdict")

    other_delivery_row = (9, "quarantine")
    validate(record(rechnung="XX"), record(delivered=2, rechnung="XX"))
    assert validate(record(), record("B")) == (
        [(8, 2, 0)],
        [(8, "accepted"), (8, "accepted"), other_delivery_row],
    )
    assert validate(record(rechnung="XX")) == (
        [(8, 1, 1)],
        [(8, "quarantine"), other_delivery_row],
    )
