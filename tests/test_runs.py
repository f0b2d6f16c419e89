"""Tests for selecting runs, rebuilding them and tracking their history."""

from datetime import datetime

from demandloom.operators import audit, history, rebuild, runs, selection
from tests.building import StoreRows, make_df, run_time
from tests.comparing import collect_sorted_tuples


def make_runs_df(spark, *run_specs):
    rows = [
        (run_type, werk, None if offset is None else run_time(offset))
        for run_type, werk, offset in run_specs
    ]
    return make_df(spark, "rechnung string, werk string, laufdatum_ts timestamp", rows)


def make_main_runs_df(spark, werk, *offsets):
    return make_runs_df(spark, *[("SY", werk, offset) for offset in offsets]).drop(
        "rechnung"
    )


def test_comparison_runs_are_strictly_earlier_and_from_same_plant(spark):
    headers_df = make_runs_df(
        spark,
        ("SY", "7", 0),
        ("SY", "07", 7),
        ("B2", "07", 7),
        ("B3", "07", 3),
        ("B3", "31", 5),
        ("SY", "07", None),
    )
    assert collect_sorted_tuples(runs.find_comparison_runs(headers_df)) == [
        ("07", run_time(0), None, None, None),
        ("07", run_time(7), run_time(0), None, run_time(3)),
    ]


def test_unloaded_runs_are_either_pending_or_skipped(spark):
    stored_df = make_main_runs_df(spark, "07", 0, 7, 14, 21).union(
        make_main_runs_df(spark, "31", 0)
    )
    loaded_df = make_main_runs_df(spark, "07", 7, 7)
    assert collect_sorted_tuples(runs.pending(stored_df, loaded_df)) == [
        ("07", run_time(14), run_time(7), 1),
        ("07", run_time(21), run_time(7), 2),
        ("31", run_time(0), datetime(1900, 1, 1), 1),
    ]
    assert collect_sorted_tuples(
        runs.skipped(stored_df, loaded_df), "werk", "laufdatum_ts"
    ) == [("07", run_time(0))]
    assert runs.missing(stored_df, loaded_df).count() == 4
    assert collect_sorted_tuples(
        runs.compute_mart_freshness(stored_df, loaded_df), "werk", "pending", "skipped"
    ) == [("07", 2, 1), ("31", 1, 0)]


def test_delivery_marks_its_run_and_next_run_stale(spark):
    headers_df = make_runs_df(
        spark, ("SY", "07", 0), ("SY", "07", 7), ("SY", "07", 14), ("B2", "07", 10)
    )
    delivered_df = make_runs_df(spark, ("SY", "7", 0), ("B2", "07", 3))
    assert collect_sorted_tuples(
        runs.find_stale_runs(
            make_main_runs_df(spark, "07", 0, 7, 14), headers_df, delivered_df
        )
    ) == [
        ("07", run_time(0), True, False, False, False),
        ("07", run_time(7), False, True, True, False),
    ]


def test_finds_weeks_without_main_run(spark):
    gaps_df = runs.find_weeks_without_run(make_main_runs_df(spark, "07", 0, 6, 13, 28))
    assert collect_sorted_tuples(gaps_df) == [
        ("07", week, run_time(13), run_time(28)) for week in ("2026-39", "2026-40")
    ]


def test_rebuild_deduplicates_headers_but_sums_duplicate_days(spark):
    rows = (
        StoreRows()
        .add("A", 0, {0: 1, 6: 2, 7: None, None: 4}, mintage=None)
        .add("A", 0, {0: 10}, mintage=5)
    )
    assert collect_sorted_tuples(
        rebuild.build_run_weeks(rows.store(spark)), "iso_week", "mintage", "menge_zp8"
    ) == [
        ("", 5, 4),
        ("2026-37", 5, 13),
        ("2026-38", 5, None),
    ]


def test_every_stored_day_is_rebuilt_or_reported_as_unmatched(spark):
    rows = (
        StoreRows()
        .add("KEPT", 0, {0: 1})
        .add("UNKNOWN", 0, {0: 10})
        .add("UNTIMED", 0, {0: 100}, laufdatum_ts=None)
    )
    del rows.carriers["07|01|UNKNOWN|K1|T7A"]
    rows.add("HEADLESS", 0, {0: 1000}).runs.pop()
    store = rows.store(spark)
    assert collect_sorted_tuples(rebuild.build_run_weeks(store), "menge_zp8") == [(1,)]
    unmatched = collect_sorted_tuples(
        audit.find_unmatched_demand(store), "reason", "menge_zp8"
    )
    assert unmatched == [("no_carrier", 10), ("no_header", 1000), ("no_run", 100)]


def test_duplicate_days_are_reported_with_surplus(spark):
    rows = (
        StoreRows()
        .add("A", 0, {0: 5, 1: 7, 2: 9})
        .add("A", 0, {0: 5, 1: 2})
        .add("ONCE", 0, {0: 5, 1: 5})
    )
    inflation_df = audit.compute_duplicate_day_inflation(rows.store(spark))
    assert collect_sorted_tuples(
        inflation_df, "item_id", "carriers", "surplus_rows", "surplus_zp8"
    ) == [("07|01|A", 1, 2, 7)]


def test_deduplicated_days_are_counted_once(spark):
    rows = (
        StoreRows()
        .add("A", 0, {0: 5, 1: 7, None: 1})
        .add("A", 0, {0: 5, 1: 2, None: 1})
    )
    weekly_df = rebuild.build_run_weeks(audit.deduplicate_days(rows.store(spark)))
    assert collect_sorted_tuples(weekly_df, "iso_week", "menge_zp8") == [
        ("", 2),
        ("2026-37", 12),
    ]


def test_integrity_check_requires_each_day_exactly_once(spark):
    horizon = dict.fromkeys(range(217), 0)
    rows = StoreRows().add("SOUND", 0, horizon).add("SAME DAY TWICE", 0, horizon)
    rows.quantities[-1] = rows.quantities[-2]
    assert collect_sorted_tuples(
        audit.find_integrity_violations(rows.store(spark)), "day_rows", "distinct_days"
    ) == [(217, 216)]


def test_current_plan_skips_runs_without_daily_quantities(spark):
    rows = StoreRows().add("A", 0, {0: 1}).add("A", 7, {7: 2}).add("A", 14, {})
    rows.add("D", 0, {0: 5}, werk="52").add("D", 7, {}, werk="52").add(
        "D", 14, {}, werk="52"
    )
    rows.add("B", 7, {7: 3}, werk="31").add("B", 14, {14: 4}, werk="31").add(
        "C", 0, {}, werk="6A"
    )
    plan = selection.get_current_plan(rows.store(spark))
    assert collect_sorted_tuples(
        rebuild.build_run_weeks(plan), "werk", "menge_zp8"
    ) == [("07", 2), ("31", 4), ("52", 5)]


def test_churn_distinguishes_returning_from_new_carriers(spark):
    rows = StoreRows()
    for run, articles in {0: "AB", 7: "BBC", 14: "ACD"}.items():
        for article in articles:
            rows.add(article, run, {})
    churn_df = history.carrier_churn(rows.store(spark).runs).drop("rechnung", "werk")
    assert collect_sorted_tuples(churn_df) == [
        (run_time(0), 2, 0, 0, 2, 0),
        (run_time(7), 2, 1, 0, 1, 1),
        (run_time(14), 3, 1, 1, 1, 1),
    ]


def test_reverting_parameters_starts_new_version(spark):
    rows = StoreRows()
    for run, mintage in {0: None, 7: None, 21: 3, 28: None}.items():
        rows.add("A", run, {}, mintage=mintage)
    assert collect_sorted_tuples(
        history.build_parameter_history(rows.store(spark).runs),
        "valid_from",
        "valid_to",
        "mintage",
        "runs",
    ) == [
        (run_time(0), run_time(21), None, 2),
        (run_time(21), run_time(28), 3, 1),
        (run_time(28), None, None, 1),
    ]
