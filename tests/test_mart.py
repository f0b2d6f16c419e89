"""Tests for the weekly mart's business rules, using inputs small enough to verify by hand."""

from datetime import date

from pyspark.sql import functions as F

from demandloom.model import CLASS_MEASURES, COMPARISON_MEASURES
from demandloom.operators import mart
from demandloom.operators.runs import find_comparison_runs
from tests.building import MONDAY, StoreRows, day, make_df, run_time
from tests.comparing import collect_sorted_tuples


def mart_of(spark, rows, run_offset):
    store = rows.store(spark)
    target_runs_df = make_df(spark, "laufdatum_ts timestamp", [(run_time(run_offset),)])
    return mart.build_mart_rows(
        store, find_comparison_runs(store.runs).join(target_runs_df, "laufdatum_ts")
    )


def test_total_is_split_by_vehicle_class_and_missing_classes_are_null(spark):
    rows = StoreRows()
    for exponent, vehicle_class in enumerate(["VS", "ZM52", "ZM72", "OT", "vs", None]):
        rows.add("A", 0, {0: 2**exponent}, fzgklasse=vehicle_class, menge_kum_zp8=100)
    assert collect_sorted_tuples(
        mart_of(spark, rows, 0), "iso_week", "menge_ges_zp8", *CLASS_MEASURES
    ) == [
        ("1900-01", 600, 100, None, 200, None, 100),
        ("2026-37", 63, 1, None, 6, None, 8),
    ]


def test_each_comparison_measure_uses_its_own_quantity_and_class_filter(spark):
    rows = StoreRows().add("A", 7, {7: 1, 14: 1}).add("ONLY EARLIER", 0, {7: 5})
    for run_type, run, zp8 in (
        ("SY", 0, 2),
        ("B2", 1, 999),
        ("B2", 2, 3),
        ("B3", 3, 4),
        ("B3", 7, 999),
    ):
        for vehicle_class in ("", "CKD", None):
            rows.add(
                "A",
                run,
                {0: 9, 7: zp8},
                rechnung=run_type,
                fzgklasse=vehicle_class,
                menge_kum_zp8=7,
                menge_kum_ra=8,
            )
    assert collect_sorted_tuples(
        mart_of(spark, rows, 7), "iso_week", *COMPARISON_MEASURES
    ) == [
        ("1900-01", 7, 8, 21),
        ("2026-38", 3, 40, 6),
        ("2026-39", None, None, None),
    ]


def test_item_with_conflicting_attributes_repeats_shared_measures(spark):
    rows = (
        StoreRows()
        .add("A", 0, {0: 1}, fzgklasse="VS", vorltage_ra=0.5)
        .add(" A", 0, {0: 2})
    )
    weekly_df = mart_of(spark, rows, 0).filter(F.col("iso_week") == "2026-37")
    assert collect_sorted_tuples(
        weekly_df, "sachnr_karte", "menge_ges_zp8", "menge_zp8_vs"
    ) == [(" A", 2, 1), ("A", 1, 1)]
    conflicts_df = mart.find_attribute_conflicts(rows.store(spark))
    assert collect_sorted_tuples(conflicts_df, "attribute_sets", "differing") == [
        (2, "sachnr_karte,vorltage_ra")
    ]


def test_cumulatives_count_once_per_carrier_without_int32_overflow(spark):
    rows = StoreRows().add("A", 0, {}, kunde="WITHOUT DAYS", menge_kum_zp8=1)
    for customer in ("K1", "K1", "K2"):
        rows.add(
            "A", 0, {0: 0, 7: 0, None: 0}, kunde=customer, menge_kum_zp8=2_000_000_000
        )
    assert ("1900-01", 4_000_000_000) in collect_sorted_tuples(
        mart_of(spark, rows, 0), "iso_week", "menge_ges_zp8"
    )


def test_demand_in_sentinel_week_is_not_merged_with_cumulatives(spark):
    rows = StoreRows().add(
        "A", 0, {(date(1900, 1, 2) - MONDAY).days: 5}, menge_kum_zp8=70
    )
    assert collect_sorted_tuples(
        mart_of(spark, rows, 0), "iso_week", "menge_ges_zp8"
    ) == [("1900-01", 5), ("1900-01", 70)]
    assert collect_sorted_tuples(
        mart.compute_running_cumulative(rows.store(spark)), "iso_week", "running_zp8"
    ) == [("1900-01", 70)]


def test_running_cumulative_starts_from_header_value(spark):
    rows = StoreRows().add("A", 0, {0: 5, 7: None, 14: -2, None: 99}, menge_kum_zp8=100)
    assert collect_sorted_tuples(
        mart.compute_running_cumulative(rows.store(spark)),
        "iso_week",
        "running_zp8",
        "running_ra",
    ) == [
        ("1900-01", 100, None),
        ("2026-37", 105, 50),
        ("2026-38", 105, 50),
        ("2026-39", 103, 30),
    ]


def test_week_is_assigned_to_month_of_its_monday(spark):
    first_of_october, fifth_of_october = 24, 28
    rows = (
        StoreRows()
        .add("A", 0, {0: 1, first_of_october: 2, fifth_of_october: 4})
        .add("A", 0, {1: 8}, kunde="K2")
    )
    monthly_df = mart.sum_demand_by_month(rows.store(spark))
    assert collect_sorted_tuples(
        monthly_df, "demand_month", "first_week_start", "week_count", "menge_zp8"
    ) == [
        ("2026-09", day(0), 2, 11),
        ("2026-10", day(28), 1, 4),
    ]
