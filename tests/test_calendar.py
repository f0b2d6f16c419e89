"""Tests for fixed-width parsing, workday counts and joining demand to the factory calendar."""

from datetime import date

import pytest

from demandloom.model import LINE_SCHEMA, STOCKTAKE_SCHEMA
from demandloom.operators import calendar, calendar_demand
from demandloom.sources.fixed_width import (
    CALENDAR_LAYOUT,
    PLANT_REFERENCE_LAYOUT,
    read_fixed_width,
    parse_fixed_width,
)
from tests.building import (
    StoreRows,
    make_assignment_line,
    make_calendar_line,
    day,
    make_df,
)
from tests.comparing import collect_sorted_tuples


def days_of(spark, lines):
    return calendar.parse_calendar_days(
        parse_fixed_width(make_df(spark, LINE_SCHEMA, lines), CALENDAR_LAYOUT)
    )


@pytest.fixture(scope="module")
def two_weeks(spark):
    """Plant 07 works Monday to Friday and changes period on the second Thursday; plant 52 works daily."""
    lines = [
        make_calendar_line(
            "07", day(n), "02" if n % 7 < 5 else "00", "09" if n < 10 else "10"
        )
        for n in range(14)
    ]
    return days_of(
        spark,
        [*lines, lines[0], *[make_calendar_line("52", day(n)) for n in range(14)]],
    )


@pytest.fixture(scope="module")
def assignments(spark):
    lines = [
        make_assignment_line("07", "1", "07"),
        make_assignment_line("07", "2", " 52"),
        make_assignment_line("31", "3", "07"),
    ]
    return parse_fixed_width(
        make_df(spark, LINE_SCHEMA, [*lines, lines[0]]), PLANT_REFERENCE_LAYOUT
    )


@pytest.fixture(scope="module")
def stocktakes(spark):
    rows = [
        ("07", day(3), calendar.OPEN_END_DATE),
        ("07", day(4), calendar.OPEN_END_DATE),
        ("07", day(0), day(2)),
    ]
    return make_df(spark, STOCKTAKE_SCHEMA, rows)


def test_fixed_width_uses_character_offsets_and_returns_empty_fields_for_short_lines(
    spark, tmp_path
):
    path = tmp_path / "lines.txt"
    path.write_text("Süd 07\n\nNord5\n", encoding="utf-8")
    parsed_df = read_fixed_width(spark, str(path), {"name": (1, 4), "werk": (5, 2)})
    assert collect_sorted_tuples(parsed_df) == [("", ""), ("Nord", "5"), ("Süd ", "07")]


def test_calendar_parsing_casts_fields_and_excludes_area_lines(spark):
    lines = [
        make_calendar_line("07", date(2027, 1, 3), " 1", periode_jahr="26"),
        make_calendar_line("07", date(2027, 1, 4), "x"),
        make_calendar_line("07", "31.02.2027"),
        make_calendar_line("07", date(2027, 1, 5), tma="A1"),
    ]
    assert collect_sorted_tuples(
        days_of(spark, lines), "datum", "periode_jahr", "dow", "iso_week", "workday"
    ) == [
        (None, None, None, "", 1),
        (date(2027, 1, 3), "2026", 1, "2026-53", 1),
        (date(2027, 1, 4), "2027", 2, "2027-01", 0),
    ]


def test_week_spanning_two_periods_is_counted_per_period(two_weeks):
    counts_df = calendar.count_workdays_per_period_week(two_weeks).filter("werk = '07'")
    assert collect_sorted_tuples(counts_df, "iso_week", "periode", "workdays") == [
        ("2026-37", "09", 5),
        ("2026-38", "09", 3),
        ("2026-38", "10", 2),
    ]


def test_counts_workdays_from_earliest_open_stocktake_with_inclusive_bounds(
    two_weeks, stocktakes
):
    assert collect_sorted_tuples(
        calendar.count_workdays_since_stocktake(two_weeks, stocktakes, day(7))
    ) == [("07", "1900-01", 3)]
    assert (
        collect_sorted_tuples(
            calendar.count_workdays_since_stocktake(two_weeks, stocktakes, day(2))
        )
        == []
    )


def test_all_matches_join_fans_out_mart_rows_per_period_and_usage(
    spark, two_weeks, assignments, stocktakes
):
    mart_rows = [("07", week, "A") for week in ("2030-01", "2026-38", "1900-01")]
    mart_df = make_df(spark, "werk string, iso_week string, item_id string", mart_rows)
    joined_df = calendar.attach_workdays(
        mart_df,
        calendar.join_workday_counts(two_weeks, assignments, stocktakes, day(7)),
    )
    rows = [(row.iso_week, row.workdays) for row in joined_df.collect()]
    assert [week for week, _ in rows] == ["1900-01"] * 2 + ["2026-38"] * 8 + ["2030-01"]
    assert set(rows) == {
        ("1900-01", 3),
        ("2026-38", 2),
        ("2026-38", 3),
        ("2030-01", None),
    }


def test_assigned_calendar_join_keeps_each_mart_row_once(
    spark, two_weeks, assignments, stocktakes
):
    rows = [
        ("07", "01", "1900-01"),
        ("07", "01", "2026-38"),
        ("07", "02", "2026-38"),
        ("31", None, ""),
    ]
    mart_df = make_df(spark, "werk string, verwenkz string, iso_week string", rows)
    assert collect_sorted_tuples(
        calendar.with_assigned_calendar(
            mart_df, two_weeks, assignments, stocktakes, day(7)
        )
    ) == [
        ("07", "01", "1900-01", None, None, "07", 3),
        ("07", "01", "2026-38", day(7), "2026-09", "07", 5),
        ("07", "02", "2026-38", day(7), "2026-09", "52", 7),
        ("31", None, "", None, None, "31", None),
    ]


def test_detects_calendar_gaps_and_conflicts(spark):
    lines = [make_calendar_line("07", day(n)) for n in (0, 0, 3)] + [
        make_calendar_line("07", day(3), "00", "10")
    ]
    assert collect_sorted_tuples(
        calendar.find_calendar_issues(days_of(spark, lines)), "datum", "problem"
    ) == [
        (day(1), "missing"),
        (day(2), "missing"),
        (day(3), "period_conflict"),
        (day(3), "shift_conflict"),
    ]


def test_splits_demand_at_period_boundaries_without_double_counting(spark, two_weeks):
    store = StoreRows().add("A", 0, {0: 1, 5: 2, 9: 4, 10: 8, 20: 16}).store(spark)
    periods_df = calendar_demand.sum_demand_by_period(store, two_weeks)
    assert collect_sorted_tuples(periods_df, "periode", "menge_zp8") == [
        (None, 16),
        ("09", 7),
        ("10", 8),
    ]
    rates_df = calendar_demand.compute_demand_per_workday(store, two_weeks)
    assert collect_sorted_tuples(rates_df, "iso_week", "per_workday") == [
        ("2026-37", 0.6),
        ("2026-38", 2.4),
        ("2026-39", None),
    ]
    closed_day_demand_df = calendar_demand.find_demand_on_closed_days(
        store.quantities, two_weeks
    )
    assert collect_sorted_tuples(closed_day_demand_df, "bedarfstag", "reason") == [
        (day(5), "closed"),
        (day(20), "not_in_calendar"),
    ]


def test_lead_times_are_counted_in_workdays(spark, two_weeks):
    too_early, sunday, monday, too_late = 1, 6, 7, 14
    demand = {too_early: 1, sunday: 2, monday: 4, too_late: 8}
    store_rows = StoreRows().add(
        "A", 0, demand, vorltage_ra=1.0, vorltage_betrieb=0.1, vorltage_sicherheit=-5.0
    )
    shifted_df = calendar_demand.shift_demand_by_lead_time(
        store_rows.store(spark), two_weeks
    )
    assert collect_sorted_tuples(shifted_df, "need_day", "menge_zp8") == [
        (None, 9),
        (day(2), 2),
        (day(3), 4),
    ]
