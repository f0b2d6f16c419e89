"""Tests for converting the raw feed to typed records, daily rows and weekly totals. Invalid records are synthetic."""

from random import Random

import pytest

from demandloom.model import CARRIER_SCHEMA, FEED_SCHEMA, HORIZON_DAYS, QUANTITY_COLUMNS
from demandloom.operators import feed, history, quality
from tests.building import StoreRows, day, make_df, pack_quantities, record, run_time
from tests.comparing import collect_spark_rows, collect_sorted_tuples


def clean_records(spark, *records):
    return feed.clean_feed(make_df(spark, FEED_SCHEMA, records))


def test_clean_feed_casts_fields_and_builds_ids(spark):
    (row,) = collect_spark_rows(
        clean_records(
            spark, record(zp8_werk="  ", kunde=None, vorltage_ra="015", mintage="x")
        )
    )
    assert row["bedarfstraeger_id"] == "07|01|A1||07|T7A"
    assert row["bedarfslauf_id"] == "07|01|A1||07|T7A|SY|07092026020000"
    assert (row["sachnr_karte"], row["fzgklasse"]) == (" A1", "T7A")
    assert (row["laufdatum_ts"], row["startdatum"]) == (run_time(0), day(0))
    assert (row["vorltage_ra"], row["maxtage"], row["mintage"]) == (1.5, 10, None)


def test_packed_quantities_round_trip(spark):
    rng = Random(3)
    for min_quantity in (0, -999_999):
        quantities_by_day = {
            offset: [rng.randint(min_quantity, 9_999_999) for _ in QUANTITY_COLUMNS]
            for offset in range(HORIZON_DAYS)
        }
        quantities_df = feed.build_quantity_rows(
            clean_records(spark, record(mengen=pack_quantities(quantities_by_day)))
        )
        assert collect_sorted_tuples(
            quantities_df, "bedarfstag", *QUANTITY_COLUMNS
        ) == [(day(offset), *values) for offset, values in quantities_by_day.items()]


@pytest.mark.parametrize(
    ("text", "first_day"),
    [
        ("00000ä1000000200000030000004", (None, 2, 3, 4)),
        ("00000😀1      2       -000004", (None, 2, None, -4)),
        ("00000010012", (1, 12, None, None)),
        (None, (None, None, None, None)),
    ],
)
def test_malformed_packed_text_still_yields_one_row_per_day(spark, text, first_day):
    daily_rows = collect_sorted_tuples(
        feed.build_quantity_rows(clean_records(spark, record(mengen=text))),
        "bedarfstag",
        *QUANTITY_COLUMNS,
    )
    assert daily_rows == [(day(0), *first_day)] + [
        (day(offset), *[None] * 4) for offset in range(1, HORIZON_DAYS)
    ]


def test_all_zero_weeks_sum_to_zero(spark):
    weekly_df = feed.sum_by_week(
        clean_records(spark, record(run=5, mengen=pack_quantities({3: (0, 0, 8, 0)}))),
        ["werk"],
    )
    actual = collect_sorted_tuples(weekly_df, "iso_week", "menge_zp8")
    assert actual[:3] == [("2026-37", 0), ("2026-38", 8), ("2026-39", 0)]
    assert len(actual) == 32


def test_weekly_demand_uses_latest_record_of_latest_delivery(spark):
    records = [
        record("GONE", delivered=1),
        record(delivered=2, zp8=10),
        record(delivered=2, zp8=20, etl_time="050000"),
        record(delivered=2, zp8=20, etl_time="050000"),
        record(delivered=2, zp8=1, kunde="K2"),
    ]
    weekly_df = feed.compute_weekly_item_demand(make_df(spark, FEED_SCHEMA, records))
    assert collect_sorted_tuples(
        weekly_df.filter("iso_week = '2026-37'"), "item_id", "menge_zp8"
    ) == [("07|01|A1", 21)]


def test_new_carrier_uses_values_from_earliest_delivery(spark):
    known_carriers_df = make_df(
        spark, CARRIER_SCHEMA, [{"bedarfstraeger_id": "07|01|OLD|07|07|K1|T7A"}]
    )
    records_df = clean_records(
        spark,
        record("OLD"),
        record(run=0, delivered=9),
        record(run=7, delivered=8, sachnr_karte="A1"),
    )
    assert collect_sorted_tuples(
        feed.find_new_carriers(records_df, known_carriers_df),
        "sachnr_karte",
        "laufdatum_ts",
    ) == [("A1", run_time(7))]


def test_reports_each_validation_error_by_name(spark):
    overrides_by_error = {
        "missing_key": {"fsd_verwkz": "  "},
        "unknown_type": {"rechnung": "sy"},
        "bad_run_time": {"laufdatum": None},
        "bad_start_date": {"startdatum": "31092026"},
        "bad_length": {"mengen": pack_quantities({}) + "0"},
        "bad_number": {"minmenge": "99999999999"},
        "bad_quantity": {"mengen": pack_quantities({})[:-1] + "O"},
    }
    records = [
        record(filler=name, **overrides)
        for name, overrides in overrides_by_error.items()
    ] + [record(filler="", maxtage=" ")]
    validated_df = quality.with_validation_errors(make_df(spark, FEED_SCHEMA, records))
    assert dict(collect_sorted_tuples(validated_df, "filler", "faults")) == {
        "": [],
        **{name: [name] for name in overrides_by_error},
    }


def test_distinguishes_identical_from_conflicting_duplicates(spark):
    duplicates = [record("COPY"), record("COPY", etl_time="090000", filler="x")]
    conflicts = [record("CLASH", smm=None, sve=""), record("CLASH", smm="", sve=None)]
    redelivered = [record("TWICE", delivered=1), record("TWICE", delivered=2)]
    duplicates_df = quality.find_duplicate_records(
        make_df(spark, FEED_SCHEMA, duplicates + conflicts + redelivered)
    )
    assert collect_sorted_tuples(duplicates_df, "records", "variants", "last_time") == [
        (2, 1, "090000"),
        (2, 2, "040000"),
    ]


def test_compares_each_redelivery_with_previous_version(spark):
    store_rows = (
        StoreRows()
        .add("A", 0, {0: 100}, zp8_werk="07", werk_kunde="07")
        .add("LOST", 0, {0: 1})
    )
    records_df = clean_records(
        spark,
        record("A", zp8=5),
        record("B", zp8=6),
        record("B", delivered=2, zp8=9),
        record(run=7),
    )
    changes_df = history.compute_redelivery_changes(records_df, store_rows.store(spark))
    assert collect_sorted_tuples(
        changes_df, "etl_day", "added", "dropped", "kept", "zp8_before", "zp8_after"
    ) == [
        (8, 1, 1, 1, 101, 11),
        (9, 0, 1, 1, 11, 9),
    ]
