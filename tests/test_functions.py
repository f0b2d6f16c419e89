"""Test column expressions against plain Python reference implementations. Malformed inputs are synthetic."""

import re
from datetime import date, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandloom.functions import dates, keys, packed, parsing
from demandloom.model import PACKED_LENGTH, RUN_TIME_FORMAT, START_DATE_FORMAT
from tests.building import make_df
from tests.comparing import collect_sorted_tuples

HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)
NUMBER_LIKE = st.text("0123456789 +-.e\t\n٣", max_size=12)


def evaluate_expression(spark, data_type, values, expression):
    df = make_df(spark, f"position int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in collect_sorted_tuples(
            df.select("position", expression("value").alias("result"))
        )
    ]


def integer_of(text):
    if text is None or not re.fullmatch(" *[+-]?[0-9]+ *", text):
        return None
    return int(text) if -(2**31) <= int(text) < 2**31 else None


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(NUMBER_LIKE, min_size=40, max_size=80))
def test_integer_parsing_is_strict(spark, texts):
    texts = [
        *texts,
        None,
        " +7 ",
        "-0",
        "2147483647",
        "2147483648",
        "-2147483648",
        "5\n",
        "1.0",
    ]
    assert evaluate_expression(spark, "string", texts, parsing.read_integer) == list(
        map(integer_of, texts)
    )


def test_parse_date_returns_null_for_malformed_or_nonexistent_dates(spark):
    texts = [
        "29022024",
        "29022026",
        "1102026",
        "01102026 ",
        "011020261",
        "01010000",
        "",
        None,
    ]
    parsed = evaluate_expression(
        spark, "string", texts, lambda text: parsing.parse_date(text, START_DATE_FORMAT)
    )
    assert parsed == [date(2024, 2, 29)] + [None] * 7


def test_run_times_parse_as_utc_even_in_session_timezone_dst_gap(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    texts = ["29032026023000", "29032026240000", "29032026023060"]
    parsed = evaluate_expression(
        session,
        "string",
        texts,
        lambda text: parsing.parse_utc_timestamp(text, RUN_TIME_FORMAT),
    )
    assert parsed == [datetime(2026, 3, 29, 2, 30), None, None]


def test_iso_weeks_and_week_start_dates_match_standard_library(spark):
    days = [date(2019, 12, 1) + timedelta(days=offset) for offset in range(3400)] + [
        date(26, 1, 9),
        date(9999, 12, 31),
    ]
    labels = ["{:04d}-{:02d}".format(*day.isocalendar()) for day in days]
    assert evaluate_expression(spark, "date", [*days, None], dates.iso_week) == [
        *labels,
        "",
    ]
    mondays = [day - timedelta(days=day.weekday()) for day in days]
    assert evaluate_expression(
        spark, "string", [*labels, ""], dates.monday_of_label
    ) == [*mondays, None]


def test_timestamps_are_matched_in_utc(spark):
    noon = datetime(2026, 9, 7, 12)
    same_instant_other_tz = datetime(
        2026, 9, 7, 14, tzinfo=timezone(timedelta(hours=2))
    )
    df = make_df(
        spark, "at timestamp", [(noon,), (noon + timedelta(microseconds=1),), (None,)]
    )
    assert collect_sorted_tuples(
        df.filter(dates.is_timestamp_in("at", [same_instant_other_tz]))
    ) == [(noon,)]
    assert collect_sorted_tuples(df.filter(dates.is_timestamp_in("at", []))) == []


@HYPOTHESIS_SETTINGS
@given(offsets=st.lists(st.integers(-70, 140), min_size=60, max_size=200))
def test_day_bitmasks_round_trip(spark, offsets):
    days = [
        date(1970, 1, 1) + timedelta(days=offset)
        for offset in [*offsets, -1, 0, 63, 64]
    ]
    masks_df = (
        make_df(spark, "day date", zip(days))
        .groupBy(dates.day_block("day").alias("block"))
        .agg(dates.day_mask("day").alias("mask"))
    )
    decoded_rows = collect_sorted_tuples(
        masks_df.select(F.explode(dates.decode_day_mask(masks_df.block, masks_df.mask)))
    )
    date_ranges = collect_sorted_tuples(
        masks_df.select(
            F.inline(
                dates.consecutive_date_ranges(
                    dates.decode_day_mask(masks_df.block, masks_df.mask)
                )
            )
        )
    )
    expanded_days = [
        start + timedelta(days=offset)
        for start, end in date_ranges
        for offset in range((end - start).days + 1)
    ]
    assert [day for (day,) in decoded_rows] == expanded_days == sorted(set(days))


def test_ids_skip_null_parts_and_keep_empty_parts(spark):
    df = make_df(
        spark,
        "werk string, verwenkz string, sachnr_karte string",
        [("07", None, " A"), ("07", " ", "A\t")],
    )
    assert collect_sorted_tuples(df.select(keys.item_id())) == [("07|A",), ("07||A\t",)]


def test_handles_padded_and_unpadded_plant_codes(spark):
    df = make_df(spark, "werk string", [("7",), ("07",), ("",), ("123",), (None,)])
    assert collect_sorted_tuples(df.select(keys.padded_plant())) == [
        (None,),
        ("",),
        ("07",),
        ("07",),
        ("123",),
    ]
    assert keys.get_plant_code_variants(["07", "31"]) == ["07", "31", "7"]


@HYPOTHESIS_SETTINGS
@given(
    flaws=st.lists(
        st.tuples(st.integers(0, PACKED_LENGTH + 9), NUMBER_LIKE, st.booleans()),
        min_size=25,
    )
)
def test_detects_malformed_quantities_per_field(spark, flaws):
    valid_text = "0000012" * (PACKED_LENGTH // 7)
    texts = [
        valid_text[:pos]
        + replacement
        + ("" if is_truncated else valid_text[pos + len(replacement) :])
        for pos, replacement, is_truncated in flaws
    ]
    texts += [valid_text + "x", " " * PACKED_LENGTH, "0000012-", "     -3" * 9, ""]

    def has_malformed_field(text):
        fields = [text[pos : pos + 7] for pos in range(0, PACKED_LENGTH, 7)]
        return any(field.strip(" ") and integer_of(field) is None for field in fields)

    actual = evaluate_expression(
        spark,
        "string",
        [*texts, None],
        lambda text: packed.has_malformed_quantity(F.col(text)),
    )
    assert actual == [*map(has_malformed_field, texts), False]
