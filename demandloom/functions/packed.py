"""Parsers for a feed record's packed text, which holds four fixed-width integers for each of 217 days."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandloom.functions.parsing import INTEGER_PATTERN
from demandloom.model import DAY_WIDTH, FIELD_WIDTH, HORIZON_DAYS, PACKED_LENGTH


def is_all_digits(packed: Column) -> Column:
    """Check that all fields are present and contain only digits, so per-field validation can be skipped."""
    return (F.octet_length(packed) >= PACKED_LENGTH) & packed.rlike(r"\A[0-9]*\z")


def to_ascii_bytes(packed: Column, all_digits: Column) -> Column:
    """Convert the text to bytes, replacing each non-ASCII character with ``?``.

    Spark scans a string from the start to find an offset, which makes extracting all 868 fields
    quadratic. Indexing into bytes takes constant time.
    """
    return (
        F.when(all_digits, packed)
        .otherwise(F.regexp_replace(packed, r"\P{ASCII}", "?"))
        .cast("binary")
    )


def parse_quantity(
    packed_bytes: Column, all_digits: Column, day_index: Column, stage: int
) -> Column:
    """Parse the quantity for a zero-based day and stage. Return null if it is blank, malformed or missing."""
    field = F.substring(
        packed_bytes, day_index * DAY_WIDTH + (stage * FIELD_WIDTH + 1), FIELD_WIDTH
    ).cast("string")
    return F.when(all_digits | field.rlike(INTEGER_PATTERN), field.try_cast("int"))


def slice_week(
    packed_bytes: Column, all_digits: Column, monday_index: Column
) -> Column:
    """Extract the bytes of the week starting at the zero-based ``monday_index``, clipped to the horizon.

    For all-digit input, partial weeks are zero-padded so that per-field validation can still be skipped.
    """
    start = F.greatest(monday_index, F.lit(0))
    end = F.least(monday_index + 7, F.lit(HORIZON_DAYS))
    week_bytes = F.substring(
        packed_bytes, start * DAY_WIDTH + 1, (end - start) * DAY_WIDTH
    )
    return F.when(all_digits, F.rpad(week_bytes, 7 * DAY_WIDTH, F.lit(b"0"))).otherwise(
        week_bytes
    )


def sum_quantity(week_bytes: Column, all_digits: Column, stage: int) -> Column:
    """Sum one stage's quantities over a :func:`slice_week` result. Return null if none can be parsed."""

    def parse_days(are_digits: bool) -> list[Column]:
        return [
            parse_quantity(week_bytes, F.lit(are_digits), F.lit(day_index), stage)
            for day_index in range(7)
        ]

    def null_safe_add(acc: Column, value: Column) -> Column:
        return F.coalesce(acc + value, acc, value)

    return (
        F.when(week_bytes == F.lit(b"0" * 7 * DAY_WIDTH), 0)
        .when(all_digits, reduce(operator.add, parse_days(are_digits=True)))
        .otherwise(
            F.aggregate(
                F.array(parse_days(are_digits=False)),
                F.lit(None).cast("int"),
                null_safe_add,
            )
        )
    )


def is_zero_day(packed_bytes: Column, day_index: Column) -> Column:
    """Check whether a day's fields contain only ``0`` characters."""
    return F.substring(packed_bytes, day_index * DAY_WIDTH + 1, DAY_WIDTH) == F.lit(
        b"0" * DAY_WIDTH
    )


def has_malformed_quantity(packed: Column) -> Column:
    """Check for malformed fields within the horizon. A truncated field is validated on the characters present."""
    horizon_text = F.substring(packed, 1, PACKED_LENGTH)
    irregular_field_pattern = f"(?s)(?:[0-9]{{{FIELD_WIDTH}}})*+(.{{0,{FIELD_WIDTH}}})"
    fields = F.array_distinct(
        F.regexp_extract_all(horizon_text, F.lit(irregular_field_pattern), 1)
    )
    has_malformed = F.exists(
        fields, lambda field: (F.trim(field) != "") & ~field.rlike(INTEGER_PATTERN)
    )
    return F.when(~is_all_digits(packed), has_malformed).otherwise(False)
