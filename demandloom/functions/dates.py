"""Column expressions for ISO weeks, UTC timestamps and sets of dates."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_SECONDS_PER_DAY = 86_400
_BLOCK_BITS = 6
_BLOCK_DAYS = 1 << _BLOCK_BITS


def week_start(day: Column | str) -> Column:
    """Return the Monday of the date's ISO week, a much cheaper grouping key than the week label."""
    return F.trunc(day, "week")


def iso_week(day: str) -> Column:
    """Format the ISO week as ``YYYY-WW``, e.g. ``2026-53`` for 2027-01-03. A null date yields an empty string."""
    thursday = f"date_add(trunc({day}, 'week'), 3)"
    year = f"year({thursday})"
    week = f"(dayofyear({thursday}) + 6) DIV 7"
    label = f"concat(string({year}), IF({week} < 10, '-0', '-'), string({week}))"
    padded = f"CASE WHEN {year} >= 1000 THEN {label} WHEN {year} < 1000 THEN lpad({label}, 7, '0') ELSE '' END"
    return F.expr(padded).alias("iso_week")


def monday_of_label(label: Column | str) -> Column:
    """Return the Monday of a ``YYYY-WW`` week, or null for an empty label. Week 1 contains 4 January."""
    year, week = (
        F.substring_index(label, "-", index).try_cast("int") for index in (1, -1)
    )
    return F.date_add(week_start(F.make_date(year, F.lit(1), F.lit(4))), 7 * (week - 1))


def utc_timestamp_literal(moment: datetime) -> Column:
    """Build a timestamp literal, treating a naive datetime as UTC."""
    return F.expr(_timestamp_to_sql(moment))


def is_timestamp_in(column: str, timestamps: Iterable[datetime]) -> Column:
    """Check whether a column's value is in ``timestamps``. Even a long list is sent to Spark in a single call."""
    return F.expr(
        f"`{column}` IN ({', '.join(map(_timestamp_to_sql, timestamps)) or 'NULL'})"
    )


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def day_block(day: Column | str) -> Column:
    """Return the index of the 64-day block that contains the date.

    Grouping by block and aggregating with :func:`day_mask` encodes an exact set of dates in a few integers,
    so a record's 217 days are shuffled as four or five rows.
    """
    return F.shiftright(F.unix_date(day), _BLOCK_BITS)


def day_mask(day: Column | str) -> Column:
    """Aggregate the group's dates into a bitmask with one bit per day of a :func:`day_block`."""
    position = F.unix_date(day).bitwiseAND(_BLOCK_DAYS - 1)
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), position))


def decode_day_mask(block: Column, mask: Column) -> Column:
    """Decode a block index and its bitmask into an array of dates."""
    positions = F.sequence(F.lit(0), F.lit(_BLOCK_DAYS - 1))
    set_bits = F.filter(positions, lambda position: F.bit_get(mask, position) == 1)
    return F.transform(
        set_bits, lambda position: F.date_from_unix_date(block * _BLOCK_DAYS + position)
    )


def consecutive_date_ranges(dates: Column) -> Column:
    """Collapse a sorted array of distinct dates into contiguous (``first_day``, ``last_day``) ranges."""

    def find_boundaries(offset: int) -> Column:
        return F.array_except(
            dates, F.transform(dates, lambda day: F.date_sub(day, offset))
        )

    return F.arrays_zip(
        find_boundaries(-1).alias("first_day"), find_boundaries(1).alias("last_day")
    )


def _timestamp_to_sql(moment: datetime) -> str:
    aware_dt = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return f"timestamp_micros({(aware_dt - _EPOCH) // timedelta(microseconds=1)})"
