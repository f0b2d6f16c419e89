"""Transform raw feed records into typed records, carriers, and daily and weekly quantities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandloom import model
from demandloom.functions.dates import iso_week, week_start
from demandloom.functions.keys import all_not_null, carrier_id, item_id, composite_id
from demandloom.functions.measures import sums
from demandloom.functions.packed import (
    slice_week,
    is_all_digits,
    is_zero_day,
    to_ascii_bytes,
    parse_quantity,
    sum_quantity,
)
from demandloom.functions.parsing import parse_date, read_integer, parse_utc_timestamp
from demandloom.model import (
    CARRIER_ID_COLUMN,
    DELIVERY_KEY,
    QUANTITY_COLUMNS,
    RECORD_ID_COLUMN,
    RUN_KEY,
)
from demandloom.operators.relational import (
    keep_first_per_key,
    null_safe_semi_join,
    keep_smallest_per_key,
)
from demandloom.sources.lookup import LookupTable

# The feed states lead times in tenths of a day.
_DAYS_PER_LEAD_UNIT = 0.1

_RECORD_COLUMNS = (
    CARRIER_ID_COLUMN,
    RECORD_ID_COLUMN,
    *model.CARRIER_FIELDS,
    "rechnung",
    "laufdatum",
    "laufdatum_ts",
    *model.HEADER_FIELDS,
    *DELIVERY_KEY,
    "etl_time",
    "mengen",
)


def clean_feed(feed: DataFrame) -> DataFrame:
    """Parse raw records into typed columns and add carrier and record IDs. Supports streaming input.

    No records are dropped, and unparseable values become null instead of raising. The ``mengen``
    column stays packed, and columns outside the feed schema are passed through.
    """
    typed = feed.withColumns(
        {
            "werk": F.col("fsd_werk"),
            "verwenkz": F.col("fsd_verwkz"),
            "sachnr_karte": F.rtrim("sachnr_karte"),
            "fzgklasse": F.trim("fzgklasse"),
            "laufdatum_ts": parse_utc_timestamp("laufdatum", model.RUN_TIME_FORMAT),
            "startdatum": parse_date("startdatum", model.START_DATE_FORMAT),
            **{
                name: read_integer(name)
                for name in (*model.LIMIT_FIELDS, *model.CUMULATIVE_COLUMNS)
            },
            **{
                name: read_integer(name) * _DAYS_PER_LEAD_UNIT
                for name in model.LEAD_TIME_FIELDS
            },
        }
    )
    passthrough_columns = [
        f"`{name}`" for name in feed.columns if name not in model.FEED_SCHEMA.names
    ]
    return (
        typed.withColumn(CARRIER_ID_COLUMN, carrier_id())
        .withColumn(
            RECORD_ID_COLUMN,
            composite_id(CARRIER_ID_COLUMN, F.trim("rechnung"), "laufdatum"),
        )
        .selectExpr(*_RECORD_COLUMNS, *passthrough_columns)
    )


def normalize_partition_values(records: DataFrame) -> DataFrame:
    """Replace empty partition values with null, matching how a partitioned table reads them back."""
    return records.withColumns(
        {name: F.nullif(name, F.lit("")) for name in model.PARTITION_COLUMNS}
    )


def filter_latest_delivery(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep only the records from the latest delivery for each run-level ``key``.

    Ranking is done on the small set of distinct deliveries, so the records themselves are not shuffled.
    """
    deliveries = records.select(*key, *DELIVERY_KEY).distinct()
    latest_deliveries = LookupTable(
        keep_first_per_key(deliveries, key, [f"{name} DESC" for name in DELIVERY_KEY])
    )
    return null_safe_semi_join(records, latest_deliveries.side)


def find_new_carriers(records: DataFrame, known_carriers: DataFrame) -> DataFrame:
    """Return one carrier row for each ID missing from ``known_carriers``, taken from its earliest record."""
    candidates = records.select(
        CARRIER_ID_COLUMN, *DELIVERY_KEY, "laufdatum_ts", *model.CARRIER_FIELDS
    )
    earliest = keep_smallest_per_key(candidates, [CARRIER_ID_COLUMN])
    return earliest.join(known_carriers, CARRIER_ID_COLUMN, "left_anti").select(
        model.CARRIER_SCHEMA.names
    )


def unpack_days(records: DataFrame) -> DataFrame:
    """Explode each record into one row per day of the horizon, with ``bedarfstag`` and four quantities."""
    return _with_quantities(_explode_packed_days(records))


def unpack_days_for_aggregation(records: DataFrame) -> DataFrame:
    """Return only the :func:`unpack_days` rows needed to sum by week or by record.

    About half of all days are all zeros and can be skipped. The first day of each week is always kept, so a
    week without demand still produces a row that sums to 0.
    """
    is_first_day_of_week = (F.col("_day") == 0) | week_start("bedarfstag").eqNullSafe(
        F.col("bedarfstag")
    )
    is_skippable = F.col("_all_digits") & F.col("_is_idle") & ~is_first_day_of_week
    return _with_quantities(_explode_packed_days(records).filter(~is_skippable))


def build_quantity_rows(records: DataFrame) -> DataFrame:
    """Unpack records into daily rows that match the quantity table schema."""
    day_id = composite_id(RECORD_ID_COLUMN, F.col("bedarfstag").cast("string"))
    return (
        unpack_days(records)
        .withColumn("bedarfsmenge_id", day_id)
        .select(model.QUANTITY_SCHEMA.names)
    )


def sum_by_week(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum daily quantities per ``key`` and ISO week, excluding records without a start date."""
    return (
        unpack_days_for_aggregation(records.filter(all_not_null("startdatum")))
        .groupBy(*key, week_start("bedarfstag").alias("week_start"))
        .agg(*sums(QUANTITY_COLUMNS))
        .select(*key, iso_week("week_start"), *QUANTITY_COLUMNS)
    )


def with_week_sums(records: DataFrame) -> DataFrame:
    """Replace each record's packed string with four arrays of ISO week totals, beginning at its start date.

    No aggregation is needed, so a stream can shrink its records to a tenth before the first shuffle. The string is
    sliced into weeks first, and no lambda references its column, since Spark would copy all 6 kB on every access.
    """
    all_digits = F.col("_all_digits")
    weekday_offset = F.weekday("startdatum")
    repeated_packed = F.array_repeat(
        "mengen", F.ceil((weekday_offset + model.HORIZON_DAYS) / 7).cast("int")
    )
    week_slices = F.transform(
        repeated_packed,
        lambda packed, i: slice_week(packed, all_digits, 7 * i - weekday_offset),
    )

    def sum_per_week(stage: int) -> Column:
        return F.transform(
            "_weeks", lambda week_slice: sum_quantity(week_slice, all_digits, stage)
        )

    weekly_sums = {
        name: sum_per_week(stage) for stage, name in enumerate(QUANTITY_COLUMNS)
    }
    sliced = _with_packed_bytes(records).withColumn("_weeks", week_slices)
    return sliced.withColumns(weekly_sums).drop("mengen", "_all_digits", "_weeks")


def aggregate_week_sums(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum the output of :func:`with_week_sums` per ``key`` and ISO week, like :func:`sum_by_week`."""
    weeks = records.select(
        *key,
        "startdatum",
        F.posexplode(F.arrays_zip(*QUANTITY_COLUMNS)).alias("week", "sums"),
    )
    monday = F.date_add(week_start("startdatum"), 7 * F.col("week"))
    totals = (
        weeks.select(*key, monday.alias("week_start"), "sums.*")
        .groupBy(*key, "week_start")
        .agg(*sums(QUANTITY_COLUMNS))
    )
    return totals.select(*key, iso_week("week_start"), *QUANTITY_COLUMNS)


def compute_weekly_item_demand(feed: DataFrame) -> DataFrame:
    """Compute weekly demand per run and item directly from the raw feed, deduplicated by carrier.

    Only the latest delivery of each run is used, and within it the latest record of each carrier.
    """
    records = clean_feed(feed.withColumn("raw_start", F.col("startdatum"))).withColumn(
        "item_id", item_id()
    )
    latest = filter_latest_delivery(records.filter(all_not_null(*RUN_KEY)), RUN_KEY)
    dedup_order = [
        f"{name} DESC NULLS LAST"
        for name in ("etl_time", "mengen", "raw_start", "item_id")
    ]
    return sum_by_week(
        keep_first_per_key(latest, [CARRIER_ID_COLUMN, *RUN_KEY], dedup_order),
        [*RUN_KEY, "item_id"],
    )


def _with_packed_bytes(records: DataFrame) -> DataFrame:
    flagged = records.withColumn(
        "_all_digits", is_all_digits(F.col("mengen")).eqNullSafe(True)
    )
    return flagged.withColumn(
        "mengen", to_ascii_bytes(F.col("mengen"), F.col("_all_digits"))
    )


def _explode_packed_days(records: DataFrame) -> DataFrame:
    return (
        _with_packed_bytes(records)
        .withColumn(
            "_day", F.explode(F.sequence(F.lit(0), F.lit(model.HORIZON_DAYS - 1)))
        )
        .withColumn("_is_idle", is_zero_day(F.col("mengen"), F.col("_day")))
        .withColumn("bedarfstag", F.date_add("startdatum", "_day"))
    )


def _with_quantities(days: DataFrame) -> DataFrame:
    packed = F.col("mengen")
    all_digits = F.col("_all_digits")
    day_index = F.col("_day")
    quantities = {
        name: F.when(F.col("_is_idle"), 0).otherwise(
            parse_quantity(packed, all_digits, day_index, stage)
        )
        for stage, name in enumerate(QUANTITY_COLUMNS)
    }
    return days.withColumns(quantities).drop(
        "mengen", "_all_digits", "_day", "_is_idle"
    )
