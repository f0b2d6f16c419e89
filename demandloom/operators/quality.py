"""Data quality checks for the raw feed: invalid records, duplicates and ID collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandloom import model
from demandloom.functions.keys import any_of, content_digest
from demandloom.functions.packed import has_malformed_quantity
from demandloom.functions.parsing import (
    is_blank,
    is_malformed_integer,
    parse_date,
    parse_utc_timestamp,
)
from demandloom.model import (
    CARRIER_FIELDS,
    CARRIER_ID_COLUMN,
    DELIVERY_KEY,
    RECORD_ID_COLUMN,
)
from demandloom.operators.feed import clean_feed


def build_validation_checks() -> dict[str, Column]:
    """Map each validation error name to a predicate that is true for raw records with that error."""
    numeric_columns = (
        *model.LEAD_TIME_FIELDS,
        *model.LIMIT_FIELDS,
        *model.CUMULATIVE_COLUMNS,
    )
    return {
        "missing_key": any_of(
            is_blank(name) for name in ("fsd_werk", "fsd_verwkz", "sachnr_karte")
        ),
        "unknown_type": F.col("rechnung").isNull()
        | ~F.col("rechnung").isin(*model.CALCULATION_TYPES),
        "bad_run_time": parse_utc_timestamp(
            "laufdatum", model.RUN_TIME_FORMAT
        ).isNull(),
        "bad_start_date": parse_date("startdatum", model.START_DATE_FORMAT).isNull(),
        "bad_length": ~F.length("mengen").eqNullSafe(model.PACKED_LENGTH),
        "bad_number": any_of(is_malformed_integer(name) for name in numeric_columns),
        "bad_quantity": has_malformed_quantity(F.col("mengen")),
    }


def with_validation_errors(feed: DataFrame) -> DataFrame:
    """Add ``faults``, an array of each raw record's validation error names that is empty for valid records."""
    error_names = [
        F.when(has_error, name) for name, has_error in build_validation_checks().items()
    ]
    return feed.withColumn("faults", F.array_compact(F.array(error_names)))


def build_validation_report(validated_feed: DataFrame) -> DataFrame:
    """Summarize :func:`with_validation_errors` output per delivery with total, invalid and per-error counts."""
    return validated_feed.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("records"),
        F.count_if(F.size("faults") > 0).alias("faulty"),
        *[
            F.count_if(F.array_contains("faults", name)).alias(name)
            for name in build_validation_checks()
        ],
    )


def find_duplicate_records(feed: DataFrame) -> DataFrame:
    """Find record IDs that occur more than once in a delivery. ``variants`` is 1 for exact duplicates."""
    records = clean_feed(feed.withColumn("content", content_digest()))
    record_counts = records.groupBy(*DELIVERY_KEY, RECORD_ID_COLUMN).agg(
        F.count("*").alias("records"),
        F.count_distinct("content").alias("variants"),
        F.min("etl_time").alias("first_time"),
        F.max("etl_time").alias("last_time"),
    )
    return record_counts.filter(F.col("records") > 1)


def find_carrier_id_collisions(records: DataFrame, carriers: DataFrame) -> DataFrame:
    """Find carrier IDs with multiple key field variants. ``identities`` counts those still distinct after trimming."""
    delivered = records.select(
        CARRIER_ID_COLUMN, *CARRIER_FIELDS, F.lit(False).alias("is_stored")
    )
    stored = carriers.select(
        CARRIER_ID_COLUMN, *CARRIER_FIELDS, F.lit(True).alias("is_stored")
    )
    is_stored = F.bool_or("is_stored").alias("is_stored")
    key_variants = (
        delivered.unionByName(stored)
        .groupBy(CARRIER_ID_COLUMN, *CARRIER_FIELDS)
        .agg(is_stored)
    )
    variant_counts = key_variants.groupBy(CARRIER_ID_COLUMN).agg(
        F.count("*").alias("spellings"),
        F.count_distinct(F.struct(*map(F.trim, CARRIER_FIELDS))).alias("identities"),
        is_stored,
    )
    return variant_counts.filter(F.col("spellings") > 1)
