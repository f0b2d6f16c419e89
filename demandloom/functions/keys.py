"""Identifiers and predicates built from key columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandloom.model import CARRIER_FIELDS, FEED_SCHEMA, ITEM_FIELDS


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def composite_id(*parts: Column | str) -> Column:
    """Concatenate ID parts with ``|``, skipping nulls and keeping empty strings."""
    return F.concat_ws("|", *parts)


def carrier_id() -> Column:
    """Build the carrier ID from its seven trimmed key fields."""
    return composite_id(*map(F.trim, CARRIER_FIELDS))


def item_id() -> Column:
    """Build the item ID from the trimmed plant, usage code and article."""
    return composite_id(*map(F.trim, ITEM_FIELDS))


def padded_plant() -> Column:
    """Restore the leading zero that ``werk`` loses when the partition value is inferred as a number."""
    return F.expr("CASE WHEN length(werk) = 1 THEN lpad(werk, 2, '0') ELSE werk END")


def get_plant_code_variants(plants: Iterable[str]) -> list[str]:
    """Return all stored codes that :func:`padded_plant` normalizes to one of ``plants``."""
    padded_codes = set(plants)
    return sorted(
        padded_codes
        | {plant[1] for plant in padded_codes if len(plant) == 2 and plant[0] == "0"}
    )


def content_digest() -> Column:
    """Compute the SHA-256 digest of a raw feed record, ignoring arrival time and filler so that duplicates match.

    Comparisons and streaming state use these 32 bytes instead of the 6 kB record. The packed text is
    hashed separately first to avoid JSON-escaping it.
    """
    fields = [
        name
        for name in FEED_SCHEMA.names
        if name not in ("mengen", "filler", "etl_time")
    ]
    content = F.struct(*fields, F.sha2("mengen", 256).alias("mengen"))
    return F.unhex(F.sha2(F.to_json(content), 256))
