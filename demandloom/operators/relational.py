"""Window, deduplication and join helpers shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def window_by_key(*key: str) -> WindowSpec:
    """Return a window partitioned by ``key``, optimized for high-cardinality keys with few rows each.

    Spark sorts on an eight-byte prefix of the first column and compares whole rows on ties. All IDs
    start with plant and usage, so putting a hash of the key first avoids most of those comparisons.
    """
    return Window.partitionBy(F.xxhash64(*key), *key)


def keep_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], count: int = 1
) -> DataFrame:
    """Keep the first ``count`` rows per key, sorted by ``order_by`` expressions such as ``"etl_time DESC"``.

    Spark also applies the ``row_number`` filter before the shuffle, so a key with millions of duplicates
    shuffles only ``count`` rows per task. The window partitions by a hash first, as in :func:`window_by_key`.
    """
    key_sql = ", ".join(key)
    order_sql = ", ".join(order_by)
    row_number_sql = f"row_number() OVER (PARTITION BY xxhash64({key_sql}), {key_sql} ORDER BY {order_sql})"
    return (
        df.selectExpr("*", f"{row_number_sql} AS _place")
        .filter(f"_place <= {count}")
        .drop("_place")
    )


def keep_smallest_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the smallest row. Columns are compared in schema order with nulls last."""
    return keep_first_per_key(
        df, key, [f"`{name}` NULLS LAST" for name in df.columns if name not in key]
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_key`` using null-safe equality, keeping only the left side's key columns."""
    right_aliases = {name: f"_other_{name}" for name in join_key}
    join_condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    ).drop(*right_aliases.values())


def null_safe_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` that match a row of ``keys`` on all its columns, using null-safe equality."""
    return null_safe_join(df, keys, keys.columns, "left_semi")
