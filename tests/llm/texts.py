"""Helpers for building synthetic text and DataFrames in the corpus tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ka", "lo", "mi", "nü", "pe", "ra", "so", "té", "vu", "wa", "xi", "zo")

# Column names that the operators use internally and that may also appear in their input.
CONFLICTING_COLUMNS = (
    "block key row class node size digest spans score rank length lane order start end kind finding label cell"
).split()


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate ``n_words`` random words. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from tuples with the given column names and Arrow types."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that must not affect an operator or be confused with its internal columns."""
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples, with extra conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples for null-safe, order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
