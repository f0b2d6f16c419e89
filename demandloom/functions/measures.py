"""Demand aggregations and the vehicle classes used to break them down."""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandloom.model import CLASS_GROUPS, CLASS_MEASURES


def sums(columns: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its name. A sum is null if all its values are null."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def total(column: Column | str) -> Column:
    """Sum a column, treating nulls as 0."""
    return F.zeroifnull(F.sum(column))


def class_group() -> Column:
    """Map ``fzgklasse`` to its special class group, or to ``series`` for any other value, including null."""
    when_clauses = " ".join(
        f"WHEN {_class_filter_sql(codes)} THEN '{group}'"
        for group, codes in CLASS_GROUPS.items()
    )
    return F.expr(f"CASE {when_clauses} ELSE 'series' END")


def has_regular_class() -> Column:
    """Check that ``fzgklasse`` is not a special class. A null class does not pass the filter."""
    return F.expr(f"NOT {_class_filter_sql(chain(*CLASS_GROUPS.values()))}")


def sum_demand_by_class() -> list[Column]:
    """Sum ZP8 demand per special class group. The sum is null for a group with no carriers."""
    return [
        F.expr(f"sum(menge_zp8) FILTER (WHERE {_class_filter_sql(codes)}) AS {measure}")
        for measure, codes in zip(CLASS_MEASURES, CLASS_GROUPS.values(), strict=True)
    ]


def log1p_quantity(quantity_col: str) -> Column:
    """Compute ``ln(1 + quantity)`` with negative quantities clamped to 0, so that changes compare as ratios."""
    return F.expr(f"log1p(greatest({quantity_col}, 0))")


def _class_filter_sql(codes: Iterable[str]) -> str:
    return f"fzgklasse IN ({', '.join(map(repr, codes))})"
