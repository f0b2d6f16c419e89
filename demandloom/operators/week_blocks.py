"""Weekly sums pivoted into blocks, where one row holds four consecutive weeks.

A record's key is much larger than a week's sums. With blocks, the key is hashed, shuffled and joined
once per four weeks. Each quantity of each week (*slot*) has its own column, so Spark can still prune
unused columns.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandloom.functions.measures import sums
from demandloom.model import CUMULATIVE_COLUMNS, QUANTITY_COLUMNS

_WEEKS_PER_BLOCK = 4
_SLOT_COLUMNS = [
    tuple(f"{name}_{slot}" for name in QUANTITY_COLUMNS)
    for slot in range(_WEEKS_PER_BLOCK)
]
_REFERENCE_MONDAY = "DATE '2001-01-01'"


def sum_into_blocks(daily_rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Sum daily rows by ``key_columns`` and week. Undated rows go in the first slot of a block with a null start."""
    offset = f"coalesce(pmod(datediff(bedarfstag, {_REFERENCE_MONDAY}), {7 * _WEEKS_PER_BLOCK}), 0)"
    with_slots = daily_rows.selectExpr(
        "*",
        f"date_sub(bedarfstag, {offset}) AS block_start",
        f"int({offset} DIV 7) AS slot",
    )
    slot_sums = [
        f"sum({name}) FILTER (WHERE slot = {slot}) AS {column}"
        for slot, columns in enumerate(_SLOT_COLUMNS)
        for name, column in zip(QUANTITY_COLUMNS, columns, strict=True)
    ]
    return with_slots.groupBy(*key_columns, "block_start").agg(
        F.expr("bit_or(1 << slot) AS filled"), *map(F.expr, slot_sums)
    )


def with_cumulative_blocks(blocks: DataFrame, adds_cumulatives: Column) -> DataFrame:
    """Add a block flagged ``is_cumulative`` for each row where ``adds_cumulatives`` is true.

    The added block has a null start and holds the cumulative quantities in its first slot.
    """
    cumulative_flags = F.when(adds_cumulatives, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    values = dict.fromkeys(("block_start", *chain(*_SLOT_COLUMNS)), "NULL") | {
        "filled": "1"
    }
    values |= zip(_SLOT_COLUMNS[0], CUMULATIVE_COLUMNS, strict=True)
    flagged = blocks.withColumn("is_cumulative", F.explode(cumulative_flags))
    return flagged.withColumns(
        {
            name: F.expr(f"IF(is_cumulative, {value}, {name})")
            for name, value in values.items()
        }
    )


def aggregate_blocks(blocks: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Sum each slot's quantities by ``key_columns`` and block start."""
    return blocks.groupBy(*key_columns, "block_start").agg(
        F.bit_or("filled").alias("filled"), *sums(chain(*_SLOT_COLUMNS))
    )


def explode_blocks_to_weeks(
    blocks: DataFrame, adds_cumulatives: Column | None = None
) -> DataFrame:
    """Explode blocks into one row per populated week, with ``week_start``, ``is_cumulative`` and the quantities.

    Blocks where ``adds_cumulatives`` is true produce an extra row with their header's cumulative quantities.
    """
    slots, is_cumulative, include_slot = (
        _SLOT_COLUMNS,
        F.lit(False),
        F.expr("bit_get(filled, slot) = 1"),
    )
    if "is_cumulative" in blocks.columns:
        is_cumulative = F.col("is_cumulative")
    elif adds_cumulatives is not None:
        slots, is_cumulative = [*_SLOT_COLUMNS, CUMULATIVE_COLUMNS], F.col(
            "slot"
        ) == _WEEKS_PER_BLOCK
        include_slot |= is_cumulative & adds_cumulatives

    def get_slot_quantity(quantity_index: int) -> Column:
        cases = " ".join(
            f"WHEN {slot} THEN {columns[quantity_index]}"
            for slot, columns in enumerate(slots)
        )
        return F.expr(f"CASE slot {cases} END")

    values = {
        "week_start": F.when(~is_cumulative, F.expr("date_add(block_start, 7 * slot)")),
        "is_cumulative": is_cumulative,
        **{
            name: get_slot_quantity(quantity_index)
            for quantity_index, name in enumerate(QUANTITY_COLUMNS)
        },
    }
    weeks = (
        blocks.withColumn("slot", F.explode(F.lit(list(range(len(slots))))))
        .filter(include_slot)
        .withColumns(values)
    )
    return weeks.drop("block_start", "slot", "filled", *chain(*_SLOT_COLUMNS))
