"""Lookup tables that are broadcast only if they fit within size limits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandloom.functions.keys import all_of
from demandloom.sources.tables import materialize

MAX_ROWS = 250_000
MAX_BYTES = 16 << 20


class LookupTable:
    """A table that is expected to be small, such as a list of runs or a calendar.

    It is evaluated and measured up front. Within ``MAX_ROWS`` and ``MAX_BYTES`` it is kept on the driver and
    broadcast, which avoids shuffling the large side of a join on skewed, low-cardinality keys. Otherwise it
    is materialized to shared storage and joins fall back to a shuffle, with the same results.
    """

    def __init__(self, rows: DataFrame) -> None:
        head = rows.limit(MAX_ROWS + 1).toArrow()
        self.is_small = head.num_rows <= MAX_ROWS and head.nbytes <= MAX_BYTES
        spark = rows.sparkSession
        self.rows = (
            spark.createDataFrame(head, rows.schema)
            if self.is_small
            else materialize(rows, "lookup")
        )
        self.is_empty = head.num_rows == 0
        self._head = head

    @property
    def side(self) -> DataFrame:
        """The DataFrame to join against, with a broadcast hint if it is small enough."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def values(self, column: str) -> list:
        """Collect the sorted, distinct non-null values of a low-cardinality column (plant, run or delivery)."""
        arrow_table = (
            self._head
            if self.is_small
            else self.rows.select(column).distinct().toArrow()
        )
        return sorted(arrow_table[column].drop_null().unique().to_pylist())

    def covers(self, *join_keys: str) -> Column:
        """Build a pushdown predicate that keeps a superset of the rows matching on ``join_keys``."""
        return all_of(F.col(key).isin(self.values(key)) for key in join_keys)
