"""A keyed table that a stream upserts into, one micro-batch at a time."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandloom.operators.relational import keep_first_per_key
from demandloom.sources.tables import read_or_empty, replace_partitions

BATCHES_PER_SUMMARY = 16


@dataclass(frozen=True)
class BatchLog:
    """A changelog in which each batch writes only its changed rows. A retried batch overwrites its own partition.

    Every ``BATCHES_PER_SUMMARY``-th batch compacts the log by writing the latest row for every key. Partitions
    are reused as a ring buffer once a compaction has superseded them, so their number stays bounded.
    """

    path: str
    schema: StructType
    key: Sequence[str]

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch, compacting the log when due."""
        rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if (batch_id + 1) % BATCHES_PER_SUMMARY == 0:
            rows = self._newest(
                rows.unionByName(self._earlier(rows.sparkSession, batch_id))
            )
        replace_partitions(
            rows.withColumn("slot", F.lit(_get_batch_slot(batch_id))),
            self.path,
            ["slot"],
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key, with the ``batch_id`` that last updated it."""
        return self._newest(self._stored(spark).drop("slot"))

    def before(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Return the latest rows for ``keys`` before this batch, ignoring output from its interrupted attempts."""
        return self._newest(
            self._earlier(keys.sparkSession, batch_id).join(
                keys, list(self.key), "left_semi"
            )
        )

    def _earlier(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return (
            self._stored(spark)
            .filter(F.col("slot") != _get_batch_slot(batch_id))
            .drop("slot")
        )

    def _stored(self, spark: SparkSession) -> DataFrame:
        schema = (
            StructType(list(self.schema)).add("batch_id", "long").add("slot", "long")
        )
        return read_or_empty(spark, self.path, schema)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return keep_first_per_key(rows, self.key, ["batch_id DESC"])


def _get_batch_slot(batch_id: int) -> int:
    return batch_id % (2 * BATCHES_PER_SUMMARY)
