"""Load manifest that tracks the run and source delivery of each partition in the run and quantity tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandloom.model import DELIVERY_KEY, FEED_SCHEMA, PARTITION_COLUMNS, RUN_SCHEMA
from demandloom.operators.relational import null_safe_join
from demandloom.sources.lookup import LookupTable
from demandloom.sources.register import RunRegistry
from demandloom.sources.tables import read_or_empty

_RUN_PARTITION_SCHEMA = StructType(
    [RUN_SCHEMA[name] for name in (*PARTITION_COLUMNS, "laufdatum_ts")]
)
_SCHEMA = StructType(
    [*_RUN_PARTITION_SCHEMA, *[FEED_SCHEMA[name] for name in DELIVERY_KEY]]
).add("has_headers", "boolean")


def partition_name() -> Column:
    """Build a null-safe string identifier for a row's partition. Filtering on it allows partition pruning."""
    return F.to_json(F.struct(*PARTITION_COLUMNS))


class LoadManifest:
    """One entry per partition and run time, stored in a hidden directory of the run table and written last by each load.

    An externally created store has no manifest until its first load, which backfills entries with a null delivery.
    """

    def __init__(self, spark: SparkSession, runs: str, quantities: str) -> None:
        self._spark = spark
        self._runs = runs
        self._quantities = quantities
        self._register = RunRegistry(
            spark, f"{runs}/_ledger/partitions", _SCHEMA, PARTITION_COLUMNS
        )

    def entries(self) -> DataFrame | None:
        """Return the manifest entries, or None if the store has no manifest."""
        return self._register.entries

    def entries_or_scan(self, replaced: Sequence[str] = ()) -> DataFrame:
        """Return the manifest entries, falling back to a table scan that leaves the delivery columns null.

        The scan skips the ``replaced`` partitions (:func:`partition_name` values), which the caller must record.
        """
        if self.entries() is not None:
            return self.entries()
        headers_df, quantities_df = (
            read_or_empty(self._spark, path, _RUN_PARTITION_SCHEMA).withColumn(
                "is_header", F.lit(is_header)
            )
            for path, is_header in ((self._runs, True), (self._quantities, False))
        )
        retained_df = headers_df.union(quantities_df).filter(
            ~partition_name().isin(*replaced)
        )
        partitions_df = retained_df.groupBy(_RUN_PARTITION_SCHEMA.names).agg(
            F.bool_or("is_header").alias("has_headers")
        )
        return LookupTable(
            partitions_df.withColumns(
                dict.fromkeys(DELIVERY_KEY, F.lit(None).cast("int"))
            )
        ).rows

    def without_outdated(self, deliveries_df: DataFrame) -> DataFrame:
        """Drop rows whose partition was already loaded from a later delivery."""
        if self.entries() is None:
            return deliveries_df
        loaded_df = (
            self.entries()
            .dropna(subset=list(DELIVERY_KEY))
            .select(*PARTITION_COLUMNS, F.struct(*DELIVERY_KEY).alias("held"))
        )
        joined_df = null_safe_join(deliveries_df, loaded_df, PARTITION_COLUMNS, "left")
        return joined_df.filter(
            F.col("held").isNull() | (F.struct(*DELIVERY_KEY) >= F.col("held"))
        ).drop("held")

    def record(self, deliveries_df: DataFrame, before: DataFrame) -> None:
        """Upsert entries for fully written partitions. ``before`` is an earlier :meth:`entries_or_scan` result."""
        entries_df = deliveries_df.select(
            *_RUN_PARTITION_SCHEMA.names,
            *DELIVERY_KEY,
            F.lit(True).alias("has_headers"),
        ).distinct()
        self._register.update(LookupTable(entries_df), before)
