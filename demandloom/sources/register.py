"""Small keyed metadata tables stored alongside data tables, so jobs can avoid scanning their full history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandloom.operators.relational import null_safe_join
from demandloom.sources.files import exists
from demandloom.sources.lookup import LookupTable
from demandloom.sources.tables import read_table, replace_partitions


class RunRegistry:
    """A single-file metadata table with a few entries per run. ``entries`` is None until the first write.

    Versions alternate between two partitions, so an interrupted update leaves the previous version intact.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ) -> None:
        self._path = path
        self._schema = schema
        self._key = key
        self._version, self.entries = 0, None
        if exists(spark, path):
            versions = LookupTable(
                read_table(spark, path, StructType(list(schema)).add("version", "long"))
            )
            if not versions.is_empty:
                self._version = versions.values("version")[-1]
                self.entries = versions.rows.filter(
                    F.col("version") == self._version
                ).drop("version")

    def update(self, changes: LookupTable, initial: DataFrame | None = None) -> None:
        """Upsert ``changes``, replacing all entries with matching keys. A new registry is seeded from ``initial``."""
        merged_df = changes.rows.select(self._schema.names)
        existing_df = initial if self.entries is None else self.entries
        if existing_df is not None:
            unchanged_df = null_safe_join(
                existing_df, changes.side.select(*self._key), self._key, "left_anti"
            )
            merged_df = LookupTable(merged_df.unionByName(unchanged_df)).rows
        version = self._version + 1
        versioned_df = merged_df.withColumns(
            {"version": F.lit(version).cast("long"), "slot": F.lit(version % 2)}
        )
        replace_partitions(versioned_df.coalesce(1), self._path, ["slot"])
        self._version, self.entries = version, merged_df
