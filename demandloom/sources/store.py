"""The three stored tables written by the load job and read by all downstream jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from demandloom.model import CARRIER_SCHEMA, QUANTITY_SCHEMA, RUN_SCHEMA
from demandloom.sources.ledger import LoadManifest
from demandloom.sources.tables import read_table

STORE_TABLES = ("stored_carriers", "stored_runs", "stored_quantities")


@dataclass(frozen=True)
class Store:
    """Carriers, run headers (one per carrier and run) and quantities (one per header and day).

    Runs are selected by partition pruning if ``folders`` holds the entries of the store's ``LoadManifest``.
    Otherwise, ``folders_name_times`` declares that ``laufdatum_ts`` always matches the ``laufdatum``
    partition value, which is true of every row written by the load job.
    """

    carriers: DataFrame
    runs: DataFrame
    quantities: DataFrame
    folders_name_times: bool = False
    folders: DataFrame | None = None

    @property
    def run_names(self) -> DataFrame:
        """Rows identifying every run with a header, from the small manifest if available, else from the run table."""
        return self.runs if self.folders is None else self.folders.filter("has_headers")


@dataclass(frozen=True)
class StorePaths:
    """Paths of the three stored tables."""

    carriers: str
    runs: str
    quantities: str
    folders_name_times: bool = False

    @classmethod
    def under(cls, root: str) -> StorePaths:
        """Build paths for the load job's layout: one directory per table under ``root``, named as in a snapshot."""
        return cls(
            *[f"{root}/{table}.parquet" for table in STORE_TABLES],
            folders_name_times=True,
        )

    def read(self, spark: SparkSession) -> Store:
        """Read the tables with their declared schemas."""
        return Store(
            read_table(spark, self.carriers, CARRIER_SCHEMA),
            read_table(spark, self.runs, RUN_SCHEMA),
            read_table(spark, self.quantities, QUANTITY_SCHEMA),
            self.folders_name_times,
            self.ledger(spark).entries(),
        )

    def ledger(self, spark: SparkSession) -> LoadManifest:
        """Return the load manifest that tracks the store's partitions."""
        return LoadManifest(spark, self.runs, self.quantities)
