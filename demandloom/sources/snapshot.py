"""Snapshots: directories containing an unpartitioned Parquet export, ``<table>.parquet``, of every input.

Reports read a snapshot in place. Jobs that write run against a copy: the tables they need are
restored, row for row, to their production layout in shared storage, so the snapshot itself is
never modified.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandloom import model
from demandloom.session import run_concurrently, required_settings
from demandloom.sources.files import list_directory, create_temp_dir
from demandloom.sources.store import STORE_TABLES, Store, StorePaths
from demandloom.sources.tables import (
    append_rows,
    repartition_if_fragmented,
    read_or_empty,
    read_table,
    write_settings,
)

SCHEMAS = {
    "demand_feed": model.FEED_SCHEMA,
    "stored_carriers": model.CARRIER_SCHEMA,
    "stored_runs": model.RUN_SCHEMA,
    "stored_quantities": model.QUANTITY_SCHEMA,
    "mart_progress": model.PROGRESS_SCHEMA,
    "factory_calendar": model.LINE_SCHEMA,
    "plant_reference": model.LINE_SCHEMA,
    "stocktake_dates": model.STOCKTAKE_SCHEMA,
}

_PARTITION_COLUMNS: dict[str, Sequence[str]] = {
    "demand_feed": model.DELIVERY_KEY,
    "stored_runs": model.PARTITION_COLUMNS,
    "stored_quantities": model.PARTITION_COLUMNS,
}

# A copy task may have to sort its entire input, and a 4 MB split holds over a million daily rows.
# The session's split size must be overridden: Spark packs larger tasks with files from across the
# table, so even a sorted export would be treated as fragmented and trigger a full shuffle.
_COPY_SETTINGS = {"spark.sql.files.maxPartitionBytes": "4m"}


@dataclass(frozen=True)
class Snapshot:
    """A directory containing the tables listed in ``SCHEMAS``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return a table's path, which may be a single file or a directory."""
        return f"{self.folder}/{table}.parquet"

    def pattern(self, table: str) -> str:
        """Return a glob for a table. Streaming sources reject a single file path but accept a glob that matches it."""
        return self.path(f"{{{table}}}")

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self.path(table), SCHEMAS[table])

    def store_paths(self) -> StorePaths:
        """Return the paths of the three stored tables, for read-only use."""
        return StorePaths(*map(self.path, STORE_TABLES))

    def store(self) -> Store:
        """Read the three stored tables."""
        return self.store_paths().read(self.spark)

    def progress(self) -> DataFrame:
        """Read the runs that were in the mart at snapshot time. The result is empty if there was no mart."""
        return read_or_empty(
            self.spark, self.path("mart_progress"), model.PROGRESS_SCHEMA
        )

    def restore(self, *tables: str, only: Column | None = None) -> list[str]:
        """Copy tables, optionally filtered by ``only``, into their production layout and return the temporary paths."""
        root, only = create_temp_dir(self.spark, "restored"), (
            F.lit(True) if only is None else only
        )
        with required_settings(self.spark, _COPY_SETTINGS), write_settings(self.spark):
            return run_concurrently(
                self.spark,
                *[partial(self._restore, table, root, only) for table in tables],
            )

    def restore_for_load(self) -> tuple[str, StorePaths]:
        """Restore the full feed and the three stored tables, and return the landing path and store paths."""
        landing_path, *table_paths = self.restore("demand_feed", *STORE_TABLES)
        return landing_path, StorePaths(*table_paths)

    def restore_text(self, table: str) -> str:
        """Write a table of raw lines as UTF-8 text files and return their directory."""
        path = f"{create_temp_dir(self.spark, 'restored')}/{table}"
        self.read(table).write.text(path)
        return path

    def is_partitioned(self, table: str) -> bool:
        """Return whether a table already has its production partitioning, as in a store written by the load job."""
        return any(
            name.startswith(f"{_PARTITION_COLUMNS[table][0]}=")
            for name in list_directory(self.spark, self.path(table))
        )

    def _restore(self, table: str, root: str, only: Column) -> str:
        # A snapshot taken before the first load does not contain the stored tables.
        read_fn = read_or_empty if table in STORE_TABLES else read_table
        df = read_fn(self.spark, self.path(table), SCHEMAS[table]).filter(only)
        partition_columns = _PARTITION_COLUMNS.get(table, ())
        path = f"{root}/{table}"
        append_rows(
            (
                repartition_if_fragmented(df, partition_columns)
                if partition_columns
                else df
            ),
            path,
            partition_columns,
        )
        return path
