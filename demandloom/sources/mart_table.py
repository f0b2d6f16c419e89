"""Storage for the weekly mart and similar tables, partitioned by plant and main run."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandloom.functions.dates import is_timestamp_in
from demandloom.model import MAIN_RUN_KEY, MART_SCHEMA
from demandloom.sources.files import exists
from demandloom.sources.lookup import LookupTable
from demandloom.sources.register import RunRegistry
from demandloom.sources.tables import (
    repartition_for_write,
    read_or_empty,
    replace_partitions,
    write_empty_partitions,
)

_BEGUN = "begun"
_LOADED = "loaded"
_EMPTY = "empty"
_RUN_LIST = (
    StructType([MART_SCHEMA[name] for name in MAIN_RUN_KEY])
    .add("state", "string")
    .add("edition", "string")
)


@dataclass(frozen=True)
class MartTable:
    """A table whose loads are committed atomically.

    Spark commits partitions one at a time, so a failure can leave a newer run without an older one, or a partial run
    on an object store. A hidden registry therefore marks a load's runs as begun before the write and as loaded after.
    Runs still marked as begun are treated as not loaded and are rebuilt on restart. Jobs select their runs from
    the registry without scanning the table's data files.
    """

    spark: SparkSession
    path: str
    schema: StructType = MART_SCHEMA

    def read(self) -> DataFrame:
        """Read the rows of all committed loads. A missing table reads as empty; an unreadable one raises."""
        stored_df = self._stored_rows().drop("load_id")
        entries_df = self._run_list().entries
        if entries_df is None:
            return stored_df
        uncommitted_runs = LookupTable(entries_df.filter(F.col("state") == _BEGUN))
        return stored_df.join(
            uncommitted_runs.side, list(MAIN_RUN_KEY), "left_anti"
        ).selectExpr(*self.schema.names)

    def runs(self, with_unfinished: bool = False) -> DataFrame:
        """Return the plant and timestamp of each non-empty run, optionally including uncommitted runs."""
        return self._listed(
            *([_LOADED, _BEGUN] if with_unfinished else [_LOADED])
        ).select(*MAIN_RUN_KEY)

    def editions(self) -> DataFrame:
        """Return the key of each committed run, empty or not, and its ``edition``, a version that changes on rebuild."""
        return self._listed(_LOADED, _EMPTY).drop("state")

    def replace_runs(
        self, runs: LookupTable, rows: DataFrame, gathered: bool = False
    ) -> None:
        """Overwrite the partitions of the given main ``runs`` with ``rows``, leaving other runs untouched.

        If ``runs`` comes from the upstream table's :meth:`editions`, those editions are propagated to this table.
        Set ``gathered`` to skip the shuffle when ``rows`` is already partitioned by run.
        """
        load_id = uuid.uuid4().hex
        registry = self._run_list()
        is_new_table = not exists(self.spark, self.path)
        edition = F.col("edition") if "edition" in runs.rows.columns else F.lit(load_id)
        started_runs_df = runs.rows.select(
            *MAIN_RUN_KEY, F.lit(_BEGUN).alias("state"), edition.alias("edition")
        )
        registry.update(
            LookupTable(started_runs_df),
            (
                self._found_runs()
                if registry.entries is None and not is_new_table
                else None
            ),
        )

        partitioned_df = rows if gathered else repartition_for_write(rows, MAIN_RUN_KEY)
        replace_partitions(
            partitioned_df.withColumn("load_id", F.lit(load_id)),
            self.path,
            MAIN_RUN_KEY,
        )
        stored_df = self._stored_rows().filter(
            is_timestamp_in("laufdatum_ts", runs.values("laufdatum_ts"))
        )
        freshness_df = stored_df.groupBy(*MAIN_RUN_KEY).agg(
            F.bool_or(F.col("load_id").eqNullSafe(load_id)).alias("is_fresh")
        )
        state = F.when(F.col("is_fresh"), _LOADED).otherwise(_EMPTY)
        completed_runs = LookupTable(
            started_runs_df.join(freshness_df, list(MAIN_RUN_KEY), "left").withColumn(
                "state", state
            )
        )
        if False in completed_runs.values("is_fresh"):
            write_empty_partitions(
                completed_runs.rows.filter("NOT is_fresh").select(*MAIN_RUN_KEY),
                self.path,
                stored_df.schema,
            )
        registry.update(completed_runs)

    def _run_list(self) -> RunRegistry:
        return RunRegistry(
            self.spark, f"{self.path}/_loads/runs", _RUN_LIST, MAIN_RUN_KEY
        )

    def _listed(self, *states: str) -> DataFrame:
        entries_df = self._run_list().entries
        return (self._found_runs() if entries_df is None else entries_df).filter(
            F.col("state").isin(*states)
        )

    def _found_runs(self) -> DataFrame:
        """Infer registry entries by scanning a table that was written without a registry."""
        runs_df = self._stored_rows().select(*MAIN_RUN_KEY).distinct()
        return runs_df.withColumns({"state": F.lit(_LOADED), "edition": F.lit("")})

    def _stored_rows(self) -> DataFrame:
        # Partition paths do not distinguish empty strings from null, and a run's plant is never null.
        df = read_or_empty(
            self.spark,
            self.path,
            StructType(list(self.schema)).add("load_id", "string"),
        )
        return df.withColumn("werk", F.coalesce("werk", F.lit("")))
