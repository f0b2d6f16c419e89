"""Streaming version of the mart job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandloom.jobs.mart import build_runs
from demandloom.model import (
    CARRIER_SCHEMA,
    MAIN_RUN_KEY,
    QUANTITY_SCHEMA,
    RUN_KEY,
    RUN_SCHEMA,
)
from demandloom.operators.mart import get_mart_source_runs
from demandloom.operators.runs import find_comparison_runs, clean_run_keys
from demandloom.sources.landing import with_source_metadata
from demandloom.sources.lookup import LookupTable
from demandloom.sources.mart_table import MartTable
from demandloom.sources.store import Store, StorePaths
from demandloom.sources.tables import read_table
from demandloom.streaming.batch_log import BatchLog
from demandloom.streaming.runner import StreamConfig, stream_headers


def start_refresh(
    spark: SparkSession,
    headers_path: str,
    paths: StorePaths,
    mart_path: str,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Start refreshing the mart from run headers under ``headers_path``. Runs may be out of order or span batches.

    Each batch rebuilds only the affected main runs: those with headers in the batch, and those that are compared
    with a run in the batch. A run is read from its logged files that still exist, so ``headers_path`` may point
    to the run table itself, where a new delivery overwrites a run's files. Carriers and quantities are read
    from ``paths`` and must be written before their headers arrive.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        arrivals = clean_run_keys(batch_df).select(*RUN_KEY, "file").distinct()
        batch_log = BatchLog(
            f"{schedule.checkpoint}/arrivals", arrivals.schema, arrivals.columns
        )
        batch_log.write(arrivals, batch_id)
        run_files = LookupTable(batch_log.read(session)).rows
        affected_runs = LookupTable(
            _find_affected_runs(
                run_files, run_files.filter(F.col("batch_id") == batch_id)
            )
        ).rows
        source_files = LookupTable(
            run_files.join(
                get_mart_source_runs(affected_runs), list(RUN_KEY), "left_semi"
            )
        ).values("file")
        store = Store(
            read_table(session, paths.carriers, CARRIER_SCHEMA),
            read_table(session, headers_path, RUN_SCHEMA).filter(
                F.col("_metadata.file_path").isin(source_files)
            ),
            read_table(session, paths.quantities, QUANTITY_SCHEMA),
            paths.folders_name_times,
        )
        build_runs(store, MartTable(session, mart_path), affected_runs)

    header_stream = with_source_metadata(stream_headers(spark, headers_path))
    return schedule.start(
        spark, header_stream.writeStream.foreachBatch(process_batch), keeps_state=False
    )


def _find_affected_runs(runs: DataFrame, batch_runs: DataFrame) -> DataFrame:
    comparisons = find_comparison_runs(runs)
    updated_sources = get_mart_source_runs(comparisons).join(
        batch_runs, list(RUN_KEY), "left_semi"
    )
    return comparisons.join(
        updated_sources.select("werk", F.col("target_ts").alias("laufdatum_ts")),
        list(MAIN_RUN_KEY),
        "left_semi",
    )
