"""Streaming view of the change in each item's total demand between its two latest main runs.

Runs older than the latest two are never needed again, and neither are superseded deliveries. The state is
therefore bounded to one row per item, holding two runs, regardless of how long the feed has been running.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from demandloom.functions.keys import all_not_null, item_id
from demandloom.functions.measures import total
from demandloom.model import DELIVERY_KEY, FEED_SCHEMA, RUN_SCHEMA
from demandloom.operators.feed import clean_feed, unpack_days_for_aggregation
from demandloom.operators.runs import is_main_run
from demandloom.streaming.batch_log import BatchLog
from demandloom.streaming.runner import StreamConfig

# A version is an item's total for one run and delivery. Versions sort by run, then by delivery.
_VERSION = StructType(
    [RUN_SCHEMA["laufdatum_ts"], *[FEED_SCHEMA[name] for name in DELIVERY_KEY]]
).add("zp8", "long")
_VERSION_KEY = ("item_id", "laufdatum_ts", *DELIVERY_KEY)


def start(feed: DataFrame, target: str, schedule: StreamConfig) -> StreamingQuery:
    """Start updating ``target`` from a stream of raw records. Each batch upserts only the items it contains."""
    batch_log = _create_batch_log(target)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = (
            unpack_days_for_aggregation(batch_df)
            .groupBy(*_VERSION_KEY)
            .agg(total("menge_zp8").alias("zp8"))
            .persist()
        )
        try:
            stored_totals = batch_log.before(
                batch_id, batch_totals.select("item_id")
            ).select("item_id", F.inline("runs"))
            batch_log.write(
                _get_latest_two_runs(batch_totals.unionByName(stored_totals)), batch_id
            )
        finally:
            batch_totals.unpersist()

    records = (
        clean_feed(feed)
        .filter(is_main_run() & all_not_null("laufdatum_ts"))
        .withColumn("item_id", item_id())
    )
    packed_quantities = records.select(*_VERSION_KEY, "startdatum", "mengen")
    return schedule.start(
        feed.sparkSession, packed_quantities.writeStream.foreachBatch(upsert_batch)
    )


def read(spark: SparkSession, target: str) -> DataFrame:
    """Return each item's ZP8 demand in its two latest main runs. With one run, ``previous_*`` and ``delta`` are null."""
    latest = F.get("runs", 0)
    previous = F.get("runs", 1)
    items = _create_batch_log(target).read(spark)
    return items.select(
        "item_id",
        latest["laufdatum_ts"].alias("latest_ts"),
        latest["zp8"].alias("latest_zp8"),
        previous["laufdatum_ts"].alias("previous_ts"),
        previous["zp8"].alias("previous_zp8"),
        (latest["zp8"] - previous["zp8"]).alias("delta"),
    )


def _create_batch_log(target: str) -> BatchLog:
    return BatchLog(
        target,
        StructType().add("item_id", "string").add("runs", ArrayType(_VERSION)),
        ["item_id"],
    )


def _get_latest_two_runs(partial_totals: DataFrame) -> DataFrame:
    """Sum the partial totals per version, then keep the latest version of each item's two latest runs."""
    versions = (
        partial_totals.repartition("item_id")
        .groupBy(*_VERSION_KEY)
        .agg(F.sum("zp8").alias("zp8"))
    )
    runs = versions.groupBy("item_id", "laufdatum_ts").agg(
        F.max(F.struct(_VERSION.names)).alias("run")
    )
    return runs.groupBy("item_id").agg(
        F.slice(F.sort_array(F.collect_list("run"), asc=False), 1, 2).alias("runs")
    )
