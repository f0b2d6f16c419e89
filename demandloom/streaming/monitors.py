"""Streaming monitors for the raw feed. ``feed`` is a stream of raw records, as returned by ``stream_feed``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandloom.functions.dates import utc_date
from demandloom.functions.keys import all_not_null, content_digest
from demandloom.functions.parsing import parse_date
from demandloom.model import (
    CARRIER_ID_COLUMN,
    CARRIER_SCHEMA,
    DELIVERY_KEY,
    FEED_SCHEMA,
    RUN_KEY,
)
from demandloom.operators.feed import aggregate_week_sums, clean_feed, with_week_sums
from demandloom.sources.lookup import LookupTable
from demandloom.sources.tables import empty_table, replace_partitions
from demandloom.streaming.batch_log import BatchLog
from demandloom.streaming.runner import StreamConfig

# A record is on time if it arrives no later than the day after its run.
MAX_PUNCTUAL_DELAY = 1


def start_new_carriers(
    feed: DataFrame, known_carriers: DataFrame, target: str, schedule: StreamConfig
) -> StreamingQuery:
    """Append each carrier missing from ``known_carriers`` to ``target`` once, when it first appears in the feed.

    Stateful deduplication emits each ID only once, so most batches are empty and never read ``known_carriers``.
    The others look up their few IDs in it without shuffling it.
    """

    def write_new_carriers(batch_df: DataFrame, batch_id: int) -> None:
        first_seen = batch_df.persist()
        try:
            # count() also forces every partition to commit its state, which a partial read would not.
            if first_seen.count():
                carrier_ids = LookupTable(first_seen.select(CARRIER_ID_COLUMN))
                known_ids = known_carriers.select(CARRIER_ID_COLUMN).join(
                    carrier_ids.side, CARRIER_ID_COLUMN, "left_semi"
                )
                new_carriers = first_seen.join(
                    known_ids, CARRIER_ID_COLUMN, "left_anti"
                )
                replace_partitions(
                    new_carriers.withColumn("batch_id", F.lit(batch_id)),
                    target,
                    ["batch_id"],
                )
        finally:
            first_seen.unpersist()

    carriers = (
        clean_feed(feed)
        .select(CARRIER_SCHEMA.names)
        .dropDuplicates([CARRIER_ID_COLUMN])
    )
    return schedule.start(
        feed.sparkSession, carriers.writeStream.foreachBatch(write_new_carriers)
    )


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation of the feed, grouped by ``key``.

    The aggregate is kept in Spark's state store. Each batch writes its updated rows to a ``BatchLog``.
    """

    aggregate: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]

    def start(
        self, feed: DataFrame, target: str, schedule: StreamConfig
    ) -> StreamingQuery:
        """Start the query that writes aggregate updates to ``target``."""
        updates = self.aggregate(feed)
        writer = updates.writeStream.outputMode("update").foreachBatch(
            BatchLog(target, updates.schema, self.key).write
        )
        return schedule.start(feed.sparkSession, writer)

    def read(self, spark: SparkSession, target: str) -> DataFrame:
        """Return the aggregate as of the last batch written to ``target``."""
        schema = self.aggregate(empty_table(spark, FEED_SCHEMA)).schema
        return BatchLog(target, schema, self.key).read(spark).drop("batch_id")


def _aggregate_weekly_demand(feed: DataFrame) -> DataFrame:
    records = clean_feed(feed.withColumn("content", content_digest())).filter(
        all_not_null(*RUN_KEY, "startdatum")
    )
    week_sums = with_week_sums(
        records.select("content", *DELIVERY_KEY, *RUN_KEY, "startdatum", "mengen")
    )
    return aggregate_week_sums(
        week_sums.dropDuplicates(["content"]), [*DELIVERY_KEY, *RUN_KEY]
    )


def _aggregate_delivery_delays(feed: DataFrame) -> DataFrame:
    run_day = utc_date("laufdatum_ts")
    delay_days = F.datediff(parse_date("landed", "yyyy-MM-dd"), run_day)
    with_delivery_date = clean_feed(feed).withColumn(
        "landed", F.format_string("%04d-%02d-%02d", *DELIVERY_KEY)
    )
    records = with_delivery_date.select(
        run_day.alias("run_day"), "rechnung", "werk", delay_days.alias("delay")
    )
    return records.groupBy("run_day", "rechnung", "werk").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("delay") > MAX_PUNCTUAL_DELAY).alias("late_records"),
        F.max("delay").alias("max_delay_days"),
    )


# Weekly demand per delivery and run, with records deduplicated across batches.
WEEKLY_DEMAND = Monitor(_aggregate_weekly_demand, (*DELIVERY_KEY, *RUN_KEY, "iso_week"))
# Record counts and delivery delays for each day's runs.
DELIVERY_DELAYS = Monitor(_aggregate_delivery_delays, ("run_day", "rechnung", "werk"))
