"""Pre-load validation job that splits landed records into accepted and quarantined records."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandloom.model import DELIVERY_KEY
from demandloom.operators.quality import build_validation_report, with_validation_errors
from demandloom.operators.relational import null_safe_semi_join
from demandloom.sources.lookup import LookupTable
from demandloom.sources.tables import (
    read_or_empty,
    replace_partitions,
    write_empty_partitions,
)

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def validate_feed(feed_df: DataFrame, output_path: str) -> DataFrame:
    """Write each raw record unchanged to the accepted or quarantine directory and return a per-delivery report.

    Both directories are written in a single pass, so each record ends up in exactly one. Revalidating a
    delivery after a correction or with additional files overwrites its previous output in both directories.
    """
    check_id = uuid.uuid4().hex
    partition_cols = ["verdict", *DELIVERY_KEY]
    status = F.when(F.size("faults") > 0, QUARANTINE).otherwise(ACCEPTED)
    validated_df = with_validation_errors(feed_df).withColumns(
        {"verdict": status, "check_id": F.lit(check_id)}
    )
    deliveries = LookupTable(feed_df.select(*DELIVERY_KEY).distinct())

    def read_delivery_output() -> DataFrame:
        output_df = read_or_empty(
            feed_df.sparkSession, output_path, validated_df.schema
        )
        return null_safe_semi_join(
            output_df.filter(deliveries.covers(*DELIVERY_KEY)), deliveries.side
        )

    replace_partitions(validated_df, output_path, partition_cols)
    stale_df = read_delivery_output().filter(~F.col("check_id").eqNullSafe(check_id))
    write_empty_partitions(
        stale_df.select(partition_cols), output_path, validated_df.schema
    )
    return build_validation_report(read_delivery_output())


def get_output_folder(output_path: str, status: str) -> str:
    """Return the accepted or quarantine directory. Both use the landing layout that the load job expects."""
    return f"{output_path}/verdict={status}"
