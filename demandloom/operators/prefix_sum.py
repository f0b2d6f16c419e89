"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandloom.sources.tables import materialize


def with_prefix_sum(
    df: DataFrame,
    group_key: Sequence[str],
    order_by: Sequence[Column],
    value_column: str,
) -> DataFrame:
    """Add each group's exclusive prefix sum (``sum_before``) and total (``group_sum``) of ``value_column``.

    A plain window would process each group in a single task. Instead, rows are range-partitioned, and
    each partition adds the totals of the preceding partitions to its local prefix sum. Range boundaries
    are sampled, so the partitioned rows are materialized to ensure both passes see the same partitions.
    Group columns must not be null, and the ordering must have no ties.
    """
    range_partitioned = df.repartitionByRange(*group_key, *order_by)
    materialized = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id()), "prefix-sum"
    )
    partition_key = [*group_key, "_slice"]

    group_window = Window.partitionBy(*group_key)
    preceding_partitions = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        materialized.groupBy(partition_key)
        .agg(F.sum(value_column).alias(value_column))
        .select(
            *partition_key,
            F.zeroifnull(F.sum(value_column).over(preceding_partitions)).alias(
                "_offset"
            ),
            F.sum(value_column).over(group_window).alias("group_sum"),
        )
    )

    preceding_rows = (
        Window.partitionBy(partition_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = F.col("_offset") + F.zeroifnull(
        F.sum(value_column).over(preceding_rows)
    )
    return (
        materialized.join(offsets, partition_key)
        .withColumn("sum_before", prefix_sum)
        .drop("_slice", "_offset")
    )
