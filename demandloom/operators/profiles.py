"""Cluster items by their planned demand profile. ``plan`` is a store with one run per plant."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandloom.model import HORIZON_DAYS
from demandloom.operators.revisions import item_weeks
from demandloom.sources.lookup import LookupTable
from demandloom.sources.store import Store
from demandloom.sources.tables import materialize

PROFILE_WEEKS = HORIZON_DAYS // 7


def build_demand_profiles(plan: Store) -> DataFrame:
    """Build a ``profile`` for each item with demand: the cumulative share due by the end of each week."""
    weekly_demand = materialize(item_weeks(plan), "item-weeks")
    week_no = F.row_number().over(Window.partitionBy("werk").orderBy("week_start"))
    week_numbers = LookupTable(
        weekly_demand.select("werk", "week_start")
        .distinct()
        .withColumn("week_no", week_no)
    )
    cumulative_sums = [
        F.expr(f"sum(zp8) FILTER (WHERE week_no <= {week})")
        for week in range(1, PROFILE_WEEKS + 1)
    ]
    item_totals = (
        weekly_demand.filter(F.col("zp8") > 0)
        .join(week_numbers.side, ["werk", "week_start"])
        .groupBy("werk", "item_id")
        .agg(F.sum("zp8").alias("total_zp8"), F.array(cumulative_sums).alias("due_by"))
    )
    profile = F.transform(
        "due_by",
        lambda cumulative_sum: F.zeroifnull(cumulative_sum) / F.col("total_zp8"),
    )
    return item_totals.select("werk", "item_id", "total_zp8", profile.alias("profile"))


def cluster_demand_profiles(plan: Store, clusters: int = 5, seed: int = 1) -> DataFrame:
    """Cluster the profiles of all plants with k-means.

    Clusters are numbered from earliest to latest demand: 0 is phasing out, the last is ramping up.
    """
    profiles = materialize(build_demand_profiles(plan), "profiles")
    if profiles.isEmpty():
        return profiles.select(
            "werk", "item_id", "total_zp8", F.lit(0).alias("cluster_no")
        )
    features = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # The default solver fails if there are fewer distinct profiles than clusters.
    kmeans_model = KMeans(
        predictionCol="centre", k=clusters, maxIter=50, seed=seed, solver="row"
    ).fit(features)
    centroid_sums = [centroid.sum() for centroid in kmeans_model.clusterCenters()]
    sorted_cluster_ids = sorted(
        range(len(centroid_sums)), key=lambda cluster_id: -centroid_sums[cluster_id]
    )
    cluster_no = (
        F.array_position(F.lit(sorted_cluster_ids), F.col("centre")).cast("int") - 1
    )
    return kmeans_model.transform(features).select(
        "werk", "item_id", "total_zp8", cluster_no.alias("cluster_no")
    )
