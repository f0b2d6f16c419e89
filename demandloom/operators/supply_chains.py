"""Transitive closure of each article's plant-to-plant supply graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandloom.functions.keys import all_of
from demandloom.sources.tables import materialize

_CHAIN_KEY = ["sachnr_karte", "from_werk", "to_werk"]


def supply_chains(carriers: DataFrame) -> DataFrame:
    """Return the plants reachable from each plant per article, with the shortest path length in ``hops``.

    Each carrier is an edge from its plant to its customer's plant. Once all paths of up to n hops are
    known, any new shortest path of up to 2n hops is a path of exactly n followed by a known one. The number
    of iterations is therefore logarithmic in the longest path, and each materializes only its new paths.
    """
    is_interplant = F.col("from_werk") != F.col("to_werk")
    endpoints = carriers.select(
        F.trim("sachnr_karte"), F.trim("werk"), F.trim("werk_kunde")
    ).toDF(*_CHAIN_KEY)
    edges = endpoints.filter(
        all_of(F.col(name) != "" for name in _CHAIN_KEY) & is_interplant
    ).distinct()

    known_paths = frontier = materialize(
        edges.withColumn("hops", F.lit(1)), "supply-chains"
    )
    max_hops = 1
    while not frontier.isEmpty():
        prefixes = frontier.select(
            "sachnr_karte", "from_werk", F.col("to_werk").alias("via")
        )
        paths = prefixes.join(
            known_paths.withColumnRenamed("from_werk", "via"), ["sachnr_karte", "via"]
        )
        shortest_paths = (
            paths.filter(is_interplant)
            .groupBy(_CHAIN_KEY)
            .agg((F.min("hops") + max_hops).alias("hops"))
        )
        new_paths = materialize(
            shortest_paths.join(known_paths, _CHAIN_KEY, "left_anti"), "supply-chains"
        )
        known_paths = known_paths.unionByName(new_paths)
        max_hops *= 2
        frontier = new_paths.filter(F.col("hops") == max_hops)
    return known_paths
