"""Anomaly detection that distinguishes data errors from real plan changes.

A *revision* is the change in one item between consecutive main runs of its plant. Its *move* is the root
mean square change in log demand over the weeks that have demand in either run. An item that
disappears and later returns is treated as having zero demand in the first run it is missing from.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from demandloom.functions.measures import log1p_quantity
from demandloom.model import MAIN_RUN_KEY, RUN_ITEM_KEY
from demandloom.operators.revisions import item_weeks
from demandloom.sources.lookup import LookupTable
from demandloom.sources.store import Store
from demandloom.sources.tables import materialize

# Lower bound on moves, so that a change to an otherwise constant item does not get an infinite score.
_MIN_CHANGE = 0.02
# Weight of the plant's typical move in the baseline, as an equivalent number of item revisions.
_PLANT_WEIGHT = 2
# Two plans match if their distance is below this fraction of the revision's move.
_SAME_PLAN_THRESHOLD = 0.5
# Weeks are uniformly scaled if the coefficient of variation of their changes is below this value.
_SIMILARITY_THRESHOLD = 0.5
# A week is a spike if it exceeds this multiple of the item's peak week in the previous run.
_SPIKE_THRESHOLD = 5


def detect_anomalous_revisions(store: Store, threshold: float = 3.0) -> DataFrame:
    """Flag revisions whose move is at least ``threshold`` times the baseline and that look like data errors.

    If a later run exists, a revision is an error only if that run reverts it (``undone``). Otherwise
    its ``pattern`` must indicate an error: all demand ``zeroed``, all weeks uniformly ``scaled`` (e.g. by a
    duplicate record or a wrong unit), or a ``spike``. A revision that corrects an error is not flagged.
    An item absent from a run is flagged as ``missing`` once it reappears; discontinued items are not.
    """
    revisions = materialize(
        _compute_revisions(store).filter(~F.col("is_repair")), "revisions"
    )
    plant_baselines = LookupTable(
        revisions.groupBy("werk").agg(F.avg("log_move").alias("plant_log_move"))
    )

    # Use a leave-one-out mean of the item's revisions, so an error cannot inflate its own baseline.
    item_window = Window.partitionBy("item_id", "werk")
    baseline_log_sum = (
        F.sum("log_move").over(item_window)
        - F.col("log_move")
        + _PLANT_WEIGHT * F.col("plant_log_move")
    )
    usual_move = F.exp(
        baseline_log_sum / (F.count("*").over(item_window) - 1 + _PLANT_WEIGHT)
    )
    return (
        revisions.join(plant_baselines.side, "werk")
        .withColumn("usual_move", usual_move)
        .withColumn("score", F.col("move") / F.col("usual_move"))
        .filter(
            (F.col("score") >= threshold)
            & F.coalesce("undone", F.col("pattern") != "irregular")
        )
        .select(
            *RUN_ITEM_KEY,
            "zp8_before",
            "zp8_now",
            "move",
            "usual_move",
            "score",
            "pattern",
            "undone"
        )
    )


def _fill_missing_runs(weekly_demand: DataFrame, run_window: WindowSpec) -> DataFrame:
    """Add a zero-demand row for each item week that is missing from the plant's next run but reappears later."""
    next_ts = F.lead("laufdatum_ts").over(
        Window.partitionBy("werk").orderBy("laufdatum_ts")
    )
    runs = LookupTable(
        weekly_demand.select(*MAIN_RUN_KEY).distinct().withColumn("next_ts", next_ts)
    )
    is_missing = F.col("is_missing")
    return (
        weekly_demand.join(runs.side, list(MAIN_RUN_KEY))
        .repartition("item_id", "werk")
        .withColumn(
            "skips_a_run", F.lead("laufdatum_ts").over(run_window) > F.col("next_ts")
        )
        .withColumn(
            "is_missing",
            F.explode(F.expr("IF(skips_a_run, array(false, true), array(false))")),
        )
        .withColumn(
            "laufdatum_ts",
            F.when(is_missing, F.col("next_ts")).otherwise(F.col("laufdatum_ts")),
        )
        .withColumn("zp8", F.when(is_missing, 0).otherwise(F.col("zp8")))
    )


def _compute_revisions(store: Store) -> DataFrame:
    run_window = Window.partitionBy("item_id", "werk", "week_start").orderBy(
        "laufdatum_ts"
    )
    weekly_demand = (
        _fill_missing_runs(materialize(item_weeks(store), "item-weeks"), run_window)
        .withColumn("now", log1p_quantity("zp8"))
        .withColumns(
            {
                "zp8_before": F.lag("zp8").over(run_window),
                "before": F.lag("now").over(run_window),
                "two_before": F.lag("now", 2).over(run_window),
                "after": F.lead("now").over(run_window),
            }
        )
        .filter(F.col("before") + F.col("now") > 0)
    )

    def rms_distance(left_col: str, right_col: str) -> Column:
        return F.sqrt(F.avg((F.col(left_col) - F.col(right_col)) ** 2))

    move = rms_distance("now", "before")
    log_change = F.col("now") - F.col("before")
    pattern = (
        F.when(F.bool_or("is_missing"), "missing")
        .when(F.max("zp8") <= 0, "zeroed")
        .when(
            F.stddev_samp(log_change)
            < _SIMILARITY_THRESHOLD * F.abs(F.avg(log_change)),
            "scaled",
        )
        .when(F.max("zp8") > _SPIKE_THRESHOLD * F.max("zp8_before"), "spike")
        .otherwise("irregular")
    )
    had_demand = F.max("zp8_before") > 0
    return weekly_demand.groupBy(*RUN_ITEM_KEY).agg(
        F.sum("zp8_before").alias("zp8_before"),
        F.sum("zp8").alias("zp8_now"),
        move.alias("move"),
        F.log(F.greatest(move, F.lit(_MIN_CHANGE))).alias("log_move"),
        F.when(had_demand, pattern).otherwise("irregular").alias("pattern"),
        (rms_distance("after", "before") < _SAME_PLAN_THRESHOLD * move).alias("undone"),
        (rms_distance("now", "two_before") < _SAME_PLAN_THRESHOLD * move)
        .eqNullSafe(True)
        .alias("is_repair"),
    )
