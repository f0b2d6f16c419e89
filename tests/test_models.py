"""Tests for forecasting, clustering and anomaly detection, using synthetic patterns and held-out runs."""

import math
from random import Random

import numpy as np
import pytest

from demandloom.operators import anomalies, profiles
from demandloom.operators.selection import get_current_plan
from demandloom.sources.snapshot import Snapshot
from tests.building import MONDAY, StoreRows, run_time
from tests.comparing import collect_spark_rows, collect_sorted_tuples

RUN_OFFSETS = range(0, 42, 7)


def compute_forecast_error(rows, column):
    def log_scale(quantity):
        return math.log1p(max(quantity, 0))

    return math.sqrt(
        sum(
            min(1, abs(log_scale(row[column]) - log_scale(row["zp8_now"]))) ** 2
            for row in rows
        )
        / len(rows)
    )


def generate_noisy_runs(adjust_quantity=lambda article, run, week, zp8: zp8):
    """Generate runs for 20 items whose weekly quantities vary by up to 10% around a per-item baseline."""
    rng, rows = Random(7), StoreRows()
    for article in range(20):
        for run in RUN_OFFSETS:
            weekly_zp8 = {
                week: round(100 * (article + 1) * rng.uniform(0.9, 1.1))
                for week in range(6, 14)
            }
            rows.add(
                f"A{article}",
                run,
                {
                    7 * week: adjust_quantity(article, run, week, zp8)
                    for week, zp8 in weekly_zp8.items()
                },
            )
    for run in RUN_OFFSETS:
        rows.add("ODD", run, {42: None, 49: -3, None: 5})
    return rows.add("ONE RUN", 0, {0: 1}, werk="31")


def test_flags_injected_anomalies_but_not_level_shifts(spark):
    # These anomalies are synthetic.
    def inject_anomalies(article, run, week, zp8):
        factors = {
            (1, 14): 10,
            (2, RUN_OFFSETS[-1]): 0,
            (3, RUN_OFFSETS[-1]): 1000 if week == 9 else 1,
        }
        return zp8 * (
            4 if article == 4 and run >= 21 else factors.get((article, run), 1)
        )

    flagged_df = anomalies.detect_anomalous_revisions(
        generate_noisy_runs(inject_anomalies).store(spark)
    )
    assert collect_sorted_tuples(
        flagged_df, "item_id", "laufdatum_ts", "pattern", "undone"
    ) == [
        ("07|01|A1", run_time(14), "scaled", True),
        ("07|01|A2", run_time(RUN_OFFSETS[-1]), "zeroed", None),
        ("07|01|A3", run_time(RUN_OFFSETS[-1]), "spike", None),
    ]


def test_flags_item_missing_from_one_run_but_not_discontinued_item(spark):
    def should_drop(header):
        run = (header["startdatum"] - MONDAY).days
        return (header["sachnr_karte"], run) == ("A1", 14) or (
            header["sachnr_karte"] == "A2" and run >= 21
        )

    rows = generate_noisy_runs()
    rows.runs = [header for header in rows.runs if not should_drop(header)]
    flagged_df = anomalies.detect_anomalous_revisions(rows.store(spark))
    assert collect_sorted_tuples(flagged_df, "item_id", "laufdatum_ts", "pattern") == [
        ("07|01|A1", run_time(14), "missing")
    ]
    assert collect_sorted_tuples(flagged_df, "zp8_now", "undone") == [(0, True)]


def test_clustering_recovers_synthetic_profiles_ordered_by_demand_timing(spark):
    shapes = {
        "ENDING": lambda week: week < 8,
        "STEADY": lambda week: 1,
        "STARTING": lambda week: week > 22,
    }
    rng = Random(9)
    rows = StoreRows().add("NONE", 0, {0: -5, 7: None, None: 9})
    for name, shape in shapes.items():
        for scale in range(1, 9):
            rows.add(
                f"{name}{scale}",
                0,
                {
                    7 * week: shape(week) * scale * rng.randint(8, 12)
                    for week in range(31)
                },
            )
    assignments = collect_sorted_tuples(
        profiles.cluster_demand_profiles(rows.store(spark), clusters=3),
        "item_id",
        "cluster_no",
    )
    assert {(item_id[6:-1], cluster_no) for item_id, cluster_no in assignments} == {
        ("ENDING", 0),
        ("STEADY", 1),
        ("STARTING", 2),
    }


def test_clustering_handles_fewer_items_than_clusters(spark):
    plan = StoreRows().add("A", 0, {0: 4}).store(spark)
    assert collect_sorted_tuples(profiles.cluster_demand_profiles(plan)) == [
        ("07", "07|01|A", 4, 0)
    ]


def test_sample_clusters_are_compact_and_converged(spark, samples):
    plan = get_current_plan(Snapshot(spark, str(samples / "sf0.1")).store())
    profiles_df = profiles.build_demand_profiles(plan).drop("total_zp8")
    rows = collect_spark_rows(
        profiles.cluster_demand_profiles(plan).join(profiles_df, ["werk", "item_id"])
    )
    points = np.array([row["profile"] for row in rows])
    labels = np.array([row["cluster_no"] for row in rows])
    centroids = np.array(
        [points[labels == cluster_no].mean(axis=0) for cluster_no in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
