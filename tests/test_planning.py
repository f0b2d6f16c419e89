"""Tests for the planning operators, using brute-force reference implementations and handwritten cases."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from demandloom.operators import daily_plan, reconciliation, reports, stock
from demandloom.operators.prefix_sum import with_prefix_sum
from demandloom.operators.supply_chains import supply_chains
from tests.building import StoreRows, day, make_df, run_time
from tests.comparing import collect_sorted_tuples


@pytest.fixture(scope="module")
def carriers():
    """Generate carriers for two items, with date gaps and null, negative and very large values."""
    rng = Random(5)
    return [
        {
            "article": rng.choice("AB"),
            "kunde": f"K{customer_no}",
            "zp8": {
                offset: rng.choice([0, 0, 3, 11, -4, None])
                for offset in rng.sample(range(150), 120)
            },
            "mintage": rng.choice([None, -1, 0, 1, 5]),
            "maxtage": rng.choice([7, 70, 2**31 - 1]),
            "minmenge": rng.choice([None, -3, 10, 50]),
        }
        for customer_no in range(8)
    ]


@pytest.fixture(scope="module")
def plan(spark, carriers):
    rows = StoreRows()
    for carrier in carriers:
        rows.add(run=0, **carrier)
    return rows.store(spark)


def test_stock_targets_match_brute_force_sum_over_coverage_window(plan, carriers):
    min_stock, max_stock = Counter(), Counter()
    for carrier in carriers:
        for offset in carrier["zp8"]:
            for target, coverage_days in (
                (min_stock, carrier["mintage"] or 0),
                (max_stock, carrier["maxtage"]),
            ):
                window_demand = [
                    zp8 or 0
                    for other_offset, zp8 in carrier["zp8"].items()
                    if offset < other_offset <= offset + coverage_days
                ]
                target[f"07|01|{carrier['article']}", day(offset)] += sum(window_demand)
    expected = sorted(("07", *key, min_stock[key], max_stock[key]) for key in min_stock)
    assert collect_sorted_tuples(stock.compute_stock_targets(plan)) == expected


def test_calloffs_match_daily_inventory_simulation(plan, carriers):
    expected = []
    for carrier in carriers:
        on_hand = 0
        for offset, zp8 in sorted(carrier["zp8"].items()):
            on_hand -= zp8 or 0
            if on_hand < 0:
                lot_size = max(-on_hand, carrier["minmenge"] or 0)
                on_hand += lot_size
                expected.append(
                    (
                        "07",
                        f"07|01|{carrier['article']}|{carrier['kunde']}|T7A",
                        day(offset),
                        lot_size,
                        on_hand,
                    )
                )
    assert collect_sorted_tuples(stock.compute_minimum_lot_calloffs(plan)) == sorted(
        expected
    )


def test_prefix_sums_continue_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    group_sizes = {"hot": 600, "small": 3}
    rows = [
        (group, position, position % 7)
        for group, size in group_sizes.items()
        for position in range(size)
    ]
    input_df = make_df(
        session, "key string, place int, value long", Random(1).sample(rows, len(rows))
    )
    expected = []
    for group, size in group_sizes.items():
        *prefix_sums, total = accumulate(
            (position % 7 for position in range(size)), initial=0
        )
        expected += [
            (group, position, prefix_sums[position], total) for position in range(size)
        ]
    result_df = with_prefix_sum(input_df, ["key"], [F.asc("place")], "value")
    assert (
        collect_sorted_tuples(result_df, "key", "place", "sum_before", "group_sum")
        == expected
    )


def test_supply_chains_match_breadth_first_search(spark):
    rng = Random(2)
    edges = [("RING", f"P{n}", f"P{(n + 1) % 11}") for n in range(11)]
    edges += [
        (rng.choice("XY"), f"P{rng.randrange(9)}", f"P{rng.randrange(9)}")
        for _ in range(24)
    ]
    expected = set()
    for article, start, _ in edges:
        visited, frontier, hops = {start}, {start}, 0
        while frontier:
            hops += 1
            frontier = {
                dst
                for edge_article, src, dst in edges
                if edge_article == article and src in frontier
            } - visited
            visited |= frontier
            expected |= {(article, start, plant, hops) for plant in frontier}
    dirty_edges = [
        (None, "P1", "P2"),
        ("X", " ", "P2"),
        ("X", "P1", None),
        (" RING", "P0 ", "P1"),
    ]
    edges_df = make_df(
        spark,
        "sachnr_karte string, werk string, werk_kunde string",
        edges + dirty_edges,
    )
    assert collect_sorted_tuples(supply_chains(edges_df)) == sorted(expected)


def test_older_run_fills_only_days_not_covered_by_newer_run(spark):
    rows = (
        StoreRows()
        .add("A", 0, {0: 1, 7: 2, 8: 3})
        .add("DROPPED", 0, {0: 4, 7: 5})
        .add("A", 7, {7: None})
    )
    assert collect_sorted_tuples(
        daily_plan.build_latest_daily_plan(rows.store(spark)),
        "item_id",
        "bedarfstag",
        "menge_zp8",
    ) == [
        ("07|01|A", day(0), 1),
        ("07|01|A", day(7), None),
        ("07|01|A", day(8), 3),
        ("07|01|DROPPED", day(0), 4),
    ]


def test_abc_classes_use_cumulative_share_of_higher_ranked_items(spark):
    rows = StoreRows()
    for article, zp8 in {"A": 80, "C": 8, "B": 8, "D": 4, "IDLE": 0}.items():
        rows.add(article, 0, {0: zp8, 7: None})
    classes = collect_sorted_tuples(
        reports.assign_abc_classes(rows.store(spark)),
        "item_id",
        "share_before",
        "abc",
        "variation",
    )
    assert [row[1:] for row in classes] == [
        (0.0, "A", 1.0),
        (0.8, "B", 1.0),
        (0.88, "B", 1.0),
        (0.96, "C", 1.0),
    ]


def test_demand_patterns_are_classified_by_interval_and_size_variation(spark):
    demand_by_pattern = {
        "smooth": [0, 0, 0, 9, 10, 11],
        "erratic": [1, 90, 1, 1, 2, 1],
        "intermittent": [9, 0, 0, 10, None, 9],
        "lumpy": [1, 0, 90, 0, 0, 2],
    }
    rows = StoreRows().add("idle", 0, {0: 0})
    for name, weekly_zp8 in demand_by_pattern.items():
        rows.add(name, 0, {7 * week: zp8 for week, zp8 in enumerate(weekly_zp8)})
    patterns = collect_sorted_tuples(
        reports.classify_demand_patterns(rows.store(spark)), "item_id", "pattern"
    )
    assert patterns == [(f"07|01|{name}", name) for name in sorted(demand_by_pattern)]


def test_cumulative_growth_is_reconciled_with_demand_planned_between_runs(spark):
    rows = StoreRows().add("A", 0, {-1: 50, 0: 1, 6: 2, 7: 50}, menge_kum_zp8=100)
    rows.add("A", 7, {7: 0}, menge_kum_zp8=105)
    rows.add("BACK", 0, {0: 1}, menge_kum_zp8=1).add(
        "BACK", 14, {14: 1}, menge_kum_zp8=2
    )
    reconciled_df = reconciliation.reconcile_cumulatives(rows.store(spark))
    assert collect_sorted_tuples(
        reconciled_df, "laufdatum_ts", "booked", "planned", "deviation"
    ) == [(run_time(7), 5, 3, 2)]
