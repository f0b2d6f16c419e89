"""Compare estimates with exact counts, using data large enough that the sketches return approximate results."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from demandloom.operators import estimates
from tests.building import StoreRows, make_df
from tests.comparing import collect_sorted_tuples


def test_distinct_carrier_and_article_estimates_are_within_five_percent(spark):
    rows = StoreRows().add("IDLE", 0, {0: 0, None: 5}).add("", 0, {0: 1}, rechnung="B2")
    rows.add("X", 0, {0: 1}, rechnung="B2", sachnr_karte=None)
    for i in range(9000):
        rows.add(f"A{i // 3}", 0, {0: 1, 7: i % 2}, kunde=f"K{i % 3}")
    actual = {
        (run_type, week): counts
        for run_type, week, *counts in collect_sorted_tuples(
            estimates.estimate_active_carriers(rows.store(spark))
        )
    }
    assert actual == {
        ("B2", None): [2, 1],
        ("B2", "2026-37"): [2, 1],
        ("SY", None): pytest.approx([9000, 3000], rel=0.05),
        ("SY", "2026-37"): pytest.approx([9000, 3000], rel=0.05),
        ("SY", "2026-38"): pytest.approx([4500, 3000], rel=0.05),
    }


def test_quantile_rank_error_is_within_tolerance(spark):
    num_rows = 300_000
    quantities_df = spark.range(-5, num_rows + 1, numPartitions=7).select(
        F.lit("SY").alias("rechnung"),
        F.when(F.col("id") < 1000, "7").otherwise("07").alias("werk"),
        F.nullif(F.col("id"), F.lit(-1)).cast("int").alias("menge_zp8"),
    )
    ((_, werk, day_rows, *quantiles),) = collect_sorted_tuples(
        estimates.estimate_daily_quantiles(quantities_df)
    )
    assert (werk, day_rows) == ("07", num_rows)
    assert quantiles == pytest.approx(
        [0.5 * num_rows, 0.9 * num_rows, 0.99 * num_rows], abs=0.002 * num_rows
    )


def test_finds_frequent_articles_in_long_tailed_distribution(spark):
    num_rows = 60_000
    counts = Counter(
        {
            "HOT": num_rows // 3,
            "JUST HEAVY": num_rows // 100,
            "JUST LIGHT": num_rows // 200 - 1,
        }
    )
    articles = [
        *counts.elements(),
        *(f"T{i}" for i in range(num_rows - counts.total())),
        *[None, "  "] * 900,
    ]
    Random(4).shuffle(articles)
    rows = [(2026, 10, 4, article and f" {article} ") for article in articles] + [
        (2026, 10, 5, "ALONE")
    ]
    feed_df = make_df(
        spark, "etl_year int, etl_month int, etl_day int, sachnr_karte string", rows
    )
    actual = dict(
        collect_sorted_tuples(
            estimates.find_frequent_articles(feed_df), "sachnr_karte", "records"
        )
    )
    assert actual == pytest.approx(
        {"HOT": counts["HOT"], "JUST HEAVY": num_rows // 100, "ALONE": 1},
        abs=0.005 * num_rows,
    )
