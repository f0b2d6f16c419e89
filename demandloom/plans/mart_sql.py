"""DuckDB SQL equivalents of the queries in :mod:`demandloom.plans.mart`."""

from demandloom.plans import common_sql as sql
from demandloom.plans.loads_sql import with_feed_loaded
from demandloom.plans.runs_sql import (
    COMPARISON_RUNS,
    MAIN_RUN_CARRIERS,
    MAIN_RUN_WEEKS,
    PENDING_RUNS,
    RUN_WEEKS,
    STALE_MART_RUNS,
)

_ATTRIBUTES = f"verwenkz, sachnr_karte, {sql.PLANNING_FIELDS}, startdatum, mengenkz"
_RUN_ITEM_COLUMNS = f"item_id, laufdatum, laufdatum_ts, werk, {_ATTRIBUTES}"


def _sum_by_class(quantity_col: str) -> str:
    return f"""
       (sum({quantity_col}) FILTER (fzgklasse = 'VS'))::BIGINT AS menge_zp8_vs,
       (sum({quantity_col}) FILTER (fzgklasse = 'CKD'))::BIGINT AS menge_zp8_ckd,
       (sum({quantity_col}) FILTER (fzgklasse IN ('ZM52', 'ZM72')))::BIGINT AS menge_zp8_aussch,
       (sum({quantity_col}) FILTER (fzgklasse IN ('ZM54', 'ZM74')))::BIGINT AS menge_zp8_ers,
       (sum({quantity_col}) FILTER (fzgklasse = 'OT'))::BIGINT AS menge_zp8_ot"""


def _select_comparison_demand(
    calculation_type: str, stage: str, output_col: str, carrier_filter: str
) -> str:
    return f"""
WITH source AS (
    SELECT main.laufdatum_ts, weeks.laufdatum_ts AS source_ts, weeks.* EXCLUDE (laufdatum_ts)
    FROM ({COMPARISON_RUNS}) AS main
    JOIN ({RUN_WEEKS}) AS weeks ON weeks.werk = main.werk AND weeks.laufdatum_ts = main.last_{calculation_type}_ts
    WHERE rechnung = '{calculation_type}' AND {carrier_filter}
)
SELECT werk, laufdatum_ts, item_id, iso_week, false AS is_cumulative, source_ts,
       sum(menge_{stage})::BIGINT AS {output_col}
FROM source
GROUP BY ALL
UNION ALL
SELECT werk, laufdatum_ts, item_id, '1900-01', true, source_ts, sum(menge_kum_{stage})::BIGINT
FROM (SELECT DISTINCT werk, laufdatum_ts, item_id, source_ts, bedarfstraeger_id, menge_kum_{stage} FROM source)
GROUP BY ALL
"""


WEEKLY_TOTALS = f"""
SELECT {_RUN_ITEM_COLUMNS}, iso_week, {sql.sums("menge", "menge_ges")} FROM ({MAIN_RUN_WEEKS}) GROUP BY ALL
"""

CUMULATIVE_TOTALS = f"""
SELECT {_RUN_ITEM_COLUMNS}, '1900-01' AS iso_week, {sql.sums("menge_kum", "menge_ges")}
FROM ({MAIN_RUN_CARRIERS})
GROUP BY ALL
"""

WEEKLY_CLASS_SPLIT = f"""
SELECT werk, laufdatum_ts, item_id, iso_week, {_sum_by_class("menge_zp8")} FROM ({MAIN_RUN_WEEKS}) GROUP BY ALL
"""

CUMULATIVE_CLASS_SPLIT = f"""
SELECT werk, laufdatum_ts, item_id, {_sum_by_class("menge_kum_zp8")} FROM ({MAIN_RUN_CARRIERS}) GROUP BY ALL
"""

LAST_RUN_DEMAND = _select_comparison_demand("SY", "zp8", "menge_zp8_lastrun", "true")
B2_DEMAND = _select_comparison_demand("B2", "zp8", "menge_b2", sql.IS_REGULAR_CLASS)
B3_DEMAND = _select_comparison_demand("B3", "ra", "menge_b3", sql.IS_REGULAR_CLASS)

_JOIN_CLAUSE = "USING (werk, laufdatum_ts, item_id, iso_week, is_cumulative)"

WEEKLY_MART_BUILD = f"""
WITH totals AS (
    SELECT *, false AS is_cumulative FROM ({WEEKLY_TOTALS})
    UNION ALL
    SELECT *, true FROM ({CUMULATIVE_TOTALS})
), classes AS (
    SELECT *, false AS is_cumulative FROM ({WEEKLY_CLASS_SPLIT})
    UNION ALL BY NAME
    SELECT *, '1900-01' AS iso_week, true AS is_cumulative FROM ({CUMULATIVE_CLASS_SPLIT})
)
SELECT totals.* EXCLUDE (is_cumulative), menge_b2, menge_b3, menge_zp8_lastrun,
       menge_zp8_vs, menge_zp8_ckd, menge_zp8_aussch, menge_zp8_ers, menge_zp8_ot
FROM totals
LEFT JOIN classes {_JOIN_CLAUSE}
LEFT JOIN ({LAST_RUN_DEMAND}) {_JOIN_CLAUSE}
LEFT JOIN ({B2_DEMAND}) {_JOIN_CLAUSE}
LEFT JOIN ({B3_DEMAND}) {_JOIN_CLAUSE}
"""

WEEKLY_MART_LOAD = f"SELECT * FROM ({WEEKLY_MART_BUILD}) SEMI JOIN ({PENDING_RUNS}) USING (werk, laufdatum_ts)"

WEEKLY_MART_CATCH_UP = f"""
SELECT * FROM ({WEEKLY_MART_BUILD}) AS mart
WHERE NOT EXISTS (FROM {sql.PROGRESS} WHERE werk = mart.werk AND laufdatum_ts = mart.laufdatum_ts)
  AND EXISTS (FROM {sql.PROGRESS} WHERE werk = mart.werk AND laufdatum_ts > mart.laufdatum_ts)
"""

FEED_TO_MART = with_feed_loaded(WEEKLY_MART_LOAD)

STALE_MART_REBUILD = with_feed_loaded(
    f"SELECT * FROM ({WEEKLY_MART_BUILD}) SEMI JOIN ({STALE_MART_RUNS}) USING (werk, laufdatum_ts)"
)

ARTICLE_MART_LOOKUP = f"""
WITH article AS (SELECT * FROM stored_carriers WHERE sachnr_karte = ' HQ4400170')
SELECT * FROM (WITH stored_carriers AS (FROM article) SELECT * FROM ({WEEKLY_MART_BUILD}))
SEMI JOIN (SELECT * FROM ({PENDING_RUNS}) WHERE werk = '31' AND queue_no = 3) USING (werk, laufdatum_ts)
"""

RUNNING_CUMULATIVE = f"""
WITH steps AS (
    SELECT werk, laufdatum_ts, item_id, '1900-01' AS iso_week, {sql.sums("menge_kum")}
    FROM ({MAIN_RUN_CARRIERS}) GROUP BY ALL
    UNION ALL
    SELECT werk, laufdatum_ts, item_id, iso_week, {sql.sums()}
    FROM ({MAIN_RUN_WEEKS}) WHERE iso_week > '1900-01' GROUP BY ALL
)
SELECT werk, laufdatum_ts, item_id, shown.iso_week, {sql.sums("counted.menge", "running")}
FROM steps AS shown JOIN steps AS counted USING (werk, laufdatum_ts, item_id)
WHERE counted.iso_week <= shown.iso_week
GROUP BY ALL
"""

MONTHLY_DEMAND = f"""
SELECT werk, laufdatum_ts, item_id, strftime(monday, '%Y-%m') AS demand_month, min(monday) AS first_week_start,
       count(DISTINCT iso_week) AS week_count, {sql.sums()}
FROM (SELECT *, {sql.WEEK_START} AS monday FROM ({MAIN_RUN_WEEKS}) WHERE iso_week <> '')
GROUP BY ALL
"""

_CONFLICTING_ATTRIBUTES = ", ".join(
    f"CASE WHEN count(DISTINCT [{column}]) > 1 THEN '{column}' END"
    for column in sorted(_ATTRIBUTES.split(", "))
)

ITEM_ATTRIBUTE_CONFLICTS = f"""
SELECT werk, laufdatum_ts, item_id, count(DISTINCT row({_ATTRIBUTES})) AS attribute_sets, count(*) AS carriers,
       concat_ws(',', {_CONFLICTING_ATTRIBUTES}) AS differing
FROM ({MAIN_RUN_CARRIERS})
GROUP BY werk, laufdatum_ts, item_id
HAVING attribute_sets > 1
"""
