"""DuckDB SQL equivalents of the queries in :mod:`demandloom.plans.revisions`, where expressible in SQL."""

from demandloom.plans import common_sql as sql
from demandloom.plans.mart_sql import B2_DEMAND, B3_DEMAND
from demandloom.plans.runs_sql import (
    COMPARISON_RUNS,
    CURRENT_DAYS,
    MAIN_RUN_CARRIERS,
    MAIN_RUN_DAYS,
    MAIN_RUN_WEEKS,
)

RUN_OVER_RUN_CHANGE = f"""
WITH later AS (
    SELECT werk, laufdatum_ts, item_id, iso_week, coalesce(sum(menge_zp8), 0)::BIGINT AS zp8
    FROM ({MAIN_RUN_WEEKS}) WHERE iso_week <> '' GROUP BY ALL
), earlier AS (
    SELECT main.werk, main.laufdatum_ts, item_id, iso_week, zp8
    FROM ({COMPARISON_RUNS}) AS main JOIN later ON later.werk = main.werk AND later.laufdatum_ts = main.last_sy_ts
), shared AS (
    SELECT werk, laufdatum_ts, iso_week FROM later INTERSECT SELECT werk, laufdatum_ts, iso_week FROM earlier
), paired AS (
    SELECT werk, laufdatum_ts, item_id, iso_week,
           coalesce(later.zp8, 0) AS zp8_now, coalesce(earlier.zp8, 0) AS zp8_before, zp8_now - zp8_before AS delta,
           CASE WHEN earlier.zp8 IS NULL THEN 'new' WHEN later.zp8 IS NULL THEN 'dropped' ELSE 'both' END AS presence
    FROM later FULL JOIN earlier USING (werk, laufdatum_ts, item_id, iso_week)
)
SELECT * FROM paired SEMI JOIN shared USING (werk, laufdatum_ts, iso_week)
"""

# Holdout set: the item-week pairs to forecast.
HELD_OUT_WEEKS = f"""
SELECT * FROM ({RUN_OVER_RUN_CHANGE}) SEMI JOIN ({CURRENT_DAYS}) USING (werk, laufdatum_ts) WHERE presence = 'both'
"""

TOP_DEMAND_CHANGES = f"""
WITH items AS (
    SELECT werk, laufdatum_ts, item_id, sum(abs(delta))::BIGINT AS gross_change, sum(delta)::BIGINT AS net_change,
           first(iso_week ORDER BY abs(delta) DESC, iso_week) AS peak_week
    FROM ({RUN_OVER_RUN_CHANGE}) GROUP BY ALL
)
SELECT werk, laufdatum_ts, item_id,
       (row_number() OVER (PARTITION BY werk, laufdatum_ts ORDER BY gross_change DESC, item_id))::INTEGER AS rank_no,
       gross_change, net_change, peak_week
FROM items
WHERE gross_change > 0
QUALIFY rank_no <= 5
"""

PLAN_STABILITY_BY_LEAD = f"""
SELECT *, if(zp8_before > 0, gross_change / zp8_before, NULL) AS instability,
       if(zp8_before > 0, net_change / zp8_before, NULL) AS drift
FROM (
    SELECT werk, (({sql.WEEK_START} - date_trunc('week', laufdatum_ts)::DATE) // 7)::INTEGER AS lead_weeks,
           count(*) AS item_weeks, count(*) FILTER (delta <> 0) AS changed, sum(zp8_before)::BIGINT AS zp8_before,
           sum(abs(delta))::BIGINT AS gross_change, sum(delta)::BIGINT AS net_change
    FROM ({RUN_OVER_RUN_CHANGE})
    GROUP BY ALL
)
"""

CALCULATION_TYPE_GAP = f"""
WITH main AS (
    SELECT werk, laufdatum_ts, item_id, iso_week, {sql.sums()}
    FROM ({MAIN_RUN_WEEKS}) WHERE {sql.IS_REGULAR_CLASS} AND iso_week <> '' GROUP BY ALL
), compared AS (
    SELECT * RENAME (menge_b2 AS other), 'B2' AS other_type FROM ({B2_DEMAND})
    UNION ALL
    SELECT *, 'B3' FROM ({B3_DEMAND})
), weeks AS (
    SELECT *, if(other_type = 'B2', menge_zp8, menge_ra) AS own
    FROM main JOIN compared USING (werk, laufdatum_ts, item_id, iso_week)
    WHERE NOT is_cumulative
)
SELECT werk, laufdatum_ts, item_id, other_type, count(*) AS week_count, sum(own)::BIGINT AS sy_total,
       sum(other)::BIGINT AS other_total, sum(abs(own - other))::BIGINT AS gross_gap
FROM weeks
WHERE own IS NOT NULL AND other IS NOT NULL
GROUP BY ALL
"""

CUMULATIVE_RECONCILIATION = f"""
WITH carriers AS (
    SELECT * FROM ({MAIN_RUN_CARRIERS}) WHERE startdatum IS NOT NULL AND menge_kum_zp8 IS NOT NULL
), pairs AS (
    SELECT later.werk, later.laufdatum_ts, later.bedarfstraeger_id,
           later.menge_kum_zp8::BIGINT - earlier.menge_kum_zp8 AS booked,
           (SELECT coalesce(sum(menge_zp8), 0)::BIGINT FROM ({MAIN_RUN_DAYS}) AS days
            WHERE days.werk = earlier.werk AND days.laufdatum_ts = earlier.laufdatum_ts
              AND days.bedarfstraeger_id = earlier.bedarfstraeger_id
              AND bedarfstag >= earlier.startdatum AND bedarfstag < later.startdatum) AS planned
    FROM carriers AS later
    JOIN ({COMPARISON_RUNS}) USING (werk, laufdatum_ts)
    JOIN carriers AS earlier
      ON earlier.werk = later.werk AND earlier.laufdatum_ts = last_sy_ts
     AND earlier.bedarfstraeger_id = later.bedarfstraeger_id
)
SELECT *, booked - planned AS deviation FROM pairs
"""
