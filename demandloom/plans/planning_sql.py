"""DuckDB SQL equivalents of the queries in :mod:`demandloom.plans.planning`, where expressible in SQL."""

from demandloom.plans import common_sql as sql
from demandloom.plans.runs_sql import CURRENT_DAYS, CURRENT_WEEKS, MAIN_RUN_DAYS

LATEST_DAILY_PLAN = f"""
SELECT werk, item_id, bedarfstag, laufdatum_ts, {sql.sums()}
FROM (
    SELECT * FROM ({MAIN_RUN_DAYS})
    WHERE bedarfstag IS NOT NULL
    QUALIFY laufdatum_ts = max(laufdatum_ts) OVER (PARTITION BY werk, bedarfstag)
)
GROUP BY ALL
"""

CLASS_DEMAND_ROLLUP = f"""
SELECT me, werk, class_group, iso_week, coalesce(sum(menge_zp8), 0)::BIGINT AS menge_zp8,
       count(DISTINCT item_id) AS item_count
FROM (
    SELECT *, CASE WHEN fzgklasse IN ('VS', 'OT', 'CKD') THEN lower(fzgklasse)
                   WHEN fzgklasse IN ('ZM52', 'ZM72') THEN 'aussch'
                   WHEN fzgklasse IN ('ZM54', 'ZM74') THEN 'ers'
                   ELSE 'series' END AS class_group
    FROM ({CURRENT_WEEKS})
)
GROUP BY me, CUBE (werk, class_group, iso_week)
"""

ITEM_ABC_CLASSES = f"""
WITH items AS (
    SELECT werk, item_id, sum(zp8)::BIGINT AS total_zp8, stddev_pop(zp8) / avg(zp8) AS variation
    FROM (SELECT werk, item_id, iso_week, coalesce(sum(menge_zp8), 0) AS zp8 FROM ({CURRENT_WEEKS}) GROUP BY ALL)
    GROUP BY ALL
    HAVING total_zp8 > 0
), shares AS (
    SELECT *, (sum(total_zp8) OVER (PARTITION BY werk ORDER BY total_zp8 DESC, item_id) - total_zp8)
              / sum(total_zp8) OVER (PARTITION BY werk) AS share_before
    FROM items
)
SELECT werk, item_id, total_zp8, share_before,
       CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc, variation
FROM shares
"""

DEMAND_PATTERNS = f"""
SELECT *, if(mean_interval > 1.32, if(size_variation > 0.49, 'lumpy', 'intermittent'),
             if(size_variation > 0.49, 'erratic', 'smooth')) AS pattern
FROM (
    SELECT werk, item_id, min(monday) AS first_week_start, max(monday) AS last_week_start, count(*) AS demand_weeks,
           ((max(monday) - min(monday)) / 7 + 1) / count(*) AS mean_interval,
           var_pop(zp8) / avg(zp8) ** 2 AS size_variation
    FROM (SELECT werk, item_id, {sql.WEEK_START} AS monday, sum(menge_zp8) AS zp8 FROM ({CURRENT_WEEKS}) GROUP BY ALL)
    WHERE zp8 > 0
    GROUP BY ALL
)
"""

INTERPLANT_DEMAND = f"""
SELECT *, menge_zp8 / sum(menge_zp8) OVER (PARTITION BY to_werk, me, iso_week) AS inbound_share
FROM (
    SELECT werk, trim(werk_kunde, ' ') AS to_werk, me, iso_week, sum(menge_zp8)::BIGINT AS menge_zp8,
           count(DISTINCT item_id) AS item_count
    FROM ({CURRENT_WEEKS})
    WHERE menge_zp8 > 0 AND to_werk NOT IN ('', werk)
    GROUP BY ALL
)
"""

_CARRIER_DAYS = f"""
SELECT werk, item_id, bedarfstraeger_id, mintage, maxtage, minmenge, bedarfstag,
       coalesce(sum(menge_zp8), 0)::BIGINT AS demand
FROM ({CURRENT_DAYS})
WHERE bedarfstag IS NOT NULL
GROUP BY ALL
"""

STOCK_COVER_CORRIDOR = f"""
SELECT werk, item_id, bedarfstag, sum(lower_cover)::BIGINT AS min_stock, sum(upper_cover)::BIGINT AS max_stock
FROM (
    SELECT *,
           sum(demand) OVER (carrier RANGE BETWEEN CURRENT ROW AND greatest(mintage, 0) FOLLOWING) - demand
               AS lower_cover,
           sum(demand) OVER (carrier RANGE BETWEEN CURRENT ROW AND greatest(maxtage, 0) FOLLOWING) - demand
               AS upper_cover
    FROM ({_CARRIER_DAYS})
    WINDOW carrier AS (PARTITION BY werk, bedarfstraeger_id ORDER BY bedarfstag - DATE '1970-01-01')
)
GROUP BY ALL
"""

MINIMUM_LOT_CALLOFFS = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY werk, bedarfstraeger_id ORDER BY bedarfstag) AS step
    FROM ({_CARRIER_DAYS})
), stock AS (
    SELECT DISTINCT werk, bedarfstraeger_id, 0::BIGINT AS step, NULL::DATE AS bedarfstag,
           0::BIGINT AS calloff_qty, 0::BIGINT AS stock_after
    FROM days
    UNION ALL
    SELECT days.werk, days.bedarfstraeger_id, days.step, days.bedarfstag,
           if(stock_after < demand, greatest(demand - stock_after, coalesce(minmenge, 0)), 0) AS lot,
           stock_after - demand + lot
    FROM stock
    JOIN days ON days.werk = stock.werk AND days.bedarfstraeger_id = stock.bedarfstraeger_id
             AND days.step = stock.step + 1
)
SELECT werk, bedarfstraeger_id, bedarfstag, calloff_qty, stock_after FROM stock WHERE calloff_qty > 0
"""

ARTICLE_SUPPLY_CHAINS = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT *, count(DISTINCT from_werk) OVER (PARTITION BY article) AS senders
    FROM (SELECT DISTINCT trim(sachnr_karte, ' ') AS article, trim(werk, ' ') AS from_werk,
                 trim(werk_kunde, ' ') AS to_werk
          FROM stored_carriers)
    WHERE article <> '' AND from_werk <> '' AND to_werk <> '' AND from_werk <> to_werk
), walks AS (
    SELECT article, from_werk, to_werk, 1 AS hops FROM links
    UNION
    SELECT walks.article, walks.from_werk, links.to_werk, hops + 1
    FROM walks JOIN links ON links.article = walks.article AND links.from_werk = walks.to_werk
    WHERE hops < senders
)
SELECT article AS sachnr_karte, from_werk, to_werk, min(hops) AS hops
FROM walks
WHERE from_werk <> to_werk
GROUP BY ALL
"""
