"""DuckDB SQL equivalents of the final results of :mod:`demandloom.plans.streams`.

The streaming load and mart refresh produce the same results as their batch jobs, so they reuse the batch queries.
"""

from demandloom.plans import common_sql as sql
from demandloom.plans.feed_sql import FEED_CLEAN, TYPED_RECORDS, unpack_days
from demandloom.plans.loads_sql import FOUNDATION_LOAD
from demandloom.plans.mart_sql import WEEKLY_MART_BUILD

STREAM_FOUNDATION_LOAD = FOUNDATION_LOAD

STREAM_MART_REFRESH = WEEKLY_MART_BUILD

STREAM_WEEKLY_DEMAND = f"""
SELECT etl_year, etl_month, etl_day, rechnung, werk, laufdatum_ts, {sql.iso_week("bedarfstag")} AS iso_week,
       {sql.sums()}
FROM ({unpack_days(f"SELECT DISTINCT ON (raw_content) * FROM ({TYPED_RECORDS})")})
WHERE {sql.HAS_RUN_KEY} AND bedarfstag IS NOT NULL
GROUP BY ALL
"""

STREAM_RUN_CHANGE = f"""
WITH totals AS (
    SELECT {sql.ITEM_ID} AS item_id, laufdatum_ts, etl_year, etl_month, etl_day,
           coalesce(sum(menge_zp8), 0)::BIGINT AS zp8
    FROM ({unpack_days(TYPED_RECORDS)})
    WHERE rechnung = 'SY' AND laufdatum_ts IS NOT NULL
    GROUP BY ALL
), items AS (
    SELECT item_id, list(laufdatum_ts ORDER BY laufdatum_ts DESC) AS times,
           list(zp8 ORDER BY laufdatum_ts DESC) AS demands
    FROM (SELECT DISTINCT ON (item_id, laufdatum_ts) * FROM totals ORDER BY {sql.LATEST_DELIVERY_FIRST})
    GROUP BY item_id
)
SELECT item_id, times[1] AS latest_ts, demands[1] AS latest_zp8, times[2] AS previous_ts,
       demands[2] AS previous_zp8, demands[1] - demands[2] AS delta
FROM items
"""

STREAM_DELIVERY_MONITOR = f"""
SELECT run_day, rechnung, werk, count(*) AS records, count(*) FILTER (delay > 1) AS late_records,
       max(delay)::INTEGER AS max_delay_days
FROM (
    SELECT *, laufdatum_ts::DATE AS run_day, try(make_date(etl_year, etl_month, etl_day)) - run_day AS delay
    FROM ({FEED_CLEAN})
)
GROUP BY ALL
"""
