"""DuckDB SQL equivalents of the queries in :mod:`demandloom.plans.runs`."""

from demandloom.plans import common_sql as sql
from demandloom.plans.feed_sql import FEED_CLEAN

_STORED_RUNS = f"SELECT DISTINCT rechnung, werk, laufdatum_ts FROM {sql.PADDED_RUNS}"


def _select_previous_run_time(run_type: str) -> str:
    return f"""(SELECT max(laufdatum_ts) FROM runs
                WHERE rechnung = '{run_type}' AND werk = main.werk AND laufdatum_ts < main.laufdatum_ts)"""


PENDING_RUNS = f"""
SELECT *, (row_number() OVER (PARTITION BY werk ORDER BY laufdatum_ts))::INTEGER AS queue_no
FROM (
    SELECT werk, laufdatum_ts,
           coalesce((SELECT max(laufdatum_ts) FROM {sql.PROGRESS} WHERE werk = main.werk),
                    TIMESTAMP '1900-01-01') AS last_loaded_ts
    FROM ({_STORED_RUNS}) AS main
    WHERE rechnung = 'SY'
)
WHERE laufdatum_ts > last_loaded_ts
"""

COMPARISON_RUNS = f"""
WITH runs AS ({_STORED_RUNS})
SELECT werk, laufdatum_ts, {_select_previous_run_time("SY")} AS last_sy_ts, {_select_previous_run_time("B2")} AS last_b2_ts,
       {_select_previous_run_time("B3")} AS last_b3_ts
FROM runs AS main
WHERE rechnung = 'SY'
"""


def _is_delivered(run_type: str, ts_column: str) -> str:
    return f"EXISTS (FROM delivered WHERE rechnung = '{run_type}' AND werk = mart.werk AND laufdatum_ts = mart.{ts_column})"


STALE_MART_RUNS = f"""
WITH delivered AS (
    SELECT rechnung, {sql.PADDED_PLANT} AS werk, laufdatum_ts FROM ({FEED_CLEAN}) WHERE {sql.HAS_RUN_KEY}
), runs AS (
    {_STORED_RUNS} UNION SELECT * FROM delivered
), mart AS (
    SELECT *, {_select_previous_run_time("SY")} AS sy, {_select_previous_run_time("B2")} AS b2, {_select_previous_run_time("B3")} AS b3
    FROM (SELECT DISTINCT werk, laufdatum_ts FROM {sql.PROGRESS}) AS main
), flagged AS (
    SELECT werk, laufdatum_ts, {_is_delivered("SY", "laufdatum_ts")} AS own_run,
           {_is_delivered("SY", "sy")} AS last_sy, {_is_delivered("B2", "b2")} AS last_b2,
           {_is_delivered("B3", "b3")} AS last_b3
    FROM mart
)
SELECT * FROM flagged WHERE own_run OR last_sy OR last_b2 OR last_b3
"""

MART_FRESHNESS = f"""
SELECT werk, last_loaded_ts, max(laufdatum_ts) AS newest_ts, count(*) AS main_runs,
       count(*) FILTER (laufdatum_ts > coalesce(last_loaded_ts, TIMESTAMP '1900-01-01')) AS pending,
       count(*) FILTER (laufdatum_ts < last_loaded_ts AND laufdatum_ts NOT IN loaded_times) AS skipped
FROM ({_STORED_RUNS})
LEFT JOIN (SELECT werk, max(laufdatum_ts) AS last_loaded_ts, list(DISTINCT laufdatum_ts) AS loaded_times
           FROM {sql.PROGRESS} GROUP BY werk) USING (werk)
WHERE rechnung = 'SY'
GROUP BY ALL
"""

# Daily rows for every run, joined to the deduplicated run header and the carrier.
RUN_DAYS = f"""
WITH headers AS (
    SELECT * FROM {sql.PADDED_RUNS}
    QUALIFY row_number() OVER (
        PARTITION BY rechnung, werk, laufdatum_ts, bedarfstraeger_id ORDER BY {sql.RUN_COLUMNS}) = 1
)
SELECT {sql.ITEM_ID} AS item_id, *
FROM headers
JOIN (SELECT * EXCLUDE (laufdatum_ts) FROM {sql.PADDED_CARRIERS}) USING (bedarfstraeger_id, werk)
JOIN (SELECT * EXCLUDE (laufdatum) FROM {sql.PADDED_QUANTITIES}) USING (rechnung, werk, laufdatum_ts, bedarfslauf_id)
"""

RUN_WEEKS = f"""
SELECT item_id, bedarfstraeger_id, bedarfslauf_id, rechnung, laufdatum, laufdatum_ts, {sql.CARRIER_FIELDS},
       {sql.HEADER_FIELDS}, {sql.iso_week("bedarfstag")} AS iso_week, {sql.sums()}
FROM ({RUN_DAYS})
GROUP BY ALL
"""

MAIN_RUN_DAYS = f"SELECT * FROM ({RUN_DAYS}) WHERE rechnung = 'SY'"
MAIN_RUN_WEEKS = f"SELECT * FROM ({RUN_WEEKS}) WHERE rechnung = 'SY'"
MAIN_RUN_CARRIERS = f"""
SELECT DISTINCT * EXCLUDE (iso_week, menge_ra, menge_ep, menge_zp8, menge_we) FROM ({MAIN_RUN_WEEKS})
"""

_LATEST_RUN_FILTER = "QUALIFY laufdatum_ts = max(laufdatum_ts) OVER (PARTITION BY werk)"
CURRENT_DAYS = f"{MAIN_RUN_DAYS} {_LATEST_RUN_FILTER}"
CURRENT_WEEKS = (
    f"SELECT * FROM ({MAIN_RUN_WEEKS} {_LATEST_RUN_FILTER}) WHERE iso_week <> ''"
)

RUN_LOOKUP = f"{MAIN_RUN_WEEKS} AND werk = '07' AND laufdatum_ts = TIMESTAMP '2026-09-19 01:46:46'"

RUN_WEEKS_AS_OF = f"""
SELECT * FROM ({RUN_WEEKS})
SEMI JOIN (
    SELECT rechnung, werk, max(laufdatum_ts) AS laufdatum_ts FROM ({_STORED_RUNS})
    WHERE laufdatum_ts < TIMESTAMP '2026-09-19 01:14:35'
    GROUP BY ALL
) USING (rechnung, werk, laufdatum_ts)
"""

MISSING_MAIN_RUNS = f"""
WITH runs AS (
    SELECT werk, laufdatum_ts, date_trunc('week', laufdatum_ts)::TIMESTAMP AS monday
    FROM (SELECT rechnung, werk, laufdatum_ts FROM ({MAIN_RUN_DAYS})
          UNION SELECT rechnung, {sql.PADDED_PLANT}, laufdatum_ts FROM ({FEED_CLEAN}))
    WHERE rechnung = 'SY' AND {sql.HAS_RUN_KEY}
), weeks AS (
    SELECT werk, unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY)) AS monday FROM runs GROUP BY werk
)
SELECT werk, {sql.iso_week("monday")} AS iso_week,
       (SELECT max(laufdatum_ts) FROM runs WHERE werk = gaps.werk AND monday < gaps.monday) AS previous_ts,
       (SELECT min(laufdatum_ts) FROM runs WHERE werk = gaps.werk AND monday > gaps.monday) AS next_ts
FROM (FROM weeks ANTI JOIN runs USING (werk, monday)) AS gaps
"""

CARRIER_CHURN = f"""
WITH sets AS (
    SELECT rechnung, werk, laufdatum_ts, list(DISTINCT bedarfstraeger_id) AS ids FROM {sql.PADDED_RUNS} GROUP BY ALL
), steps AS (
    SELECT *, coalesce(lag(ids) OVER history, []) AS previous,
           coalesce(flatten(list(ids) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS earlier
    FROM sets
    WINDOW history AS (PARTITION BY rechnung, werk ORDER BY laufdatum_ts)
)
SELECT rechnung, werk, laufdatum_ts, len(ids) AS carriers,
       len([id FOR id IN ids IF id IN previous]) AS kept,
       len([id FOR id IN ids IF id NOT IN previous AND id IN earlier]) AS returned,
       len([id FOR id IN ids IF id NOT IN earlier]) AS first_seen,
       len([id FOR id IN previous IF id NOT IN ids]) AS dropped
FROM steps
"""

PLANNING_PARAMETER_HISTORY = f"""
WITH headers AS (
    SELECT * FROM {sql.RUNS}
    WHERE rechnung = 'SY' AND laufdatum_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bedarfstraeger_id, laufdatum_ts ORDER BY {sql.RUN_COLUMNS}) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY bedarfstraeger_id ORDER BY laufdatum_ts)
            - row_number() OVER (PARTITION BY bedarfstraeger_id, {sql.PARAMETERS} ORDER BY laufdatum_ts) AS island
    FROM headers
), versions AS (
    SELECT bedarfstraeger_id, {sql.PARAMETERS}, island, min(laufdatum_ts) AS valid_from, count(*) AS runs
    FROM islands GROUP BY ALL
)
SELECT bedarfstraeger_id, valid_from,
       lead(valid_from) OVER (PARTITION BY bedarfstraeger_id ORDER BY valid_from) AS valid_to, {sql.PARAMETERS}, runs
FROM versions
"""
