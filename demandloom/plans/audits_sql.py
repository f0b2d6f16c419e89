"""DuckDB reference SQL for :mod:`demandloom.plans.audits`."""

from demandloom.plans import common_sql as sql
from demandloom.plans.runs_sql import MAIN_RUN_DAYS, RUN_DAYS

_RECORD_KEY = "bedarfslauf_id, rechnung, werk, laufdatum_ts"

STORE_INTEGRITY = """
WITH headers AS (
    SELECT bedarfslauf_id, count(*) AS header_count,
           bool_and(bedarfstraeger_id IN (SELECT bedarfstraeger_id FROM stored_carriers)) AS carrier_known
    FROM stored_runs GROUP BY bedarfslauf_id
), days AS (
    SELECT bedarfslauf_id, count(*) AS day_count, count(DISTINCT bedarfstag) AS date_count
    FROM stored_quantities GROUP BY bedarfslauf_id
)
SELECT bedarfslauf_id, coalesce(header_count, 0) AS header_rows, coalesce(day_count, 0) AS day_rows,
       coalesce(date_count, 0) AS distinct_days, carrier_known
FROM headers FULL JOIN days USING (bedarfslauf_id)
WHERE (header_count = 1 AND day_count = 217 AND date_count = 217 AND carrier_known) IS NOT TRUE
"""

UNMATCHED_DEMAND = f"""
SELECT rechnung, werk, laufdatum_ts,
       CASE WHEN has_header THEN 'no_carrier' WHEN {sql.HAS_RUN_KEY} THEN 'no_header' ELSE 'no_run' END AS reason,
       count(DISTINCT bedarfslauf_id) AS records, count(*) AS day_rows, {sql.sums()}
FROM (SELECT * REPLACE ({sql.PADDED_PLANT} AS werk) FROM {sql.QUANTITIES})
ANTI JOIN ({RUN_DAYS}) USING ({_RECORD_KEY})
LEFT JOIN (SELECT DISTINCT {_RECORD_KEY}, true AS has_header FROM {sql.PADDED_RUNS}) USING ({_RECORD_KEY})
GROUP BY ALL
"""

REPEATED_DAY_INFLATION = f"""
SELECT werk, laufdatum_ts, item_id, count(DISTINCT bedarfstraeger_id) AS carriers,
       sum(copies - 1)::BIGINT AS surplus_rows, coalesce(sum(surplus), 0)::BIGINT AS surplus_zp8
FROM (
    SELECT werk, laufdatum_ts, item_id, bedarfstraeger_id, bedarfstag, count(*) AS copies,
           sum(menge_zp8) - max(menge_zp8) AS surplus
    FROM ({MAIN_RUN_DAYS}) WHERE bedarfstag IS NOT NULL GROUP BY ALL
)
WHERE copies > 1
GROUP BY ALL
"""
