"""DuckDB SQL equivalents of the queries in :mod:`demandloom.plans.loads`."""

from demandloom.plans import common_sql as sql
from demandloom.plans.feed_sql import FEED_CLEAN, TYPED_RECORDS, build_quantity_rows

_SELECT_NORMALIZED_PARTITIONS_FROM = """
SELECT * REPLACE (nullif(rechnung, '') AS rechnung, nullif(laufdatum, '') AS laufdatum, nullif(werk, '') AS werk)
FROM"""

_LATEST_DELIVERIES = f"""
SELECT * FROM ({_SELECT_NORMALIZED_PARTITIONS_FROM} ({TYPED_RECORDS}))
QUALIFY rank() OVER (PARTITION BY rechnung, laufdatum, werk ORDER BY {sql.LATEST_DELIVERY_FIRST}) = 1
"""


def _select_untouched_partitions(stored_table: str) -> str:
    return f"""
SELECT * FROM ({_SELECT_NORMALIZED_PARTITIONS_FROM} {stored_table}) AS kept
WHERE NOT EXISTS (
    SELECT 1 FROM ({_SELECT_NORMALIZED_PARTITIONS_FROM} ({FEED_CLEAN})) AS delivered
    WHERE delivered.rechnung IS NOT DISTINCT FROM kept.rechnung
      AND delivered.laufdatum IS NOT DISTINCT FROM kept.laufdatum
      AND delivered.werk IS NOT DISTINCT FROM kept.werk)
"""


def _select_control_totals(
    carriers_sql: str, runs_sql: str, quantities_sql: str
) -> str:
    return f"""
SELECT rechnung, laufdatum, werk, count(bedarfstraeger_id) AS run_rows, count(bedarfsmenge_id) AS day_rows,
       count(DISTINCT bedarfstraeger_id) FILTER (is_known) AS carriers, {sql.sums()}
FROM (
    SELECT rechnung, laufdatum, werk, bedarfstraeger_id,
           bedarfstraeger_id IN (SELECT bedarfstraeger_id FROM ({carriers_sql})) AS is_known
    FROM ({runs_sql})
    UNION ALL BY NAME
    SELECT * FROM ({quantities_sql})
)
GROUP BY ALL
"""


CARRIER_TABLE_MERGE = f"""
SELECT * FROM {sql.CARRIERS}
UNION ALL
SELECT bedarfstraeger_id, {sql.CARRIER_FIELDS}, laufdatum_ts FROM ({FEED_CLEAN})
WHERE bedarfstraeger_id NOT IN (SELECT bedarfstraeger_id FROM stored_carriers)
QUALIFY row_number() OVER (
    PARTITION BY bedarfstraeger_id ORDER BY etl_year, etl_month, etl_day, laufdatum_ts, {sql.CARRIER_FIELDS}) = 1
"""

RUN_TABLE_LOAD = f"{_select_untouched_partitions(sql.RUNS)} UNION ALL SELECT {sql.RUN_COLUMNS} FROM ({_LATEST_DELIVERIES})"

QUANTITY_TABLE_LOAD = f"{_select_untouched_partitions(sql.QUANTITIES)} UNION ALL {build_quantity_rows(_LATEST_DELIVERIES)}"

FOUNDATION_LOAD = _select_control_totals(
    CARRIER_TABLE_MERGE, RUN_TABLE_LOAD, QUANTITY_TABLE_LOAD
)

FOUNDATION_BACKFILL = f"""
WITH october AS (SELECT * FROM demand_feed WHERE etl_year = 2026 AND etl_month = 10)
SELECT * FROM (
    WITH demand_feed AS (FROM october)
    SELECT totals.*, etl_year, etl_month, etl_day
    FROM ({FOUNDATION_LOAD}) AS totals
    LEFT JOIN (SELECT DISTINCT rechnung, laufdatum, werk, etl_year, etl_month, etl_day FROM ({_LATEST_DELIVERIES})) held
      ON totals.rechnung IS NOT DISTINCT FROM held.rechnung AND totals.laufdatum IS NOT DISTINCT FROM held.laufdatum
     AND totals.werk IS NOT DISTINCT FROM held.werk
)
"""

_SINGLE_DELIVERY = f"{_SELECT_NORMALIZED_PARTITIONS_FROM} ({TYPED_RECORDS}) WHERE etl_year = 2026 AND etl_month = 10 AND etl_day = 11"

FOUNDATION_FIRST_LOAD = _select_control_totals(
    _SINGLE_DELIVERY, _SINGLE_DELIVERY, build_quantity_rows(_SINGLE_DELIVERY)
)


def with_feed_loaded(query: str) -> str:
    """Wrap ``query`` in CTEs that shadow the three stored tables with their state after the feed is loaded."""
    return f"""
WITH loaded_carriers AS ({CARRIER_TABLE_MERGE}), loaded_runs AS ({RUN_TABLE_LOAD}),
     loaded_quantities AS ({QUANTITY_TABLE_LOAD})
SELECT * FROM (
    WITH stored_carriers AS (FROM loaded_carriers), stored_runs AS (FROM loaded_runs),
         stored_quantities AS (FROM loaded_quantities)
    SELECT * FROM ({query})
)
"""
