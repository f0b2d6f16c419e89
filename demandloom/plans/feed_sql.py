"""DuckDB SQL equivalents of the queries in :mod:`demandloom.plans.feed`."""

from demandloom.plans import common_sql as sql

_RUN_TIME = sql.parse_timestamp("laufdatum", "[0-9]{14}", "%d%m%Y%H%M%S")
_START_DATE = f"({sql.parse_timestamp('startdatum', '[0-9]{8}', '%d%m%Y')})::DATE"
_LEAD_TIMES = (
    "vorltage_inspektion",
    "vorltage_betrieb",
    "vorltage_sicherheit",
    "vorltage_ra",
)
_COUNTS = (
    "maxtage",
    "mintage",
    "minmenge",
    "menge_kum_ra",
    "menge_kum_ep",
    "menge_kum_zp8",
    "menge_kum_we",
)


def _is_malformed_integer(text: str) -> str:
    return f"coalesce(trim({text}, ' ') <> '' AND ({sql.parse_integer(text)}) IS NULL, false)"


_WITH_IDS = """
SELECT *, concat_ws('|', bedarfstraeger_id, trim(rechnung, ' '), laufdatum) AS bedarfslauf_id
FROM (
    SELECT *, concat_ws('|', trim(fsd_werk, ' '), trim(fsd_verwkz, ' '), trim(sachnr_karte, ' '),
                        trim(zp8_werk, ' '), trim(werk_kunde, ' '), trim(kunde, ' '),
                        trim(fzgklasse, ' ')) AS bedarfstraeger_id
    FROM demand_feed
)
"""

TYPED_RECORDS = f"""
SELECT * REPLACE (
           rtrim(sachnr_karte, ' ') AS sachnr_karte,
           trim(fzgklasse, ' ') AS fzgklasse,
           {_START_DATE} AS startdatum,
           {", ".join(f"{sql.parse_integer(column)} * 0.1::DOUBLE AS {column}" for column in _LEAD_TIMES)},
           {", ".join(f"{sql.parse_integer(column)} AS {column}" for column in _COUNTS)}),
       fsd_werk AS werk, fsd_verwkz AS verwenkz, {_RUN_TIME} AS laufdatum_ts, startdatum AS raw_start,
       row(*COLUMNS(* EXCLUDE (etl_time, filler))) AS raw_content
FROM ({_WITH_IDS})
"""


def unpack_days(records_sql: str) -> str:
    """Return SQL that explodes each typed record from ``records_sql`` into 217 daily rows."""
    return f"""
SELECT * EXCLUDE (piece, day_no), concat_ws('|', bedarfslauf_id, bedarfstag) AS bedarfsmenge_id,
       {sql.parse_integer("substr(piece, 1, 7)")} AS menge_ra, {sql.parse_integer("substr(piece, 8, 7)")} AS menge_ep,
       {sql.parse_integer("substr(piece, 15, 7)")} AS menge_zp8, {sql.parse_integer("substr(piece, 22, 7)")} AS menge_we
FROM (
    SELECT * EXCLUDE (mengen, raw_content), startdatum + day_no::INTEGER AS bedarfstag,
           substr(mengen, 28 * day_no + 1, 28) AS piece
    FROM (SELECT *, unnest(range(217)) AS day_no FROM ({records_sql}))
)
"""


def build_quantity_rows(records_sql: str) -> str:
    """Return SQL that converts the typed records from ``records_sql`` into quantity table rows."""
    return f"""
SELECT bedarfslauf_id, bedarfsmenge_id, rechnung, laufdatum, laufdatum_ts, werk, bedarfstag,
       menge_ra, menge_ep, menge_zp8, menge_we
FROM ({unpack_days(records_sql)})
"""


FEED_CLEAN = f"""
SELECT bedarfstraeger_id, bedarfslauf_id, {sql.CARRIER_FIELDS}, rechnung, laufdatum, laufdatum_ts,
       {sql.HEADER_FIELDS}, etl_year, etl_month, etl_day, etl_time
FROM ({TYPED_RECORDS})
"""

FEED_DAILY_QUANTITIES = build_quantity_rows(TYPED_RECORDS)

_LAST_RECORD_PER_CARRIER = f"""
SELECT * FROM (
    SELECT *, {sql.ITEM_ID} AS item_id FROM ({TYPED_RECORDS})
    WHERE {sql.HAS_RUN_KEY}
    QUALIFY rank() OVER (PARTITION BY rechnung, werk, laufdatum_ts ORDER BY {sql.LATEST_DELIVERY_FIRST}) = 1
)
QUALIFY row_number() OVER (
    PARTITION BY rechnung, werk, laufdatum_ts, bedarfstraeger_id
    ORDER BY etl_time DESC, mengen DESC NULLS LAST, raw_start DESC NULLS LAST, item_id DESC) = 1
"""

FEED_WEEKLY_DEMAND = f"""
SELECT rechnung, werk, laufdatum_ts, item_id, {sql.iso_week("bedarfstag")} AS iso_week, {sql.sums()}
FROM ({unpack_days(_LAST_RECORD_PER_CARRIER)})
WHERE bedarfstag IS NOT NULL
GROUP BY ALL
"""

_VALIDATION_ERRORS = (
    "missing_key",
    "unknown_type",
    "bad_run_time",
    "bad_start_date",
    "bad_length",
    "bad_number",
    "bad_quantity",
)

FEED_VALIDATION = f"""
WITH checked AS (
    SELECT etl_year, etl_month, etl_day,
           coalesce(trim(fsd_werk, ' ') = '' OR trim(fsd_verwkz, ' ') = '' OR trim(sachnr_karte, ' ') = '',
                    true) AS missing_key,
           coalesce(rechnung NOT IN ('SY', 'B2', 'B3'), true) AS unknown_type,
           ({_RUN_TIME}) IS NULL AS bad_run_time,
           {_START_DATE} IS NULL AS bad_start_date,
           coalesce(length(mengen) <> 6076, true) AS bad_length,
           {" OR ".join(map(_is_malformed_integer, _LEAD_TIMES + _COUNTS))} AS bad_number,
           list_bool_or([{_is_malformed_integer("piece")} FOR piece IN [substr(mengen, 7 * n + 1, 7) FOR n IN range(868)]])
               AS bad_quantity
    FROM demand_feed
)
SELECT etl_year, etl_month, etl_day, count(*) AS records,
       count(*) FILTER ({" OR ".join(_VALIDATION_ERRORS)}) AS faulty,
       {", ".join(f"count(*) FILTER ({error}) AS {error}" for error in _VALIDATION_ERRORS)}
FROM checked
GROUP BY ALL
"""

FEED_REPEATED_RECORDS = f"""
SELECT etl_year, etl_month, etl_day, bedarfslauf_id, count(*) AS records, count(DISTINCT raw_content) AS variants,
       min(etl_time) AS first_time, max(etl_time) AS last_time
FROM ({TYPED_RECORDS})
GROUP BY ALL
HAVING count(*) > 1
"""

CARRIER_ID_COLLISIONS = f"""
WITH spelled AS (
    SELECT bedarfstraeger_id, [{sql.CARRIER_FIELDS}] AS fields, false AS is_stored FROM ({FEED_CLEAN})
    UNION ALL
    SELECT bedarfstraeger_id, [{sql.CARRIER_FIELDS}], true FROM stored_carriers
)
SELECT bedarfstraeger_id, count(DISTINCT fields) AS spellings,
       count(DISTINCT [trim(field, ' ') FOR field IN fields]) AS identities, bool_or(is_stored) AS is_stored
FROM spelled
GROUP BY bedarfstraeger_id
HAVING spellings > 1
"""

REDELIVERY_CHANGES = f"""
WITH members AS (
    SELECT rechnung, laufdatum, werk, [etl_year, etl_month, etl_day] AS delivery, bedarfstraeger_id
    FROM ({FEED_CLEAN})
    UNION ALL
    SELECT rechnung, laufdatum, werk, [], bedarfstraeger_id FROM stored_runs
), days AS (
    SELECT rechnung, laufdatum, werk, [etl_year, etl_month, etl_day] AS delivery, menge_zp8
    FROM ({unpack_days(TYPED_RECORDS)})
    UNION ALL
    SELECT rechnung, laufdatum, werk, [], menge_zp8 FROM stored_quantities
), versions AS (
    SELECT rechnung, laufdatum, werk, delivery, ids, coalesce(demand, 0)::BIGINT AS zp8
    FROM (SELECT rechnung, laufdatum, werk, delivery, list(DISTINCT bedarfstraeger_id) AS ids
          FROM members GROUP BY ALL)
    LEFT JOIN (SELECT rechnung, laufdatum, werk, delivery, sum(menge_zp8) AS demand FROM days GROUP BY ALL)
        USING (rechnung, laufdatum, werk, delivery)
    WHERE rechnung IS NOT NULL AND laufdatum IS NOT NULL AND werk IS NOT NULL
), steps AS (
    SELECT *, lag(ids) OVER history AS ids_before, lag(zp8) OVER history AS zp8_before,
           len(list_intersect(ids, lag(ids) OVER history)) AS kept
    FROM versions
    WINDOW history AS (PARTITION BY rechnung, laufdatum, werk ORDER BY delivery)
)
SELECT rechnung, laufdatum, werk, delivery[1] AS etl_year, delivery[2] AS etl_month, delivery[3] AS etl_day,
       len(ids) - kept AS added, len(ids_before) - kept AS dropped, kept, zp8_before, zp8 AS zp8_after
FROM steps
WHERE ids_before IS NOT NULL
"""
