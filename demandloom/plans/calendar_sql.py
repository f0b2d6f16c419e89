"""DuckDB reference SQL for :mod:`demandloom.plans.calendar`."""

from demandloom.plans import common_sql as sql
from demandloom.plans.loads_sql import with_feed_loaded
from demandloom.plans.mart_sql import WEEKLY_MART_LOAD
from demandloom.plans.runs_sql import CURRENT_DAYS, MAIN_RUN_DAYS, MAIN_RUN_WEEKS

# The field positions of the two fixed-width files, as (start, length).
PLANT_REFERENCE_PARSE = """
SELECT substr(raw_line, 1, 2) AS kartenart, substr(raw_line, 4, 30) AS beschreibung,
       substr(raw_line, 35, 2) AS tgn_sis_werk, substr(raw_line, 38, 4) AS tgn_tma,
       substr(raw_line, 43, 2) AS tgn_dispowerk, substr(raw_line, 46, 15) AS pr_nummer,
       substr(raw_line, 62, 2) AS tgn_auftragsart, substr(raw_line, 65, 2) AS fsd_werk,
       substr(raw_line, 68, 1) AS fsd_verwendung, substr(raw_line, 71, 3) AS fabrikkalenderwerk,
       substr(raw_line, 74, 2) AS fti_tgn_segment, substr(raw_line, 77, 2) AS prisma_gruppierung
FROM plant_reference
"""

FACTORY_CALENDAR_PARSE = """
SELECT substr(raw_line, 1, 2) AS werk, substr(raw_line, 4, 10) AS datum,
       substr(raw_line, 15, 3) AS tag_im_jahr, substr(raw_line, 19, 2) AS woche_im_jahr,
       substr(raw_line, 22, 2) AS tag_in_woche, substr(raw_line, 25, 2) AS periode,
       substr(raw_line, 28, 2) AS at_in_periode, substr(raw_line, 31, 2) AS woche_in_periode,
       substr(raw_line, 34, 1) AS at_in_woche, substr(raw_line, 38, 3) AS tma,
       substr(raw_line, 45, 2) AS anzahl_schichten, substr(raw_line, 48, 2) AS fruehschicht,
       substr(raw_line, 51, 2) AS spaetschicht, substr(raw_line, 54, 2) AS nachtschicht,
       substr(raw_line, 57, 1) AS anliefertag, substr(raw_line, 61, 2) AS periode_jahr
FROM factory_calendar
"""

PLANT_REFERENCE_LOOKUP = f"""
SELECT * FROM ({PLANT_REFERENCE_PARSE})
WHERE trim(fabrikkalenderwerk, ' ') = '07' AND trim(tgn_sis_werk, ' ') = '07' AND trim(fsd_verwendung, ' ') = '1'
"""

_DATE = sql.parse_timestamp("datum", "[0-9]{2}[.][0-9]{2}[.][0-9]{4}", "%d.%m.%Y")

CALENDAR_DAYS = f"""
SELECT werk, datum, periode,
       if(trim(periode_jahr, ' ') = '', year(datum)::VARCHAR, '20' || periode_jahr) AS periode_jahr,
       (dayofweek(datum) + 1)::INTEGER AS dow, {sql.iso_week("datum")} AS iso_week,
       if({sql.parse_integer("anzahl_schichten")} > 0, 1, 0) AS workday
FROM (SELECT * REPLACE (({_DATE})::DATE AS datum) FROM ({FACTORY_CALENDAR_PARSE}))
WHERE trim(tma, ' ') = ''
"""

CALENDAR_VALIDATION = f"""
WITH days AS (SELECT * FROM ({CALENDAR_DAYS}) WHERE datum IS NOT NULL)
SELECT werk, datum, 'missing' AS problem
FROM (SELECT werk, unnest(generate_series(min(datum), max(datum), INTERVAL 1 DAY))::DATE AS datum
      FROM days GROUP BY werk)
ANTI JOIN days USING (werk, datum)
UNION ALL
SELECT werk, datum, 'shift_conflict' FROM days GROUP BY ALL HAVING count(DISTINCT workday) > 1
UNION ALL
SELECT werk, datum, 'period_conflict' FROM days GROUP BY ALL HAVING count(DISTINCT (periode, periode_jahr)) > 1
"""

WORKDAYS_PER_WEEK = f"""
SELECT werk, periode, periode_jahr, iso_week, count(DISTINCT [datum]) FILTER (workday = 1) AS workdays
FROM ({CALENDAR_DAYS})
GROUP BY ALL
"""

PLANT_CALENDAR_LOOKUP = f"""
SELECT days.*, weeks.workdays AS week_workdays
FROM (SELECT * EXCLUDE (workday), max(workday) AS workday FROM ({CALENDAR_DAYS}) GROUP BY ALL) AS days
JOIN ({WORKDAYS_PER_WEEK}) AS weeks USING (werk, periode, periode_jahr, iso_week)
WHERE werk = '46' AND periode_jahr = '2026'
"""

WORKDAYS_SINCE_STOCKTAKE = f"""
SELECT werk, '1900-01' AS iso_week, count(DISTINCT (datum, periode, periode_jahr)) FILTER (workday = 1) AS workdays
FROM ({CALENDAR_DAYS}) JOIN stocktake_dates USING (werk)
WHERE valid_to = DATE '9999-12-31' AND datum BETWEEN invdate AND DATE '2026-11-01'
GROUP BY ALL
"""

_USAGES = f"""
SELECT DISTINCT trim(fabrikkalenderwerk, ' ') AS werk, lpad(trim(fsd_verwendung, ' '), 2, '0') AS fsd_verwendung
FROM ({PLANT_REFERENCE_PARSE})
WHERE trim(fsd_werk, ' ') = trim(tgn_sis_werk, ' ')
"""

WORKDAYS_PER_USAGE_WEEK = (
    f"SELECT * FROM ({_USAGES}) JOIN ({WORKDAYS_PER_WEEK}) USING (werk)"
)

WORKDAYS_SINCE_STOCKTAKE_BY_USAGE = (
    f"SELECT * FROM ({_USAGES}) JOIN ({WORKDAYS_SINCE_STOCKTAKE}) USING (werk)"
)

_RUN_WORKDAYS = f"""
SELECT werk, laufdatum_ts, iso_week,
       coalesce(weekly.workdays, weekly_usage.workdays, counted.workdays, counted_usage.workdays) AS workdays, item_id
FROM ({WEEKLY_MART_LOAD})
LEFT JOIN ({WORKDAYS_PER_WEEK}) AS weekly USING (werk, iso_week)
LEFT JOIN ({WORKDAYS_PER_USAGE_WEEK}) AS weekly_usage USING (werk, iso_week)
LEFT JOIN ({WORKDAYS_SINCE_STOCKTAKE}) AS counted USING (werk, iso_week)
LEFT JOIN ({WORKDAYS_SINCE_STOCKTAKE_BY_USAGE}) AS counted_usage USING (werk, iso_week)
"""

MART_WORKDAYS = f"SELECT * EXCLUDE (laufdatum_ts) FROM ({_RUN_WORKDAYS})"

FEED_TO_WORKDAYS = with_feed_loaded(_RUN_WORKDAYS)

DEMAND_PER_WORKDAY = f"""
WITH demand AS (
    SELECT werk, laufdatum_ts, item_id, iso_week, sum(menge_zp8)::BIGINT AS menge_zp8
    FROM ({MAIN_RUN_WEEKS}) WHERE iso_week <> '' GROUP BY ALL
), weeks AS (
    SELECT werk, iso_week, count(DISTINCT datum) FILTER (workday = 1) AS workdays FROM ({CALENDAR_DAYS}) GROUP BY ALL
)
SELECT *, menge_zp8 / nullif(workdays, 0) AS per_workday FROM demand LEFT JOIN weeks USING (werk, iso_week)
"""

DEMAND_ON_CLOSED_DAYS = f"""
WITH days AS (SELECT werk, datum AS bedarfstag, max(workday) AS workday FROM ({CALENDAR_DAYS}) GROUP BY ALL)
SELECT werk, laufdatum_ts, bedarfstag, if(workday = 0, 'closed', 'not_in_calendar') AS reason,
       count(DISTINCT bedarfslauf_id) AS records, sum(menge_zp8)::BIGINT AS menge_zp8
FROM {sql.PADDED_QUANTITIES} LEFT JOIN days USING (werk, bedarfstag)
WHERE rechnung = 'SY' AND menge_zp8 > 0 AND bedarfstag IS NOT NULL AND workday IS DISTINCT FROM 1
GROUP BY ALL
"""

PERIOD_DEMAND = f"""
WITH periods AS (
    SELECT DISTINCT ON (werk, datum) werk, datum AS bedarfstag, periode_jahr, periode
    FROM ({CALENDAR_DAYS})
    WHERE trim(periode, ' ') <> ''
    ORDER BY periode_jahr, periode
)
SELECT werk, laufdatum_ts, item_id, periode_jahr, periode, {sql.sums()}
FROM ({MAIN_RUN_DAYS}) LEFT JOIN periods USING (werk, bedarfstag)
GROUP BY ALL
"""

_TOTAL_LEAD_TIME = " + ".join(
    f"if(isfinite(vorltage_{component}) AND vorltage_{component} > 0, vorltage_{component}, 0)"
    for component in ("inspektion", "betrieb", "sicherheit", "ra")
)

LEAD_TIME_SHIFT = f"""
WITH plants AS (
    SELECT werk, max(datum) AS last_day, list_sort(list(DISTINCT datum) FILTER (workday = 1)) AS working
    FROM ({CALENDAR_DAYS}) WHERE datum IS NOT NULL GROUP BY werk
), demand AS (
    SELECT werk, item_id, bedarfstag, menge_zp8, ceil(round({_TOTAL_LEAD_TIME}, 1)) AS lead_days
    FROM ({CURRENT_DAYS}) WHERE bedarfstag IS NOT NULL AND menge_zp8 <> 0
), placed AS (
    SELECT *, len([one FOR one IN working IF one <= bedarfstag]) - lead_days AS place
    FROM demand LEFT JOIN plants USING (werk)
)
SELECT werk, item_id, CASE WHEN place >= 1 AND bedarfstag <= last_day THEN working[place::BIGINT] END AS need_day,
       sum(menge_zp8)::BIGINT AS menge_zp8
FROM placed
GROUP BY ALL
"""

MART_WITH_CALENDAR = f"""
WITH days AS (
    SELECT * FROM ({CALENDAR_DAYS}) WHERE datum IS NOT NULL
), assigned AS (
    SELECT DISTINCT ON (werk, verwenkz) *
    FROM (SELECT trim(fsd_werk, ' ') AS werk, lpad(trim(fsd_verwendung, ' '), 2, '0') AS verwenkz,
                 trim(fabrikkalenderwerk, ' ') AS calendar
          FROM ({PLANT_REFERENCE_PARSE})
          WHERE trim(fsd_werk, ' ') = trim(tgn_sis_werk, ' '))
    WHERE calendar IN (SELECT werk FROM days)
    ORDER BY calendar <> werk, calendar
), mart AS (
    SELECT * EXCLUDE (calendar), if(iso_week = '1900-01', NULL, {sql.WEEK_START}) AS week_start,
           strftime(week_start, '%Y-%m') AS demand_month, coalesce(calendar, werk) AS calendar_werk
    FROM ({WEEKLY_MART_LOAD}) LEFT JOIN assigned USING (werk, verwenkz)
), counts AS (
    SELECT werk AS calendar_werk, iso_week, count(DISTINCT datum) FILTER (workday = 1) AS workdays
    FROM days GROUP BY ALL
    UNION ALL
    SELECT * FROM ({WORKDAYS_SINCE_STOCKTAKE})
)
SELECT * FROM mart LEFT JOIN counts USING (calendar_werk, iso_week)
"""
