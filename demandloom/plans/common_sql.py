"""DuckDB expressions and views shared by the reference queries.

The queries read the snapshot's tables by name and return timezone-naive UTC timestamps.
"""


def parse_integer(expr: str) -> str:
    """Return SQL that parses a string as an integer, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({expr} AS INTEGER) END"


def parse_timestamp(expr: str, regex: str, timestamp_format: str) -> str:
    """Return SQL that parses a timestamp string if it fully matches ``regex`` and round-trips unchanged."""
    parsed = f"try_strptime({expr}, '{timestamp_format}')"
    return f"""CASE WHEN regexp_full_match({expr}, '{regex}') AND year({parsed}) > 0
                    AND strftime({parsed}, '{timestamp_format}') = {expr} THEN {parsed} END"""


def iso_week(date_expr: str) -> str:
    """Return SQL for a date's ISO week label, which is empty for a null date."""
    return f"coalesce(printf('%04d-%02d', isoyear({date_expr}), week({date_expr})), '')"


def sums(source_prefix: str = "menge", target_prefix: str = "menge") -> str:
    """Return SQL that sums the four ``source_prefix`` quantity columns and aliases them with ``target_prefix``."""
    return ", ".join(
        f"sum({source_prefix}_{stage})::BIGINT AS {target_prefix}_{stage}"
        for stage in ("ra", "ep", "zp8", "we")
    )


ITEM_ID = (
    "concat_ws('|', trim(werk, ' '), trim(verwenkz, ' '), trim(sachnr_karte, ' '))"
)
WEEK_START = "try_strptime(iso_week || '-1', '%G-%V-%u')::DATE"
PADDED_PLANT = "CASE WHEN length(werk) = 1 THEN '0' || werk ELSE werk END"
IS_REGULAR_CLASS = (
    "fzgklasse NOT IN ('CKD', 'OT', 'VS', 'ZM52', 'ZM54', 'ZM72', 'ZM74')"
)
HAS_RUN_KEY = "rechnung IS NOT NULL AND werk IS NOT NULL AND laufdatum_ts IS NOT NULL"
LATEST_DELIVERY_FIRST = "etl_year DESC, etl_month DESC, etl_day DESC"
CARRIER_FIELDS = "werk, verwenkz, sachnr_karte, zp8_werk, werk_kunde, kunde, fzgklasse"
PARAMETERS = "vorltage_inspektion, vorltage_betrieb, vorltage_sicherheit, vorltage_ra, maxtage, mintage, minmenge"
PLANNING_FIELDS = (
    f"laufkennzeichen, index_fuwoche, {PARAMETERS}, smm, sve, sva, me, be, tol"
)
HEADER_FIELDS = f"{PLANNING_FIELDS}, menge_kum_ra, menge_kum_ep, menge_kum_zp8, menge_kum_we, startdatum, mengenkz"
RUN_COLUMNS = f"bedarfstraeger_id, bedarfslauf_id, rechnung, laufdatum, laufdatum_ts, werk, {HEADER_FIELDS}"

_SELECT_UTC_FROM = (
    "SELECT * REPLACE (make_timestamp(epoch_us(laufdatum_ts)) AS laufdatum_ts) FROM"
)
CARRIERS = f"({_SELECT_UTC_FROM} stored_carriers)"
RUNS = f"({_SELECT_UTC_FROM} stored_runs)"
QUANTITIES = f"({_SELECT_UTC_FROM} stored_quantities)"
PROGRESS = f"({_SELECT_UTC_FROM} mart_progress)"

_SELECT_PADDED_FROM = f"SELECT * REPLACE ({PADDED_PLANT} AS werk) FROM"
PADDED_CARRIERS = f"({_SELECT_PADDED_FROM} {CARRIERS})"
PADDED_RUNS = f"({_SELECT_PADDED_FROM} {RUNS} WHERE {HAS_RUN_KEY})"
PADDED_QUANTITIES = f"({_SELECT_PADDED_FROM} {QUANTITIES} WHERE {HAS_RUN_KEY})"
