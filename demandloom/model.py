"""Codes, column groups and schema definitions for the demand tables.

A planning system calculates, per plant (``werk``), each *carrier's* daily demand over a fixed
horizon. A carrier is an article for one customer and vehicle class; an *item* is a plant, usage
code and article; a *run* is one calculation (``rechnung``) for one plant at one timestamp.
"""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Calculation types: the weekly main run and the two side calculations.
MAIN_TYPE = "SY"
CALCULATION_TYPES = (MAIN_TYPE, "B2", "B3")

# Special vehicle classes by group: pre-series, kits, scrap, replacement and class OT.
CLASS_GROUPS = {
    "vs": ("VS",),
    "ckd": ("CKD",),
    "aussch": ("ZM52", "ZM72"),
    "ers": ("ZM54", "ZM74"),
    "ot": ("OT",),
}

# Sentinel week under which the mart reports the demand accumulated before a run's first day.
CUMULATIVE_WEEK = "1900-01"
CUMULATIVE_WEEK_START = date(1900, 1, 1)

# Feed formats: date patterns and the fixed-width layout of 217 days, each with four 7-character quantities.
START_DATE_FORMAT = "ddMMyyyy"
RUN_TIME_FORMAT = "ddMMyyyyHHmmss"
HORIZON_DAYS = 217
STAGES = ("ra", "ep", "zp8", "we")
FIELD_WIDTH = 7
DAY_WIDTH = len(STAGES) * FIELD_WIDTH
PACKED_LENGTH = HORIZON_DAYS * DAY_WIDTH

# Keys.
CARRIER_ID_COLUMN = "bedarfstraeger_id"
RECORD_ID_COLUMN = "bedarfslauf_id"
DELIVERY_KEY = ("etl_year", "etl_month", "etl_day")
PARTITION_COLUMNS = ("rechnung", "laufdatum", "werk")
MAIN_RUN_KEY = ("werk", "laufdatum_ts")
RUN_KEY = ("rechnung", *MAIN_RUN_KEY)
RECORD_KEY = (RECORD_ID_COLUMN, *RUN_KEY)
RUN_ITEM_KEY = (*MAIN_RUN_KEY, "item_id")

# Column groups, each in table order.
ITEM_FIELDS = ("werk", "verwenkz", "sachnr_karte")
CARRIER_FIELDS = (*ITEM_FIELDS, "zp8_werk", "werk_kunde", "kunde", "fzgklasse")
LEAD_TIME_FIELDS = (
    "vorltage_inspektion",
    "vorltage_betrieb",
    "vorltage_sicherheit",
    "vorltage_ra",
)
LIMIT_FIELDS = ("maxtage", "mintage", "minmenge")
PLANNING_CODES = ("smm", "sve", "sva", "me", "be", "tol")
PLANNING_FIELDS = (
    "laufkennzeichen",
    "index_fuwoche",
    *LEAD_TIME_FIELDS,
    *LIMIT_FIELDS,
    *PLANNING_CODES,
)
QUANTITY_COLUMNS = tuple(f"menge_{stage}" for stage in STAGES)
CUMULATIVE_COLUMNS = tuple(f"menge_kum_{stage}" for stage in STAGES)
HEADER_FIELDS = (*PLANNING_FIELDS, *CUMULATIVE_COLUMNS, "startdatum", "mengenkz")
ITEM_ATTRIBUTES = (
    "verwenkz",
    "sachnr_karte",
    *PLANNING_FIELDS,
    "startdatum",
    "mengenkz",
)
TOTAL_COLUMNS = tuple(f"menge_ges_{stage}" for stage in STAGES)
COMPARISON_MEASURES = ("menge_b2", "menge_b3", "menge_zp8_lastrun")
CLASS_MEASURES = tuple(f"menge_zp8_{group}" for group in CLASS_GROUPS)
MART_KEY = (
    "item_id",
    "laufdatum",
    "laufdatum_ts",
    "werk",
    *ITEM_ATTRIBUTES,
    "iso_week",
)

_STORED_TYPES = {
    "laufdatum_ts": TimestampType(),
    **dict.fromkeys(("startdatum", "bedarfstag", "invdate", "valid_to"), DateType()),
    **dict.fromkeys(LEAD_TIME_FIELDS, DoubleType()),
    **dict.fromkeys(
        (*LIMIT_FIELDS, *CUMULATIVE_COLUMNS, *QUANTITY_COLUMNS), IntegerType()
    ),
    **dict.fromkeys(
        (*TOTAL_COLUMNS, *COMPARISON_MEASURES, *CLASS_MEASURES, "workdays"), LongType()
    ),
}


def _schema(
    columns: Iterable[str], types: Mapping[str, DataType] = _STORED_TYPES
) -> StructType:
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in columns]
    )


_RUN_COLUMNS = ("rechnung", "laufdatum", "laufdatum_ts", "werk")

FEED_SCHEMA = _schema(
    (
        "fsd_werk",
        "fsd_verwkz",
        *CARRIER_FIELDS[2:],
        "rechnung",
        "laufdatum",
        *HEADER_FIELDS,
        "mengen",
        "filler",
        *DELIVERY_KEY,
        "etl_time",
    ),
    types=dict.fromkeys(DELIVERY_KEY, IntegerType()),
)
CARRIER_SCHEMA = _schema((CARRIER_ID_COLUMN, *CARRIER_FIELDS, "laufdatum_ts"))
RUN_SCHEMA = _schema(
    (CARRIER_ID_COLUMN, RECORD_ID_COLUMN, *_RUN_COLUMNS, *HEADER_FIELDS)
)
QUANTITY_SCHEMA = _schema(
    (
        RECORD_ID_COLUMN,
        "bedarfsmenge_id",
        *_RUN_COLUMNS,
        "bedarfstag",
        *QUANTITY_COLUMNS,
    )
)
MART_SCHEMA = _schema(
    (*MART_KEY, *TOTAL_COLUMNS, *COMPARISON_MEASURES, *CLASS_MEASURES)
)
WORKDAY_SCHEMA = _schema((*MAIN_RUN_KEY, "iso_week", "workdays", "item_id"))
PROGRESS_SCHEMA = _schema(("item_id", *MAIN_RUN_KEY))
STOCKTAKE_SCHEMA = _schema(("werk", "invdate", "valid_to"))
LINE_SCHEMA = _schema(("raw_line",))
