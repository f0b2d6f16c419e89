"""Builders for small test input tables. All articles, customers and quantities are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandloom import model
from demandloom.sources.fixed_width import (
    CALENDAR_LAYOUT,
    PLANT_REFERENCE_LAYOUT,
    Layout,
)
from demandloom.sources.snapshot import SCHEMAS
from demandloom.sources.store import Store, StorePaths

MONDAY = date(2026, 9, 7)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``MONDAY``, the first day of ISO week 2026-37."""
    return MONDAY + timedelta(days=offset)


def run_time(offset: int, hour: int = 2) -> datetime:
    """Return a naive UTC datetime on the date given by :func:`day`."""
    return datetime(MONDAY.year, MONDAY.month, MONDAY.day, hour) + timedelta(
        days=offset
    )


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from rows. Missing columns are null, and timestamps are interpreted as UTC."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from rows given as dictionaries or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, row_dicts), schema)


def write_parquet_file(path: Path, schema: StructType, rows: Iterable[Mapping]) -> None:
    """Write the rows as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_snapshot(snapshot_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write a snapshot and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet_file(
            snapshot_dir / f"{name}.parquet", schema, tables.get(name, [])
        )
    return str(snapshot_dir)


def pack_quantities(quantities_by_day: Mapping[int, Sequence[int]]) -> str:
    """Pack the four quantities for each day index into a fixed-width string, filling missing days with zeros."""
    return "".join(
        f"{value:07d}"
        for day_index in range(model.HORIZON_DAYS)
        for value in quantities_by_day.get(day_index, (0, 0, 0, 0))
    )


def record(
    article: str = "A1", run: int = 0, delivered: int = 1, zp8: int = 3, **fields
) -> dict:
    """Build a valid raw record for plant 07 with demand on its first day. ``run`` and ``delivered`` are day offsets."""
    delivery_date = day(delivered)
    defaults = {
        **dict.fromkeys(
            (*model.LEAD_TIME_FIELDS, *model.LIMIT_FIELDS, *model.CUMULATIVE_COLUMNS),
            "010",
        ),
        **dict.fromkeys(("fsd_werk", "zp8_werk", "werk_kunde"), "07"),
        **dict(
            zip(
                model.DELIVERY_KEY,
                (delivery_date.year, delivery_date.month, delivery_date.day),
                strict=True,
            )
        ),
        "fsd_verwkz": "01",
        "sachnr_karte": f" {article}   ",
        "kunde": "K1",
        "fzgklasse": "T7A ",
        "rechnung": "SY",
        "laufdatum": f"{run_time(run):%d%m%Y%H%M%S}",
        "startdatum": f"{day(run):%d%m%Y}",
        "mengen": pack_quantities({0: (1, 2, zp8, 4)}),
        "etl_time": "040000",
    }
    return defaults | fields


def write_landing_file(landing_dir: Path, *records: Mapping) -> str:
    """Write records from a single delivery to a new file in the landing directory."""
    partition_dir = landing_dir.joinpath(
        *[f"{name}={records[0][name]}" for name in model.DELIVERY_KEY]
    )
    file_schema = StructType(
        [
            column
            for column in model.FEED_SCHEMA
            if column.name not in model.DELIVERY_KEY
        ]
    )
    write_parquet_file(
        partition_dir / f"part-{len(list(landing_dir.rglob('*.parquet')))}.parquet",
        file_schema,
        records,
    )
    return str(landing_dir)


@dataclass
class StoreRows:
    """Builder that accumulates rows for the three store tables, one record at a time."""

    carriers: dict[str, dict] = field(default_factory=dict)
    runs: list[dict] = field(default_factory=list)
    quantities: list[dict] = field(default_factory=list)

    def add(
        self, article: str, run: int, zp8: Mapping[int | None, int | None], **fields
    ) -> "StoreRows":
        """Add a carrier, its run header and its daily quantities. ``zp8`` is keyed by day offset; RA is 10 times ZP8."""
        row = {
            "werk": "07",
            "verwenkz": "01",
            "sachnr_karte": article,
            "kunde": "K1",
            "fzgklasse": "T7A",
            "rechnung": "SY",
            "laufdatum": f"{run_time(run):%d%m%Y%H%M%S}",
            "laufdatum_ts": run_time(run).replace(tzinfo=UTC),
            "startdatum": day(run),
        } | fields
        carrier_key = [
            row[name].strip()
            for name in model.CARRIER_FIELDS
            if row.get(name) is not None
        ]
        row[model.CARRIER_ID_COLUMN] = "|".join(carrier_key)
        row[model.RECORD_ID_COLUMN] = row["bedarfsmenge_id"] = "|".join(
            [*carrier_key, row["rechnung"], row["laufdatum"]]
        )
        self.carriers.setdefault(row[model.CARRIER_ID_COLUMN], row)
        self.runs.append(row)
        for offset, quantity in zp8.items():
            date_field = {"bedarfstag": None if offset is None else day(offset)}
            self.quantities.append(
                row
                | date_field
                | {"menge_zp8": quantity, "menge_ra": quantity and 10 * quantity}
            )
        return self

    def store(self, spark: SparkSession) -> Store:
        """Return the tables as a ``Store`` of DataFrames."""
        return Store(
            make_df(spark, model.CARRIER_SCHEMA, self.carriers.values()),
            make_df(spark, model.RUN_SCHEMA, self.runs),
            make_df(spark, model.QUANTITY_SCHEMA, self.quantities),
        )

    def write(self, snapshot_dir: Path) -> StorePaths:
        """Write the tables as unpartitioned Parquet files."""
        tables = {"stored_runs": self.runs, "stored_quantities": self.quantities}
        return StorePaths.under(
            write_snapshot(
                snapshot_dir, stored_carriers=self.carriers.values(), **tables
            )
        )


def make_calendar_line(
    plant: str,
    calendar_date: date | str,
    shifts: str = "02",
    periode: str = "09",
    **fields: str,
) -> dict:
    """Build a fixed-width line of the factory calendar."""
    date_str = (
        calendar_date if isinstance(calendar_date, str) else f"{calendar_date:%d.%m.%Y}"
    )
    return _make_fixed_width_line(
        CALENDAR_LAYOUT,
        werk=plant,
        datum=date_str,
        anzahl_schichten=shifts,
        periode=periode,
        **fields,
    )


def make_assignment_line(plant: str, usage: str, calendar: str, **fields: str) -> dict:
    """Build a plant reference line that assigns a calendar to a plant and usage."""
    defaults = {
        "tgn_sis_werk": plant,
        "fsd_werk": plant,
        "fsd_verwendung": usage,
        "fabrikkalenderwerk": calendar,
    }
    return _make_fixed_width_line(PLANT_REFERENCE_LAYOUT, **defaults | fields)


def _make_fixed_width_line(layout: Layout, **fields: str) -> dict:
    line = ""
    for name, (start, length) in layout.items():
        line = line.ljust(start - 1) + fields.get(name, "").ljust(length)
    return {"raw_line": line}
