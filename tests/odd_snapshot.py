"""Generate a small random snapshot with many edge cases. All data, including malformed text, is synthetic.

Values are drawn from short lists, so duplicate keys, collisions and ties are far more common than in real data.
"""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from demandloom import model
from tests.building import (
    StoreRows,
    make_assignment_line,
    make_calendar_line,
    pack_quantities,
    record,
    write_snapshot,
)

_INT32_MAX = 2**31 - 1
_MAIN_RUN_TIMES = [
    datetime(2026, 9, 19, 1, 46, 46) + timedelta(weeks=weeks)
    for weeks in (-3, -2, -1, 0, 1)
]
_RUNS = [
    *[("SY", run_ts) for run_ts in _MAIN_RUN_TIMES],
    ("B2", _MAIN_RUN_TIMES[1]),
    ("B3", datetime(2026, 9, 6, 23, 59, 59)),
    ("sy", _MAIN_RUN_TIMES[2]),
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "   ",
    " +7 ",
    "-12",
    "1.5",
    "1e2",
    "\t5",
    "1 2",
    "-",
    "٣",
    "2147483648",
    "-2147483648",
]
_EDGE_CASE_FIELDS = [
    "       ",
    "     12",
    "-000003",
    "+4     ",
    "12 3456",
    "0000ä01",
    "00001.5",
    "000001\n",
    "😀000001",
]


def write_edge_case_snapshot(folder: Path, seed: int) -> str:
    """Write the snapshot and return its folder."""
    rng = Random(seed)
    carriers = _generate_carriers(rng)
    headers, quantities = _generate_stored_runs(rng, carriers)
    stable_item = _generate_stable_item_with_outlier()
    known_carriers = [*carriers[2:], *stable_item.carriers.values()]
    loaded_runs = [
        ("07", _MAIN_RUN_TIMES[0]),
        ("07", _MAIN_RUN_TIMES[2]),
        ("07", _MAIN_RUN_TIMES[2]),
        ("31", datetime(2026, 8, 1)),
    ]
    return write_snapshot(
        folder,
        demand_feed=_generate_feed(rng, carriers),
        stored_carriers=[
            row | {"werk": _randomize_plant_padding(rng, row["werk"])}
            for row in known_carriers
        ],
        stored_runs=headers + stable_item.runs,
        stored_quantities=quantities + stable_item.quantities,
        mart_progress=[
            {"item_id": "x", "werk": werk, "laufdatum_ts": run_ts}
            for werk, run_ts in loaded_runs
        ],
        factory_calendar=_generate_calendar(rng),
        plant_reference=_generate_assignments(),
        stocktake_dates=_generate_stocktakes(),
    )


def _maybe_edge_case(rng: Random, default, *edge_cases, share: float = 0.15):
    return rng.choice(edge_cases) if rng.random() < share else default


def _randomize_plant_padding(rng: Random, plant: str) -> str:
    return _maybe_edge_case(rng, plant, plant.lstrip("0"), share=0.3)


def _generate_carriers(rng: Random) -> list[dict]:
    carriers_by_id = {}
    for _ in range(45):
        fields = {
            "werk": rng.choice(["07", "07", "31", "31", "6A"]),
            "verwenkz": _maybe_edge_case(rng, "01", "02", None, "  "),
            "sachnr_karte": _maybe_edge_case(
                rng, rng.choice([" HQ4400170", " A1", " Ö2"]), "A1", "", None, " a1"
            ),
            "zp8_werk": rng.choice(["07", None]),
            "werk_kunde": rng.choice(["07", "31", "6A", " 31", "", None]),
            "kunde": rng.choice(["K1", "K2"]),
            "fzgklasse": rng.choice(
                ["T7A"] * 6
                + ["VS", "OT", "CKD", "ZM52", "ZM72", "ZM54", "vs", "", None]
            ),
        }
        carrier_id = "|".join(
            value.strip(" ") for value in fields.values() if value is not None
        )
        carriers_by_id[carrier_id] = fields | {
            model.CARRIER_ID_COLUMN: carrier_id,
            "laufdatum_ts": _maybe_edge_case(rng, _MAIN_RUN_TIMES[0], None),
        }
    return list(carriers_by_id.values())


def _generate_stored_runs(
    rng: Random, carriers: list[dict]
) -> tuple[list[dict], list[dict]]:
    headers, quantities = [], []
    for rechnung, run_ts in _RUNS:
        for carrier in carriers:
            is_header_only_run = (
                carrier["werk"] == "6A" and run_ts == _MAIN_RUN_TIMES[-1]
            )
            for _ in range(_maybe_edge_case(rng, 1, 0, 2, share=0.3)):
                header = _generate_header(rng, carrier, rechnung, run_ts)
                headers += [header] * _maybe_edge_case(rng, 1, 0, 2)
                if not is_header_only_run and rng.random() < 0.9:
                    quantities += _generate_daily_quantities(rng, header, run_ts.date())
    rng.shuffle(quantities)
    return headers, quantities


def _generate_stable_item_with_outlier() -> StoreRows:
    rows = StoreRows()
    for run_ts, zp8 in zip(_MAIN_RUN_TIMES, (50, 50, 5000, 50, 50), strict=True):
        rows.add(
            "STEADY",
            0,
            {21: zp8, 28: zp8},
            laufdatum=f"{run_ts:%d%m%Y%H%M%S}",
            laufdatum_ts=run_ts,
        )
    return rows


def _generate_header(
    rng: Random, carrier: dict, rechnung: str, run_ts: datetime
) -> dict:
    laufdatum = f"{run_ts:%d%m%Y%H%M%S}"
    edge_case_lead_times = (None, -1.0, 0.05, 2.5, 900.0, float("nan"), float("inf"))
    header = {
        model.CARRIER_ID_COLUMN: carrier[model.CARRIER_ID_COLUMN],
        model.RECORD_ID_COLUMN: _maybe_edge_case(
            rng,
            f"{carrier[model.CARRIER_ID_COLUMN]}|{rechnung}|{laufdatum}",
            "shared",
            share=0.05,
        ),
        "rechnung": rechnung,
        "laufdatum": laufdatum,
        "laufdatum_ts": run_ts,
        "werk": _randomize_plant_padding(rng, carrier["werk"]),
        **{
            name: _maybe_edge_case(rng, 0.7, *edge_case_lead_times, share=0.05)
            for name in model.LEAD_TIME_FIELDS
        },
        **{
            name: _maybe_edge_case(rng, 4, None, -2, 0, 30, _INT32_MAX)
            for name in model.LIMIT_FIELDS
        },
        **{
            name: _maybe_edge_case(
                rng, rng.randrange(99), None, _INT32_MAX, -_INT32_MAX
            )
            for name in model.CUMULATIVE_COLUMNS
        },
        "me": _maybe_edge_case(rng, "ST", "KG", None),
        "startdatum": _maybe_edge_case(
            rng, run_ts.date(), None, date(2026, 8, 1), date(2026, 12, 30)
        ),
    }
    return header | _maybe_edge_case(
        rng, {}, *[{name: None} for name in (*model.RUN_KEY, "laufdatum")], share=0.03
    )


def _generate_daily_quantities(
    rng: Random, header: dict, start_date: date
) -> list[dict]:
    dates = [start_date + timedelta(days=offset) for offset in range(24)]
    dates += [date(2026, 12, 31), date(2027, 1, 3), date(2027, 1, 4)]
    return [
        header
        | {
            "bedarfsmenge_id": f"{header[model.RECORD_ID_COLUMN]}|{demand_date}",
            "bedarfstag": _maybe_edge_case(rng, demand_date, None, share=0.03),
        }
        | {
            name: _maybe_edge_case(rng, rng.randrange(9), 0, 0, None, -5, _INT32_MAX)
            for name in model.QUANTITY_COLUMNS
        }
        for demand_date in dates
        for _ in range(_maybe_edge_case(rng, 1, 0, 2))
    ]


def _generate_feed(rng: Random, carriers: list[dict]) -> list[dict]:
    runs = [
        _RUNS[2],
        _RUNS[5],
        ("SY", datetime(2026, 10, 3, 2)),
        ("SY", datetime(2026, 10, 10, 23, 30)),
    ]
    run_key_overrides = [{"rechnung": value} for value in (None, "", " SY")] + [
        {"fsd_werk": value} for value in (None, "", "7")
    ]
    run_key_overrides += [
        {"laufdatum": value}
        for value in (None, "31022026020000", "0310202602000", "03102026240000")
    ]
    records = []
    for delivery_date in (date(2026, 9, 30), date(2026, 10, 4), date(2026, 10, 11)):
        for rechnung, run_ts in rng.sample(runs, 3):
            for carrier in rng.choices(carriers, k=10):
                raw = record(
                    **{name: carrier[name] for name in model.CARRIER_FIELDS[2:]},
                    **dict(
                        zip(
                            model.DELIVERY_KEY,
                            delivery_date.timetuple()[:3],
                            strict=True,
                        )
                    ),
                    **{
                        name: _maybe_edge_case(rng, "015", *_EDGE_CASE_NUMBERS)
                        for name in ("vorltage_ra", "menge_kum_zp8")
                    },
                    fsd_werk=carrier["werk"],
                    fsd_verwkz=_maybe_edge_case(rng, carrier["verwenkz"], "03", " 01"),
                    rechnung=rechnung,
                    laufdatum=f"{run_ts:%d%m%Y%H%M%S}",
                    startdatum=_maybe_edge_case(
                        rng,
                        f"{run_ts:%d%m%Y}",
                        None,
                        "30022026",
                        "1102026",
                        "01102026 ",
                    ),
                    mengen=_generate_packed_text(rng),
                ) | _maybe_edge_case(rng, {}, *run_key_overrides)
                duplicate = raw | {"etl_time": "093000", "filler": "x"}
                records += _maybe_edge_case(
                    rng,
                    [raw],
                    [raw, raw],
                    [raw, duplicate],
                    [raw, raw | {"mengen": None}],
                )
    return records


def _generate_packed_text(rng: Random) -> str | None:
    demand_offsets = rng.sample(range(model.HORIZON_DAYS), 60)
    text = pack_quantities(
        {
            offset: [rng.choice([0, 5, 9_999_999]) for _ in model.STAGES]
            for offset in demand_offsets
        }
    )
    corrupted = "".join(
        _maybe_edge_case(rng, text[pos : pos + 7], *_EDGE_CASE_FIELDS)
        for pos in range(0, len(text), 7)
    )
    padded = text.replace("0000005", "      5")
    return _maybe_edge_case(
        rng,
        text,
        None,
        "",
        text[:100],
        text[:99] + "-",
        text + "zz",
        corrupted,
        padded,
        share=0.35,
    )


def _generate_calendar(rng: Random) -> list[dict]:
    lines = [
        {"raw_line": text}
        for text in ("", "WK DATUM", "07 01.09.2026", "** ENDE ÜBER **")
    ]
    lines += [
        make_calendar_line("07", "31.02.2026"),
        make_calendar_line("07", "1.9.2026"),
    ]
    for plant, num_days in (("07", 160), ("31", 75), ("52", 160), ("46", 40)):
        for calendar_date in (
            date(2026, 8, 1) + timedelta(days=offset) for offset in range(num_days)
        ):
            for _ in range(_maybe_edge_case(rng, 1, 0, 2, 2)):
                line = make_calendar_line(
                    plant,
                    calendar_date,
                    shifts=_maybe_edge_case(
                        rng,
                        "02" if calendar_date.weekday() < 5 else "00",
                        "00",
                        " 1",
                        "-1",
                        "x2",
                        "",
                    ),
                    periode=_maybe_edge_case(
                        rng, f"{calendar_date.month:02d}", "13", "", share=0.05
                    ),
                    periode_jahr=_maybe_edge_case(rng, f"{calendar_date:%y}", "", " 7"),
                    tma=_maybe_edge_case(rng, "", "A1", share=0.05),
                )
                lines.append(line)
    return lines


def _generate_assignments() -> list[dict]:
    return [
        {"raw_line": ""},
        make_assignment_line("07", "1", "07", beschreibung="Süd"),
        make_assignment_line("07", "1", " 07"),
        make_assignment_line("07", "1", "52"),
        make_assignment_line("07", "2", "52"),
        make_assignment_line("07", " ", "07"),
        make_assignment_line("31", "1", "99"),
        make_assignment_line("31", "2", "31", tgn_sis_werk="07"),
        make_assignment_line("6A", "1", "31"),
    ]


def _generate_stocktakes() -> list[dict]:
    open_end_date = date(9999, 12, 31)
    rows = [
        ("07", date(2026, 9, 1), open_end_date),
        ("07", date(2026, 10, 1), open_end_date),
        ("07", date(2026, 8, 1), date(2026, 8, 31)),
        ("31", date(2026, 12, 1), open_end_date),
        ("31", date(2026, 8, 1), None),
        ("52", date(2026, 11, 1), open_end_date),
        ("52", None, open_end_date),
        (None, date(2026, 8, 1), open_end_date),
    ]
    return [dict(zip(model.STOCKTAKE_SCHEMA.names, row, strict=True)) for row in rows]
