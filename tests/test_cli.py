"""End-to-end tests for the command-line interface."""

import pytest

from demandloom.cli import main
from demandloom.model import STOCKTAKE_SCHEMA
from demandloom.operators.calendar import OPEN_END_DATE
from demandloom.sources.mart_table import MartTable
from tests.building import (
    make_assignment_line,
    make_calendar_line,
    day,
    write_landing_file,
    record,
    write_parquet_file,
)
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def read_mart_demand(spark, path):
    demand_df = (
        MartTable(spark, str(path))
        .read()
        .filter("menge_ges_zp8 > 0 AND iso_week > '1900-01'")
    )
    return collect_sorted_tuples(demand_df, "iso_week", "menge_ges_zp8")


def test_batch_pipeline_from_landing_to_workdays(spark, run, tmp_path):
    write_landing_file(
        tmp_path / "landing", record(zp8=5), record("FAULTY", startdatum="made up")
    )
    run("validate --landing @landing --target @checked")
    run("load --landing @checked/verdict=accepted --store @store --day 2026-09-08")
    run("mart --store @store --mart @mart")
    assert read_mart_demand(spark, tmp_path / "mart") == [("2026-37", 5)]

    write_landing_file(
        tmp_path / "landing",
        record(delivered=8, zp8=6),
        record(run=7, delivered=8, zp8=9),
    )
    run(
        "refresh --landing @landing --store @store --mart @mart --day 2026-09-15 --rebuild-stale"
    )
    assert read_mart_demand(spark, tmp_path / "mart") == [
        ("2026-37", 6),
        ("2026-38", 9),
    ]

    (tmp_path / "calendar.txt").write_text(
        "\n".join(make_calendar_line("07", day(n))["raw_line"] for n in range(4))
    )
    (tmp_path / "plants.txt").write_text(
        make_assignment_line("07", "1", "07")["raw_line"]
    )
    write_parquet_file(
        tmp_path / "stocktakes",
        STOCKTAKE_SCHEMA,
        [{"werk": "07", "invdate": day(1), "valid_to": OPEN_END_DATE}],
    )
    source_args = "--calendar @calendar.txt --plant-reference @plants.txt --stocktakes @stocktakes --as-of 2026-09-09"
    for output, flag in (("own", ""), ("all", "--all-matches")):
        run(f"workdays --mart @mart {source_args} --output @{output} {flag}")
        workdays_df = (
            spark.read.parquet(str(tmp_path / output))
            .select("iso_week", "workdays")
            .dropna()
            .distinct()
        )
        assert collect_sorted_tuples(workdays_df) == [("1900-01", 2), ("2026-37", 4)]

    run(
        "query run_weeks_as_of --tables @store --moment 2026-09-10T00:00 --plant 07 --output @as-of"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "as-of")).filter("menge_zp8 > 0"), "menge_zp8"
    ) == [(6,)]


def test_streaming_pipeline_from_landing_to_mart(spark, run, tmp_path):
    write_landing_file(tmp_path / "landing", record(zp8=5))
    run("stream-load --landing @landing --store @store --checkpoint @load")
    run(
        "stream-mart --headers @store/stored_runs.parquet --store @store --mart @mart --checkpoint @refresh"
    )
    assert read_mart_demand(spark, tmp_path / "mart") == [("2026-37", 5)]


def test_query_prints_rows_and_does_not_overwrite_existing_output(
    run, odd_snapshot, capsys
):
    run(f"query plant_reference_lookup --tables {odd_snapshot} --usage 1")
    assert "Süd" in capsys.readouterr().out
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run(f"query pending_runs --tables {odd_snapshot} --output @")


def test_help_lists_queries_with_descriptions(run, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    assert "carrier_churn The carriers that each run keeps" in " ".join(
        capsys.readouterr().out.split()
    )
