"""Helpers for comparing Spark results with DuckDB queries over the same snapshot."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from demandloom.sources.snapshot import SCHEMAS


def connect_duckdb(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = Path(snapshot_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def fetch_sql_rows(snapshot_dir: str, query: str) -> list[dict]:
    """Run a query in DuckDB and return its rows as dictionaries."""
    with connect_duckdb(snapshot_dir) as connection:
        return connection.sql(query).to_arrow_table().to_pylist()


def collect_spark_rows(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with naive UTC timestamps."""
    return _strip_timezones(df.toArrow()).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    rows = collect_spark_rows(df.select(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def shuffles_unaggregated_quantities(df: DataFrame) -> bool:
    """Return whether the physical plan shuffles rows of the quantity table before aggregating them."""

    def outputs_unaggregated_quantities(node) -> bool:
        if node.nodeName().startswith("Scan parquet"):
            return "bedarfsmenge_id" in node.relation().schema().toDDL()
        children = node.children()
        has_unaggregated_input = any(
            [
                outputs_unaggregated_quantities(children.apply(i))
                for i in range(children.size())
            ]
        )
        if has_unaggregated_input and "Exchange" in node.nodeName():
            shuffles.append(node)
        return has_unaggregated_input and "Aggregate" not in node.nodeName()

    shuffles = []
    plan = df._jdf.queryExecution().executedPlan()
    outputs_unaggregated_quantities(
        plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )
    return bool(shuffles)


def assert_matches_sql(df: DataFrame, snapshot_dir: str, query: str) -> int:
    """Assert that columns, types and rows (including duplicates) match the DuckDB result. Return the row count."""
    actual = _strip_timezones(df.toArrow())
    with connect_duckdb(snapshot_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
        assert [(f.name, f.type) for f in actual.schema] == [
            (f.name, f.type) for f in expected.schema
        ]
        assert actual.num_rows == expected.num_rows
        fields_floats_last = sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        order_by = ", ".join(f'"{field.name}"' for field in fields_floats_last)
        actual, expected = (
            connection.from_arrow(table).order(order_by).to_arrow_table()
            for table in (actual, expected)
        )
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for row_index, pair in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
            ):
                assert _values_equal(*pair), (
                    name,
                    [
                        table.slice(row_index, 1).to_pylist()
                        for table in (actual, expected)
                    ],
                )
    return actual.num_rows


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _strip_timezones(table: pa.Table) -> pa.Table:
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))
