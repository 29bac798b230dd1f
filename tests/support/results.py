"""Helpers for collecting and comparing query results."""

from pathlib import Path

import duckdb
import pytest

from layover.statements import load_statement, with_ctes
from tests.support.rows import SCHEMAS


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return in_order(zip(*(column.to_pylist() for column in arrow_table.columns)))


def in_order(rows):
    """Sort rows with nulls first, comparing floats last because they may differ by rounding."""

    def sort_key(row):
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is not None, type(value).__name__, value) for value in values]

    return sorted(map(tuple, rows), key=sort_key)


def run_sql(sql, data_dir):
    """Run DuckDB SQL against a data directory and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        return result.columns, in_order(result.fetchall())


def run_reference_query(query, data_dir):
    """Run a DuckDB query with the shared CTEs against a data directory and return sorted rows."""
    return run_sql(with_ctes(query), data_dir)[1]


def assert_matches_reference_sql(df, analysis_name, data_dir):
    """Assert that a DataFrame matches the output of the reference SQL for ``analysis_name``."""
    columns, expected = run_sql(load_statement(analysis_name), data_dir)
    assert df.columns == columns, (df.columns, columns)
    assert_same_rows(collect_sorted_rows(df), expected)


def assert_same_rows(actual, expected):
    """Assert that rows match, including duplicates, ignoring order and float rounding errors."""
    for actual_row, expected_row in zip(in_order(actual), in_order(expected)):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(value, rel=1e-9) if type(value) is float else value
                for value in expected_row
            ]
            assert (
                list(actual_row) == approx_row
            ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def get_physical_plan(df, capsys):
    """Return a DataFrame's formatted physical plan."""
    df.explain("formatted")
    return capsys.readouterr().out


def list_parquet_files(directory):
    """Find Parquet part files recursively. Spark never reuses names, so rewrites are detectable."""
    return set(Path(directory).rglob("part-*.parquet"))
