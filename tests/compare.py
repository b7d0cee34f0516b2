"""Helpers for building small DataFrames and comparing results."""

import importlib
import importlib.util
from collections import Counter
from pathlib import Path

import duckdb

from panelworks.plans.index import JOBS
from panelworks.workspace import create_small_dataframe


def frame(spark, schema, *records):
    """Create a DataFrame from tuples in ``schema`` order; missing trailing values are null."""
    return create_small_dataframe(
        spark, [dict(zip(schema.names, record)) for record in records], schema
    ).coalesce(2)


def rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        _to_tuples(table), key=lambda row: [(value is not None, value) for value in row]
    )


def get_reference_sql(job_name):
    """Return the reference SQL that defines the job's expected output, or None if it has none."""
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), job_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows (including duplicates), in any row order."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    mismatch_count = len(extra) + len(missing)
    assert (
        not mismatch_count
    ), f"extra: {str(extra[:3])[:600]}; missing: {str(missing[:3])[:600]}"


def _to_tuples(table):
    return zip(*(column.to_pylist() for column in table.columns))


def _to_multiset(table):
    def round_float(value):
        return float(f"{value:.12g}") if isinstance(value, float) else value

    return Counter(tuple(map(round_float, row)) for row in _to_tuples(table))
