"""Ad-hoc SQL over named sets of Spark tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelworks.sources.datasets import read_table

DATABASES = {
    "ledger": ("run_log", "log_tasks", "holidays"),
    "snapshot": ("participant_snapshot", "holidays"),
}


def query_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    query: str,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL query against the named ``tables``, binding ``:name`` parameters from ``args``.

    The tables are bound as common table expressions. No view persists after the call, and DDL or DML
    statements such as ``DROP`` or ``INSERT`` fail to parse in that position.

    This prevents accidental writes but is not a sandbox: ``query`` must be trusted. Like any Spark SQL,
    it runs with the session's privileges, so it can access other files and tables and call JVM methods.
    Pass untrusted values through ``args``.
    """
    ctes = ", ".join(f"`{name}` AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} (\n{escaped_query}\n)", args=dict(args or {}), **tables
    )


def query_database(
    spark: SparkSession,
    data_dir: str,
    database: str,
    query: str,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run ``query`` against one of the ``DATABASES``, reading its tables from ``data_dir``."""
    if database not in DATABASES:
        raise ValueError(
            f"unknown database {database!r}; choose from {sorted(DATABASES)}"
        )
    tables = {name: read_table(spark, data_dir, name) for name in DATABASES[database]}
    return query_tables(spark, tables, query, args)
