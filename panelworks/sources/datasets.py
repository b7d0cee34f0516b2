"""Read and write the Parquet input tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelworks.files import FileSystem
from panelworks.functions.times import day_of
from panelworks.schemas import LEDGER_PARTITION_COLUMN, TABLES, ColumnMismatchError


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the declared columns from a table's Parquet file or directory, raising if any are missing."""
    return _read_with_declared_schema(spark, data_dir, table_name).select(
        TABLES[table_name].names
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_with_merged_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table with the merged schema of all its files, so that a load can reject unexpected columns."""
    return spark.read.parquet(get_table_path(data_dir, table_name), mergeSchema=True)


def read_partitioned_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``run_log``, including ``LEDGER_PARTITION_COLUMN`` if present, so that gates can prune partitions."""
    runs = _read_with_declared_schema(spark, data_dir, "run_log")
    return runs.select(
        *TABLES["run_log"].names, *({LEDGER_PARTITION_COLUMN} & set(runs.columns))
    )


def write_partitioned_ledger(run_log: DataFrame, data_dir: str) -> None:
    """Write ``run_log`` partitioned by run start date. The table must not already exist in ``data_dir``."""
    runs = run_log.withColumn(LEDGER_PARTITION_COLUMN, day_of("started_at")).hint(
        "rebalance", LEDGER_PARTITION_COLUMN
    )
    runs.write.parquet(
        get_table_path(data_dir, "run_log"), partitionBy=LEDGER_PARTITION_COLUMN
    )


def list_ledger_partitions(spark: SparkSession, data_dir: str) -> dict[date, str]:
    """Return the partition directory names of ``run_log`` by date, or an empty dict if it isn't date-partitioned."""
    location = get_table_path(data_dir, "run_log")
    names = (
        path.rpartition("/")[2]
        for path in FileSystem(spark, location).matches(
            location, f"{LEDGER_PARTITION_COLUMN}=*"
        )
    )
    return {date.fromisoformat(name.partition("=")[2]): name for name in names}


def require_columns(spark: SparkSession, location: str, table_name: str) -> None:
    """Raise ``ColumnMismatchError`` if the files at ``location`` lack a column declared for ``table_name``.

    With an explicit schema, Spark would fill a missing column with nulls, and a load would publish them.
    """
    actual_columns = {column.lower() for column in spark.read.parquet(location).columns}
    missing_columns = [
        column for column in TABLES[table_name].names if column not in actual_columns
    ]
    if missing_columns:
        raise ColumnMismatchError(
            f"missing columns in {location}: {', '.join(missing_columns)}"
        )


def _read_with_declared_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    location = get_table_path(data_dir, table_name)
    require_columns(spark, location, table_name)
    return spark.read.schema(TABLES[table_name]).parquet(location)
