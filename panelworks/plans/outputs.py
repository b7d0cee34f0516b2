"""Access to the tables in a job's output directory."""

from pyspark.sql import DataFrame, SparkSession

from panelworks.functions.times import day_of
from panelworks.jobs.run_ledger import RunLedger
from panelworks.schemas import TABLES
from panelworks.sources.datasets import (
    list_ledger_partitions,
    require_columns,
    get_table_path,
)
from panelworks.sources.parquet import ParquetTable
from panelworks.workspace import new_folder_path


class OutputTables:
    """Output tables stored under ``folder``, which defaults to a new directory in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = str(folder) if folder else new_folder_path(spark, "job")

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.folder}/{name}")

    def starting_as(self, name: str, data_dir: str, source_name: str) -> ParquetTable:
        """Return the table ``name``. If new, initialize it from the input ``source_name`` without copying data."""
        table = ParquetTable(self.spark, f"{self.folder}/{name}", TABLES[source_name])
        if not table.current().number:
            table.adopt(self._checked(data_dir, source_name))
        return table

    def run_log(self, data_dir: str) -> ParquetTable:
        """Return the ledger table, partitioned by run start date. If new, initialize it from the input ledger."""
        table = ParquetTable(
            self.spark,
            f"{self.folder}/run_log",
            TABLES["run_log"],
            day_of("started_at"),
        )
        if not table.current().number:
            table.adopt(
                self._checked(data_dir, "run_log"),
                list_ledger_partitions(self.spark, data_dir),
            )
        return table

    def participants(self, data_dir: str) -> ParquetTable:
        """Return the import target table. If new, initialize it from the stored snapshot."""
        return self.starting_as("participants", data_dir, "participant_snapshot")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def ledger(self) -> RunLedger:
        return RunLedger(self.spark, f"{self.folder}/ledger")

    def _checked(self, data_dir: str, source_name: str) -> str:
        path = get_table_path(data_dir, source_name)
        require_columns(self.spark, path, source_name)
        return path
