"""Machine learning jobs. Each predictive model is saved under ``output_dir`` with its holdout error."""

from pyspark.sql import DataFrame, SparkSession

from panelworks.models import dropout, run_duration, run_failure
from panelworks.models.common import ModelStore
from panelworks.models.error_families import error_families
from panelworks.plans.outputs import OutputTables
from panelworks.sources.datasets import read_table, read_tables


def _get_model_store(spark: SparkSession, output_dir: str | None) -> ModelStore:
    return ModelStore(spark, OutputTables(spark, output_dir).folder)


def run_failure_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict failure probability at run start, and score the ledger's last two weeks."""
    tables = read_tables(spark, data_dir, "run_log", "gate_rules", "holidays")
    return run_failure.backtest(*tables, _get_model_store(spark, output_dir))


def run_duration_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict duration at run start, and score the journal's last three days."""
    return run_duration.backtest(
        read_table(spark, data_dir, "run_events"), _get_model_store(spark, output_dir)
    )


def participant_dropout_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict participant dropout by the next load, and score the second most recent load."""
    return dropout.backtest(
        read_table(spark, data_dir, "snapshot_history"),
        _get_model_store(spark, output_dir),
    )


def error_message_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster error messages that describe the same fault, and write them to the ``error_families`` table."""
    clusters = error_families(read_table(spark, data_dir, "run_log"))
    return OutputTables(spark, output_dir).replace("error_families", clusters)
