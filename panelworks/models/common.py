"""Shared helpers for model training, persistence and scoring."""

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from panelworks.schemas import DOUBLE, STRING, struct
from panelworks.sources.parquet import ParquetTable
from panelworks.workspace import save

log = logging.getLogger(__name__)

METRICS_SCHEMA = struct(model_path=STRING, metric=STRING, value=DOUBLE)

_PRIOR_WEIGHT = 0.5
# Gradient summation order across tasks causes floating-point differences; rounding makes scores reproducible.
_SCORE_DIGITS = 6


class ModelStore:
    """A directory with one subdirectory per fitted model and a table of evaluation metrics."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.metrics = ParquetTable(spark, f"{folder}/metrics", METRICS_SCHEMA)

    def new_path(self) -> str:
        return f"{self.folder}/model-{uuid.uuid4().hex}"

    def record(self, model_path: str, **metrics: float | None) -> None:
        log.info("%s: %s", model_path, metrics)
        rows = [
            {"model_path": model_path, "metric": name, "value": value}
            for name, value in metrics.items()
        ]
        self.metrics.append_records(rows)


def feature_columns(features: Mapping[str, Column]) -> list[Column]:
    """Cast features to double and replace nulls with 0."""
    return [
        F.zeroifnull(feature.cast("double")).alias(name)
        for name, feature in features.items()
    ]


def fit_classifier(
    examples: DataFrame,
    feature_names: Sequence[str],
    path: str,
    encoders: Sequence[Transformer] = (),
) -> PipelineModel:
    """Fit a logistic regression on the binary (0/1) ``label``, save it to ``path``, and return the reloaded model.

    Duplicate examples are aggregated into weighted rows, so each solver iteration scans only distinct
    examples rather than the full history. One pseudo-example per class, with weight 0.5 and zero or empty
    features, acts as a prior that keeps the fit well-defined when the input is empty or has only one class.
    """
    weighted_examples = examples.groupBy(*examples.columns).agg(
        F.count("*").cast("double").alias("weight")
    )
    default_features = [
        (F.array() if isinstance(column.dataType, ArrayType) else F.lit(0))
        .cast(column.dataType)
        .alias(column.name)
        for column in examples.drop("label").schema
    ]
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("label"),
        F.lit(_PRIOR_WEIGHT).alias("weight"),
        *default_features,
    )
    stages = [
        *encoders,
        VectorAssembler(inputCols=list(feature_names), outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=30, tol=1e-4),
    ]
    with save(weighted_examples.unionByName(prior)) as training:
        Pipeline(stages=stages).fit(training.frame).save(path)
    return PipelineModel.load(path)


def positive_probability() -> Column:
    """Extract the probability of label 1 from the output of a ``fit_classifier`` model."""
    return F.round(vector_to_array(F.col("probability"))[1], _SCORE_DIGITS)
