"""Predict which participants will drop out by the next load."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelworks.functions.text import is_non_empty, parse_instant, tag_list
from panelworks.functions.times import day_of
from panelworks.models.common import (
    ModelStore,
    feature_columns,
    fit_classifier,
    positive_probability,
)
from panelworks.operators.dates import broadcast_days
from panelworks.operators.history import get_participant_loads
from panelworks.workspace import save

_TAG_BUCKETS = 1 << 12


def build_dropout_examples(history: DataFrame) -> DataFrame:
    """Build point-in-time features for each participant and load, excluding the latest load.

    The ``dropped`` label is true if the participant is missing from the next load.
    """
    window = Window.partitionBy("id").orderBy("import_date")
    tenure_days = F.datediff("import_date", day_of(parse_instant("created_at")))
    features = {
        "no_login_url": ~is_non_empty("profile_url"),
        "tenure_doublings": F.floor(F.log2(F.greatest(tenure_days, F.lit(1)))),
        "unknown_tenure": tenure_days.isNull(),
        "came_back": F.lag("position").over(window) < F.col("position") - 1,
    }
    examples = get_participant_loads(history).select(
        "id",
        "position",
        "next_date",
        (~F.lead("import_date").over(window).eqNullSafe(F.col("next_date"))).alias(
            "dropped"
        ),
        F.sort_array(tag_list("tags")).alias("tag_list"),
        *feature_columns(features),
    )
    return examples.filter("next_date IS NOT NULL").drop("next_date")


def _compute_dropout_log_odds(examples: DataFrame) -> DataFrame:
    """Compute, for each load, the smoothed log-odds of a participant dropping out by the next load.

    This feature controls for load-wide effects, such as a partial import, so the other features
    capture participant-level risk rather than differences between loads.
    """
    dropped_count = F.count_if("dropped") + 0.5
    retained_count = F.count_if(~F.col("dropped")) + 0.5
    return examples.groupBy("position").agg(
        F.log(dropped_count / retained_count).alias("loss_odds")
    )


def backtest(history: DataFrame, store: ModelStore) -> DataFrame:
    """Predict ``p_drop`` for each participant in the second-latest load, training on all earlier loads.

    Scores assume that the latest load has a typical dropout rate. That load supplies only the
    ground-truth labels for the recorded area under the ROC curve.
    """
    scoring_position = history.select("import_date").distinct().count() - 2
    path = store.new_path()
    with save(build_dropout_examples(history)) as examples:
        feature_names = examples.frame.drop(
            "id", "position", "dropped", "tag_list"
        ).columns
        past_examples = examples.frame.filter(F.col("position") < scoring_position)
        load_log_odds = save(
            _compute_dropout_log_odds(past_examples),
            usual=F.zeroifnull(F.median("loss_odds")),
        )
        training = past_examples.join(
            broadcast_days(load_log_odds.frame), "position"
        ).selectExpr(*feature_names, "loss_odds", "tag_list", "int(dropped) AS label")
        tag_encoder = HashingTF(
            inputCol="tag_list",
            outputCol="tag_vector",
            numFeatures=_TAG_BUCKETS,
            binary=True,
        )
        model = fit_classifier(
            training,
            [*feature_names, "loss_odds", "tag_vector"],
            path,
            encoders=[tag_encoder],
        )
        # With fewer than three loads there is no training data, so no participants are scored.
        holdout = examples.frame.filter(
            (F.col("position") == scoring_position) & (F.col("position") > 0)
        )
        holdout = holdout.withColumn("loss_odds", F.lit(load_log_odds.metrics["usual"]))
        scores = save(
            model.transform(holdout).select(
                "id", "dropped", positive_probability().alias("p_drop")
            ),
            dropped_ids=F.count_if("dropped"),
        )
    auc = None
    if 0 < scores.metrics["dropped_ids"] < scores.rows:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_drop", numBins=0)
        auc = evaluator.evaluate(
            scores.frame.selectExpr("p_drop", "int(dropped) AS label")
        )
    store.record(path, scored_ids=scores.rows, area_under_roc=auc, **scores.metrics)
    return scores.frame
