"""Model the probability that a flight is delayed or cancelled.

The model is a logistic regression on airline, departure airport and UTC hour. All features are
known at scheduling time; anything recorded later is excluded to avoid data leakage.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.errors import NoTrainingDataError
from flightloom.functions.flights import is_disrupted
from flightloom.functions.times import to_utc
from flightloom.storage import materialize

_FEATURES = ["airline", "departure_airport", "departure_hour"]

# Feature hashing bounds the model size and gives null or unseen values a weight of zero.
_NUM_HASH_FEATURES = 2**16

# L2 penalty, in equivalent training rows. Shrinks rare airports and airlines toward the mean.
_REGULARIZATION_ROWS = 10.0

# Additional optimizer iterations do not change how the flights rank.
_MAX_ITERATIONS = 25


@dataclass(frozen=True)
class RiskMetrics:
    """Evaluation metrics for the risk scores of flights with a known status."""

    row_count: int
    area_under_roc: float | None
    """``None`` unless both disrupted and undisrupted flights are present."""

    brier_score: float | None
    """The mean squared error of the risk scores."""


def _with_features(flights: DataFrame) -> DataFrame:
    return flights.withColumn(
        "departure_hour", F.hour(to_utc("departure_time")).cast("string")
    )


def _aggregate_weighted_labels(flights: DataFrame, keys: list[str]) -> DataFrame:
    """Group flights with a non-null status by ``keys`` and label, weighted by row count."""
    return materialize(
        flights.where(F.isnotnull("status"))
        .groupBy(*keys, is_disrupted().cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )


def train_risk_model(flights: DataFrame, model_path: str) -> None:
    """Fit the model on flights with a non-null status and save it to a new directory.

    Flights with the same features and label are aggregated into one weighted row, so the cost of
    an optimizer iteration does not depend on the number of flights.
    """
    training_data = _aggregate_weighted_labels(_with_features(flights), _FEATURES)
    row_count = training_data.agg(F.sum("weight")).first()[0]
    if not row_count:
        raise NoTrainingDataError("no training flight has a status")
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARIZATION_ROWS / row_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    Pipeline(stages=[hasher, regression]).fit(training_data).save(model_path)


def score_flights(flights: DataFrame, model_path: str) -> DataFrame:
    """Score flights with the saved model, adding a ``risk`` probability between 0 and 1."""
    scored = PipelineModel.load(model_path).transform(_with_features(flights))
    return scored.select(
        *flights.columns, vector_to_array("probability")[1].alias("risk")
    )


def evaluate_risk_scores(scored: DataFrame) -> RiskMetrics:
    """Evaluate the risk scores from `score_flights` against actual outcomes."""
    outcomes = _aggregate_weighted_labels(scored, ["risk"])
    weight = F.col("weight")
    brier_expr = F.sum(weight * (F.col("risk") - F.col("label")) ** 2) / F.sum(weight)
    labels_differ = F.min("label") < F.max("label")
    row_count, brier, has_both_classes = outcomes.agg(
        F.sum(weight), brier_expr, labels_differ
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="weight"
    )
    return RiskMetrics(
        row_count or 0,
        evaluator.evaluate(outcomes) if has_both_classes else None,
        brier,
    )
