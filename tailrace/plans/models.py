"""Spark ML training and scoring for bank transaction models."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.functions.text import normalize_code
from tailrace.functions.times import MICROS_PER_DAY, period_number
from tailrace.session import logger, materialize, new_run_folder
from tailrace.sources.tables import read_table

FAILURE_FEATURES = (
    "txn_type",
    "channel",
    "currency",
    "size",
    "not_positive",
    "day_sin",
    "day_cos",
    "night",
)
SEGMENT_FEATURES = ("log_txns", "log_amount", "transfer_share")


@dataclass(frozen=True)
class ModelQuality:
    """Evaluation metrics comparing predicted failure probabilities with actual outcomes."""

    transactions: int
    failure_share: float | None
    mean_probability: float | None
    area_under_roc: float | None


def build_failure_features(txns: DataFrame) -> DataFrame:
    """Build features from fields known before a transaction's outcome, plus the ``failed`` label.

    Amounts are bucketed in steps of 0.25 on a natural log scale and timestamps by hour, so the
    number of distinct feature combinations doesn't grow with the number of transactions.
    """
    hour = F.pmod(period_number("txn_date", MICROS_PER_DAY // 24), F.lit(24))
    return txns.withColumn("hour", hour).select(
        "txn_id",
        F.expr("double(status = 'FAILED') AS failed"),
        *(
            normalize_code(name).alias(name)
            for name in ("txn_type", "channel", "currency")
        ),
        F.expr("floor(4 * log1p(abs(amount_etb))) / 4 AS size"),
        F.expr("double(amount_etb <= 0) AS not_positive"),
        F.expr("sin(pi() * hour / 12) AS day_sin"),
        F.expr("cos(pi() * hour / 12) AS day_cos"),
        F.expr("double(hour < 4) AS night"),
    )


def train_failure_model(txns: DataFrame, model_path: str) -> None:
    """Fit a logistic regression that predicts transaction failure and save it to a new path.

    All transactions are used but scanned only once: rows with the same label and features are
    aggregated into one weighted row, and the optimizer iterates over those. Categorical features
    are hashed, so the model size is fixed and unseen categories need no special handling.

    The base rate uses a Jeffreys prior (half a failure and half a success). With no training data
    every probability is 0.5, and an unobserved outcome gets a small but nonzero probability.
    """
    prior = txns.sparkSession.range(2).selectExpr(
        "double(id) AS failed", "0.5D AS count"
    )
    observed = build_failure_features(txns).groupBy("failed", *FAILURE_FEATURES).count()
    training_data = materialize(
        observed.unionByName(prior.coalesce(1), allowMissingColumns=True)
    )
    hasher = FeatureHasher(
        inputCols=list(FAILURE_FEATURES), outputCol="features", numFeatures=1 << 14
    )
    regression = LogisticRegression(
        labelCol="failed", weightCol="count", family="binomial", regParam=1e-3, tol=1e-4
    )
    Pipeline(stages=[hasher, regression]).fit(training_data).save(model_path)


def score_failures(txns: DataFrame, model_path: str) -> DataFrame:
    """Score transactions with a saved model, returning ``txn_id, failed, failure_probability``."""
    scored = PipelineModel.load(model_path).transform(build_failure_features(txns))
    probability = vector_to_array(F.col("probability"))[1].alias("failure_probability")
    return scored.select("txn_id", F.col("failed").cast("boolean"), probability)


def measure_quality(scores: DataFrame) -> ModelQuality:
    """Evaluate ``score_failures`` output against the true labels, using at most 10,001 bins."""
    bins = scores.groupBy(F.expr("floor(failure_probability * 10000)")).agg(
        F.count_if("failed"), F.count_if(~scores.failed), F.sum("failure_probability")
    )
    failures = successes = probability_sum = concordant_pairs = 0
    for _, bin_failures, bin_successes, bin_probability_sum in sorted(bins.collect()):
        concordant_pairs += bin_failures * (successes + bin_successes / 2)
        failures = failures + bin_failures
        successes = successes + bin_successes
        probability_sum += bin_probability_sum
    total = failures + successes
    total_pairs = failures * successes
    return ModelQuality(
        transactions=total,
        failure_share=failures / total if total else None,
        mean_probability=probability_sum / total if total else None,
        area_under_roc=concordant_pairs / total_pairs if total_pairs else None,
    )


def txn_failure_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 5, 1, tzinfo=UTC),
) -> DataFrame:
    """Train the failure model on transactions before ``cutoff`` and score those at or after it."""
    txns = read_table(spark, data_dir, "bank_txns")
    model_path = new_run_folder(spark)
    train_failure_model(txns.filter(txns.txn_date < cutoff), model_path)
    scores = materialize(
        score_failures(txns.filter(txns.txn_date >= cutoff), model_path)
    )
    logger.info("failure model %s: %s", model_path, measure_quality(scores))
    return scores


def build_account_features(txns: DataFrame) -> DataFrame:
    """Build per-account features: log transaction count, log mean amount and transfer share."""
    return txns.groupBy("account_id").agg(
        F.expr("ln(count(*)) AS log_txns"),
        F.expr("log1p(double(sum(abs(amount_etb))) / count(*)) AS log_amount"),
        F.expr("count_if(txn_type = 'TRANSFER') / count(*) AS transfer_share"),
    )


def train_segments(
    features: DataFrame, model_path: str, num_segments: int = 5
) -> PipelineModel:
    """Standardize the features, fit k-means, and save the fitted pipeline to a new path."""
    stages = [
        VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(k=num_segments, predictionCol="segment", seed=1, maxIter=40, tol=0.01),
    ]
    model = Pipeline(stages=stages).fit(features)
    model.save(model_path)
    return model


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the accounts into five segments of similar behaviour."""
    features = materialize(
        build_account_features(read_table(spark, data_dir, "bank_txns"))
    )
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    segmented = train_segments(features, new_run_folder(spark)).transform(features)
    return segmented.select("account_id", *SEGMENT_FEATURES, "segment")
