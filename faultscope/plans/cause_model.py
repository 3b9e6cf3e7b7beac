"""Jobs that train and apply the keyword cause model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope import catalogs
from faultscope.operators import similarity
from faultscope.plans.crash_log import analysed_crashes, crash_rows
from faultscope.sources.tables import read_table

TRAINING = "training_examples"


def training_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled crash descriptions."""
    return read_table(spark, folder, TRAINING)


def train_cause_model(spark: SparkSession, folder: str) -> DataFrame:
    """Seed keys plus keys trained from the labelled examples."""
    return similarity.train_cause_model(training_examples(spark, folder))


def extract_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered keyword list and key of each training description."""
    return similarity.extract_keywords(training_examples(spark, folder))


def predict_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Best model cause of each crash from its fault type and backtrace."""
    return similarity.predict_cause(crash_rows(spark, folder), train_cause_model(spark, folder))


def analyze_crashes_ml(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity-based triage of every crash with load-based severity."""
    out = similarity.analyze_ml(crash_rows(spark, folder), train_cause_model(spark, folder))
    return out.select("record_seq", "model_key", "probable_cause", "severity", "confidence", "ml_prediction")


def similar_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Causes of all model keys similar to each distinct fault type."""
    return similarity.similar_causes(crash_rows(spark, folder), train_cause_model(spark, folder))


def cause_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Share of training examples per cause."""
    return similarity.cause_probabilities(training_examples(spark, folder))


def common_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Trained causes ranked by example count."""
    return similarity.common_causes(training_examples(spark, folder))


def history_examples(analysed: DataFrame) -> DataFrame:
    """Training examples from analysed crash history: text and label from the cause."""
    return analysed.select(
        F.col("record_seq").alias("example_id"),
        F.concat(F.col("fault_type"), F.lit(" "), F.col("probable_cause")).alias("description"),
        F.col("probable_cause").alias("cause"),
    )


def retrain_from_history(analysed: DataFrame, min_rows: int = catalogs.HISTORY_MIN_ROWS) -> DataFrame:
    """Model trained on analysed history when it holds more than ``min_rows`` rows, else the seeds.

    The label is part of the training text, so no accuracy is reported.
    """
    spark = analysed.sparkSession
    if analysed.limit(min_rows + 1).count() <= min_rows:
        return similarity.seed_model(spark)
    return similarity.train_cause_model(history_examples(analysed))


def train_from_history(spark: SparkSession, folder: str) -> DataFrame:
    """Cause model retrained from the rule-triaged crash history."""
    return retrain_from_history(analysed_crashes(spark, folder))


def model_holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How often the cause model is right about the latest fifth of the labelled examples."""
    return similarity.holdout_accuracy(read_table(spark, folder, "training_examples"))
