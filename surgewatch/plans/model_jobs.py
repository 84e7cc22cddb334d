"""Training and scoring the account classifier."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.operators.classifier import account_features, classifier_pipeline, holdout_split, score, verdict_labels
from surgewatch.plans.checkpoints import work_dir
from surgewatch.sources.search_log import valid_requests
from surgewatch.sources.tables import read_table


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_features(valid_requests(read_table(spark, tables_dir, "search_log")))


def train_model(spark: SparkSession, tables_dir: str, model_dir: str):
    """Fit on the training accounts, evaluate on held-out accounts, save.
    Returns (model, metrics DataFrame)."""
    feats = _features(spark, tables_dir)
    labelled = feats.join(verdict_labels(read_table(spark, tables_dir, "user_reviews")), "uid", "inner").persist()
    train, test = holdout_split(labelled)
    model = classifier_pipeline().fit(train)
    model.write().overwrite().save(model_dir)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")
    ).first()
    base = test.agg(F.avg("label").alias("bots")).first()["bots"]
    rows = [
        ("train_accounts", float(train.count())),
        ("test_accounts", float(stats["n"])),
        ("test_auc", float(auc)),
        ("test_accuracy", float(stats["acc"]) if stats["acc"] is not None else None),
        ("test_bot_share", float(base) if base is not None else None),
    ]
    labelled.unpersist()
    return model, spark.createDataFrame(rows, "metric string, value double")


def train_bot_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the account classifier; returns held-out quality metrics."""
    model_dir = model_dir or work_dir(spark, "bot-classifier")
    return train_model(spark, tables_dir, model_dir)[1]


def score_accounts(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Bot probability of every account with current-period requests, from a
    saved model in `model_dir`, or from one trained now."""
    if model_dir is None:
        model_dir = work_dir(spark, "bot-classifier")
        model, _ = train_model(spark, tables_dir, model_dir)
    else:
        model = PipelineModel.load(model_dir)
    return score(model, _features(spark, tables_dir))
