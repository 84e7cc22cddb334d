"""An account classifier trained on analysts' verdicts.

Features are per-account request traits of the current folder (the same
traits the group reports average) plus click behaviour and account age.
Labels are each reviewed account's latest verdict: bot 1, human 0; unsure
verdicts are left out. A standardised logistic regression (Spark ML) keeps
training and scoring on the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.operators.profile import with_request_flags

FEATURES = [
    "log_reqs",
    "no_js_rate",
    "rss_rate",
    "limit_rate",
    "log_queries",
    "log_ips",
    "log_uas",
    "clicks_per_req",
    "no_click_share",
    "age_days",
    "unknown_age",
]


def account_features(requests: DataFrame, default_limit: str = "10") -> DataFrame:
    """One feature row per account with current-folder requests."""
    flagged = with_request_flags(requests.filter(F.col("source") == "current"), default_limit)
    clicks = F.aggregate(
        F.col("result"),
        F.lit(0).cast("long"),
        lambda acc, r: acc + F.when(r["clicks"].isNotNull(), F.size(r["clicks"])).otherwise(0).cast("long"),
    )
    any_click = F.exists("result", lambda r: r["clicks"].isNotNull())
    per = flagged.withColumn("_clicks", clicks).withColumn("_no_click", ~any_click)
    agg = per.groupBy("uid").agg(
        F.count(F.lit(1)).alias("reqs"),
        F.avg(F.col("no_js").cast("double")).alias("no_js_rate"),
        F.avg(F.col("has_rss").cast("double")).alias("rss_rate"),
        F.avg(F.col("odd_limit").cast("double")).alias("limit_rate"),
        F.count_distinct("query").alias("n_queries"),
        F.count_distinct("ip").alias("n_ips"),
        F.count_distinct("ua").alias("n_uas"),
        F.avg("_clicks").alias("clicks_per_req"),
        F.avg(F.col("_no_click").cast("double")).alias("no_click_share"),
        F.max_by("created", F.struct("time", "created")).alias("created"),
        F.max("time").alias("latest"),
    )
    age = (F.col("latest") - F.col("created")) / 86400.0
    return agg.select(
        "uid",
        F.log1p("reqs").alias("log_reqs"),
        "no_js_rate",
        "rss_rate",
        "limit_rate",
        F.log1p("n_queries").alias("log_queries"),
        F.log1p("n_ips").alias("log_ips"),
        F.log1p("n_uas").alias("log_uas"),
        "clicks_per_req",
        "no_click_share",
        F.coalesce(F.greatest(age, F.lit(0.0)), F.lit(0.0)).alias("age_days"),
        F.col("created").isNull().cast("double").alias("unknown_age"),
    )


def verdict_labels(reviews: DataFrame) -> DataFrame:
    """uid, label from each account's latest verdict (ties: larger review_id)."""
    latest = reviews.groupBy("user_id").agg(F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("verdict"))
    return latest.filter(F.col("verdict").isin("bot", "human")).select(
        F.col("user_id").alias("uid"), (F.col("verdict") == "bot").cast("double").alias("label")
    )


def holdout_split(df: DataFrame, test_share: int = 5):
    """Deterministic split by account: 1 in `test_share` accounts is held out."""
    test = F.pmod(F.xxhash64("uid"), F.lit(test_share)) == 0
    return df.filter(~test), df.filter(test)


def classifier_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.01),
        ]
    )


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """uid, bot_probability, predicted_bot."""
    scored = model.transform(features)
    return scored.select(
        "uid",
        vector_to_array("probability")[1].alias("bot_probability"),
        (F.col("prediction") == 1.0).alias("predicted_bot"),
    )
