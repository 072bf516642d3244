"""Late-delivery risk scoring: learn, from what is known when an item is ordered, the chance that
it ships late, then score recent items.

Features are the shipping mode, payment type, destination (market, region, country), product
category and department, customer segment, quantity, sales, discount rate, and the order's month
and weekday. Categories are one-hot encoded (unseen values get their own slot) and a logistic
regression is fitted with Spark ML, which trains with distributed aggregation over partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.plans.shipments import silver_from_source
from tallyhall.session import freeze

CATEGORICAL = [
    "shipping_mode", "type", "market", "order_region", "order_country", "category_name",
    "department_name", "customer_segment",
]
NUMERIC = ["order_item_quantity", "sales", "order_item_discount_rate", "order_month", "order_weekday"]
LABEL = "late_delivery_risk"
MISSING = "(missing)"


def features(silver: DataFrame) -> DataFrame:
    """Model inputs: categories with nulls as their own value, numbers with nulls as 0."""
    return silver.select(
        "order_item_id",
        "order_date",
        F.col(LABEL).cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in CATEGORICAL],
        F.coalesce(F.col("order_item_quantity").cast("double"), F.lit(0.0)).alias("order_item_quantity"),
        F.coalesce(F.col("sales").cast("double"), F.lit(0.0)).alias("sales"),
        F.coalesce(F.col("order_item_discount_rate").cast("double"), F.lit(0.0)).alias("order_item_discount_rate"),
        F.month("order_date").cast("double").alias("order_month"),
        F.dayofweek("order_date").cast("double").alias("order_weekday"),
    )


def risk_pipeline() -> Pipeline:
    indexer = StringIndexer(
        inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL],
        outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features"
    )
    model = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=50, regParam=0.001, standardization=True
    )
    return Pipeline(stages=[indexer, encoder, assembler, model])


def train(silver: DataFrame, before: dt.date) -> PipelineModel:
    """Fit on labelled items ordered before ``before``."""
    rows = features(silver).where(
        (F.col("order_date") < F.lit(dt.datetime.combine(before, dt.time()))) & F.col("label").isNotNull()
    )
    return risk_pipeline().fit(rows)


def score(model: PipelineModel, silver: DataFrame) -> DataFrame:
    """(order_item_id, risk) for every row of ``silver``; risk is the late probability."""
    scored = model.transform(features(silver))
    return scored.select("order_item_id", vector_to_array("probability")[1].alias("risk"))


def late_risk_scores(silver: DataFrame, train_before: dt.date, score_from: dt.date, score_to: dt.date) -> DataFrame:
    """Train on items ordered before ``train_before`` and score items ordered in
    [``score_from``, ``score_to``)."""
    model = train(silver, train_before)
    recent = silver.where(
        (F.col("order_date") >= F.lit(dt.datetime.combine(score_from, dt.time())))
        & (F.col("order_date") < F.lit(dt.datetime.combine(score_to, dt.time())))
    )
    return score(model, recent)


def late_risk_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on items ordered before 2018 and score every item ordered in 2018."""
    silver = freeze(silver_from_source(spark, source_dir))
    return late_risk_scores(silver, dt.date(2018, 1, 1), dt.date(2018, 1, 1), dt.date(2019, 1, 1))
