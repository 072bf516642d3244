"""A calibrated chance that a text is toxic, from gradient-boosted trees over dense features.

The labelled documents are dealt into three parts. The first teaches a lexicon of insults, whatever
the language. The second grows the trees over what ``toxic_terms`` measures with it: densities of
those terms, how often they stand near a second-person pronoun, and how much of the text is
capitals, punctuation or disguised spelling. The third calibrates the trees' output by isotonic
regression. So each step learns from documents that the step before it hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm.storage import stored
from tallyhall.llm.toxic_terms import learn_lexicon, text_features
from tallyhall.sources.tables import read_table

#: Labelled documents that a fit reads at most, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, the trees over its features, and their calibration. ``trees`` is None if
    the labels held only one kind, in which case every text scores ``prior``."""

    lexicon: dict[bytes, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float = 0.0

    def raw(self, features: DataFrame) -> DataFrame:
        """Adds ``raw``, the trees' own chance."""
        vectors = features.withColumn("features", array_to_vector("features"))
        scored = self.trees.transform(vectors)
        return scored.withColumn("raw", vector_to_array("probability")[1]).drop(
            "features", "rawPrediction", "probability", "prediction"
        )

    def score(self, docs: DataFrame, keep: Iterable[str] = ("doc_id",)) -> DataFrame:
        """Columns ``keep`` of every document, and ``score``, its chance of being toxic."""
        if self.trees is None:
            return docs.select(*keep, F.lit(self.prior).alias("score"))
        scored = self.calibration.transform(self.raw(text_features(docs, self.lexicon, keep)))
        # Isotonic steps tie many scores; a small part of the trees' output keeps their order.
        blend = 0.95 * F.col("calibrated") + 0.05 * F.col("raw")
        return scored.select(*keep, F.greatest(F.lit(0.0), F.least(F.lit(1.0), blend)).alias("score"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, n_documents: int = TRAINING_DOCUMENTS
) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) of documents in ``docs``.

    At most ``n_documents`` labelled documents are read, whatever the tables' size. Labels that are
    null or contradict each other are left out, and one row of each labelled document is read.
    """
    clear = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
        .where("toxic = most")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_documents)
        .select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    )
    chosen = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(clear), F.col("doc_id") == F.col("labelled")
    )
    # Of several rows with one id the smallest text is read, so that a fit can be repeated.
    one = chosen.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(5))
    labelled = stored(one.withColumn("part", part), "toxicity-labels")
    shares = labelled.agg(F.avg("toxic"), F.min("toxic"), F.max("toxic")).first()
    if shares[1] == shares[2]:
        return ToxicityModel({}, None, None, float(shares[0] or 0.0))
    lexicon = learn_lexicon(labelled.where("part < 2"))
    measured = stored(
        text_features(labelled.where("part >= 2"), lexicon, ("toxic", "part")).coalesce(4), "toxicity-features"
    )
    growing = measured.where("part < 4").withColumn("features", array_to_vector("features"))
    if growing.agg(F.count_distinct("toxic")).first()[0] < 2:
        return ToxicityModel({}, None, None, float(shares[0]))
    trees = GBTClassifier(
        featuresCol="features", labelCol="toxic", maxDepth=3, maxIter=20, stepSize=0.3, seed=0, minInstancesPerNode=5
    ).fit(growing)
    model = ToxicityModel(lexicon, trees, None)
    held_out = model.raw(measured.where("part = 4"))
    if held_out.isEmpty():
        held_out = model.raw(measured)
    calibration = IsotonicRegression(
        featuresCol="raw", labelCol="toxic", predictionCol="calibrated"
    ).fit(held_out)
    return ToxicityModel(lexicon, trees, calibration)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance and verdict of every document, learned from four fifths of the labels."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs, read_table(spark, source_dir, "labels").where(~held_out))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
