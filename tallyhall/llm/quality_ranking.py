"""A quality score learned from preference pairs.

A labelled good document is preferred to a labelled bad one. A Bradley-Terry model gives each
document a strength, a weighted sum of its text's features, such that the logistic of two
strengths' difference is the chance that the first is preferred. The weights minimise the
logistic loss on feature differences. The cut between keeping and dropping lies at the quantile of
the strengths that leaves out as large a share of the documents as the labels call bad.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm.storage import stored, where_measured
from tallyhall.operators.numbering import number_rows
from tallyhall.sources.tables import read_table

#: Preference pairs for each training document.
PAIRS = 8
#: Scores from here on keep a document. The score quantile named above is mapped to it.
CUT = 0.3
WORD = r"[^\x20\x09-\x0D]+"
FEATURES = (
    "capitals", "symbols", "bars", "marks", "digits", "stutter", "repeated_lines", "repeated_phrases",
    "word_length", "few_words",
)


def text_features(docs: DataFrame) -> DataFrame:
    """``row`` (the document with all its columns) and the FEATURES of its whole text, each from 0
    to 1. A null text counts as ''."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), text.alias("t"))

    def count(pattern: str) -> Column:
        return F.length("t") - F.length(F.regexp_replace("t", pattern, ""))

    split = rows.withColumns({
        "words": F.regexp_extract_all("t", F.lit(WORD), F.lit(0)),
        "lines": F.split("t", "\n"),
        "n_capitals": count(r"\p{Lu}"),
        "n_symbols": count(r"[#*$%&<>]"),
        "n_bars": count(r"\|"),
        "n_marks": count("[!?]"),
        "n_digits": count("[0-9]"),
        "n": F.length("t"),
    }).drop("t")
    split = split.withColumn(
        "phrases",
        F.transform("words", lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in (1, 2, 3)))),
    )
    n_words = F.greatest(F.size("words"), F.lit(1))
    again = F.filter("words", lambda w, i: w == F.get("words", i - 1))

    def share(part: Column, whole: Column) -> Column:
        return F.least(F.lit(1.0), part / whole)

    return split.select(
        "row",
        share(F.col("n_capitals"), F.greatest("n", F.lit(1))).alias("capitals"),
        share(F.col("n_symbols"), n_words).alias("symbols"),
        share(F.col("n_bars"), n_words).alias("bars"),
        share(F.col("n_marks"), n_words).alias("marks"),
        share(F.col("n_digits"), n_words).alias("digits"),
        share(F.size(again), n_words).alias("stutter"),
        share(F.size("lines") - F.size(F.array_distinct("lines")), F.size("lines"))
        .alias("repeated_lines"),
        (1 - F.size(F.array_distinct("phrases")) / F.greatest(F.size("phrases"), F.lit(1)))
        .alias("repeated_phrases"),
        share(F.col("n") / n_words, F.lit(20)).alias("word_length"),
        (1 / n_words).alias("few_words"),
    )


def strength(weights: Sequence[float]) -> Column:
    """The weighted sum of a document's FEATURES."""
    total = F.lit(0.0)
    for name, weight in zip(FEATURES, weights, strict=True):
        total = total + F.coalesce(F.col(name), F.lit(0.0)) * F.lit(weight)
    return total


@dataclass(frozen=True)
class Ranking:
    """A fitted model: ``strength = sum(weights * features)``, and the strength at the cut."""

    weights: tuple[float, ...]
    cut_strength: float

    def score(self) -> Column:
        """0 to 1, rising with the strength; ``CUT`` at ``cut_strength``."""
        odds = F.exp(F.greatest(F.lit(-500.0), F.lit(self.cut_strength) - strength(self.weights)))
        return 1 / (1 + odds * F.lit((1 - CUT) / CUT))


def preference_pairs(measured: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """Good-minus-bad FEATURES of pairs in which every row of ``measured`` (doc_id, quality 0 or 1,
    FEATURES) meets ``PAIRS`` of the other kind, taken in turn from an order by the ids' hashes."""
    placed = number_rows(
        measured.withColumn("_order", F.xxhash64("doc_id")), ["_order", "doc_id"], "_place", ["quality"]
    )
    good, bad = (placed.where(F.col("quality") == kind) for kind in (1, 0))

    def met(rows: DataFrame, others: DataFrame, n_others: int, sign: int) -> DataFrame:
        turn = F.explode(F.sequence(F.lit(0), F.lit(PAIRS - 1)))
        rows = rows.select("_place", F.struct(*FEATURES).alias("one"), turn.alias("_turn")).select(
            "one", ((F.col("_place") * PAIRS + F.col("_turn")) % n_others + 1).alias("_place")
        )
        pairs = rows.join(others.select("_place", F.struct(*FEATURES).alias("other")), "_place")
        return pairs.select(*[((F.col(f"one.{f}") - F.col(f"other.{f}")) * sign).alias(f) for f in FEATURES])

    return met(good, bad, n_bad, 1).unionByName(met(bad, good, n_good, -1))


def fit_strengths(gaps: DataFrame, ridge: float = 1e-4) -> np.ndarray:
    """Weights that minimise the logistic loss of good-minus-bad feature differences, by Newton's
    method. Each step adds up slope and curvature over all rows of ``gaps``, task by task."""
    n = len(FEATURES)
    weights = np.zeros(n)
    for _ in range(30):

        def sums(batches: Iterator[pd.DataFrame], weights: np.ndarray = weights) -> Iterator[pd.DataFrame]:
            total = np.zeros(1 + n + n * n)
            for batch in batches:
                x = batch.to_numpy(float)
                upset = 1 / (1 + np.exp(np.clip(x @ weights, -500, 500)))
                curve = (x * (upset * (1 - upset))[:, None]).T @ x
                total += np.concatenate([[len(x)], x.T @ upset, curve.ravel()])
            yield pd.DataFrame({"sums": [total]})

        total = np.sum([r["sums"] for r in gaps.mapInPandas(sums, "sums array<double>").collect()], axis=0)
        slope = total[1 : n + 1] / total[0] - ridge * weights
        curve = total[n + 1 :].reshape(n, n) / total[0]
        step = np.linalg.solve(curve + ridge * np.eye(n), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def strength_at(strengths: DataFrame, n: int, share: float) -> float:
    """The exact quantile ``share`` of the ``n`` values in column ``strength``, interpolated. The
    documents' ids (``doc_id``) keep equal values from all being sorted by one task."""
    place = (n - 1) * share
    low = int(place)
    near = number_rows(strengths, ["strength", "doc_id"], "_place").where(F.col("_place").isin(low + 1, low + 2))
    found = [r["strength"] for r in near.orderBy("_place").collect()]
    return found[0] + (place - low) * (found[-1] - found[0])


def document_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the FEATURES of every document."""
    return text_features(docs.select("doc_id", "text")).select("row.doc_id", *FEATURES)


def labelled_features(features: DataFrame, labels: DataFrame) -> DataFrame:
    """``features`` with the ``quality`` that ``labels`` give, one row per labelled document.

    Labels meet the features, not the texts, so no text is shuffled. Labels that are null or
    contradict each other are left out.
    """
    clear = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
        .where("quality = most")
        .select(F.col("doc_id").alias("labelled"), "quality")
    )
    chosen = features.join(clear, F.col("doc_id") == F.col("labelled"))
    return chosen.select("doc_id", "quality", *FEATURES).dropDuplicates(["doc_id"])


def fit_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from all ``labels`` (doc_id, quality 0 or 1) of documents in ``docs``."""
    return fit_features(document_features(docs), labels)


def fit_features(features: DataFrame, labels: DataFrame) -> Ranking:
    """``fit_ranking`` for documents whose ``document_features`` are at hand.

    Without both kinds of labels all strengths are 0 and every document scores just over the cut.
    """
    measured = stored(labelled_features(features, labels), "labelled_features")
    count = {r["quality"]: r["count"] for r in measured.groupBy("quality").count().collect()}
    n_good, n_bad = count.get(1, 0), count.get(0, 0)
    if not n_good or not n_bad:
        return Ranking((0.0,) * len(FEATURES), -1e-6)
    weights = tuple(map(float, fit_strengths(stored(preference_pairs(measured, n_good, n_bad), "preference_pairs"))))
    strengths = measured.select("doc_id", strength(weights).alias("strength"))
    return Ranking(weights, strength_at(strengths, n_good + n_bad, n_bad / (n_good + n_bad)))


def in_fold(folds: int) -> Column:
    """Whether a document belongs to the held-out part: one in ``folds``, by its id's CRC-32."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))


def keep_ranked(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """The documents that score at least ``CUT``, with the columns they came with."""
    return where_measured(text_features(docs), ranking.score() >= CUT).select("row.*")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score and verdict of every document, learned from four fifths of the labels."""
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").where(~in_fold(5))
    features = stored(document_features(docs), "document_features")
    ranking = fit_features(features, labels)
    return (
        features.select("doc_id", ranking.score().alias("score"))
        .select("doc_id", in_fold(5).alias("held_out"), "score",
                (F.col("score") >= CUT).cast("int").alias("predicted"))
    )
