"""Quality rules kept as a ledger of failure bits and measurements.

Every rule is evaluated once per document. The ledger row keeps what was measured and one bit for
each rule that the document fails. A policy is a named, versioned set of rules: applying one, or
asking what each of its rules contributes, only reads the bits and never the texts again.

All of it is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm.storage import where_measured
from tallyhall.sources.tables import read_table

#: White space that separates words: the space and the control characters from tab to return.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """``fails`` is true for documents that break the rule; it reads the measurements below."""

    name: str
    fails: Column


def rules() -> list[Rule]:
    """The rules in the order of their bits. Append new ones; never reorder them, or the bits in
    stored ledgers change their meaning."""
    n_words = F.col("n_words")
    return [
        Rule("few_words", n_words < 10),
        Rule("repeated_phrases", 100 * F.col("n_repeat_words") > 20 * n_words),
        Rule("many_symbols", 100 * F.col("n_symbols") > 30 * n_words),
        Rule("mostly_capitals", 100 * F.col("n_capitals") > 50 * F.col("word_chars")),
        Rule("repeated_lines", 100 * F.col("n_dup_lines") > 50 * F.col("n_lines")),
        Rule("long_words", F.col("word_chars") > 20 * n_words),
    ]


@dataclass(frozen=True)
class Policy:
    """A set of rules that reject a document; a change of the set gets a new version."""

    name: str
    version: int
    rules: tuple[str, ...]

    def mask(self) -> int:
        places = {r.name: i for i, r in enumerate(rules())}
        return sum(1 << places[name] for name in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_phrases"))
STANDARD = Policy("standard", 1, (
    *BASE.rules, "many_symbols", "mostly_capitals", "repeated_lines", "long_words"
))


def _measured(docs: DataFrame) -> DataFrame:
    """``text`` replaced by its measurements. Arrays that a lambda reads are columns of their own,
    so that they are computed once for each document and not once for each element."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    none = F.array().cast("array<bigint>")
    split = docs.withColumns({
        "words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        "lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)),
        "n_symbols": F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, "")),
        "n_capitals": F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", "")),
    }).drop("text")
    counted = split.withColumns({
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "hashes": F.transform("words", lambda w: F.xxhash64(w)),
    }).drop("words", "lines")
    windows = counted.withColumn(
        "windows",
        F.when(
            F.col("n_words") >= WINDOW,
            F.transform(
                F.slice("hashes", 1, F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0))),
                lambda x, i: F.xxhash64(x, *(F.get("hashes", i + k) for k in range(1, WINDOW))),
            ),
        ).otherwise(none),
    ).drop("hashes")
    # Only documents that hold some window twice need to know where.
    ordered = windows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("h"), i.alias("i")))),
        ),
    ).drop("windows")
    repeats = ordered.withColumn(
        "repeats",
        F.sort_array(F.transform(
            F.filter(
                F.transform("ordered", lambda x, i: F.struct(
                    x["i"].alias("i"),
                    (F.coalesce(F.get("ordered", i - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get("ordered", i + 1)["h"] == x["h"], F.lit(False))).alias("again"),
                )),
                lambda x: x["again"],
            ),
            lambda x: x["i"],
        )),
    ).drop("ordered")
    covered = F.transform(
        "repeats",
        lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get("repeats", i + 1) - x, F.lit(WINDOW))),
    )
    return repeats.withColumn(
        "n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0))
    ).drop("repeats")


def quality_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measurements, ``failed`` (a bit for each rule) and
    ``row``, the document itself with all its columns.

    A null text counts as ''; it has no words and fails ``few_words``. Repeated rows and repeated
    or null ids each keep a row of their own. Nothing is shuffled, and a reader that leaves out
    ``row`` doesn't carry the texts along.
    """
    failed = F.lit(0).cast("bigint")
    for bit, rule in enumerate(rules()):
        failed = failed.bitwiseOR(F.when(rule.fails, F.lit(1 << bit)).otherwise(0).cast("bigint"))
    rows = docs.select("doc_id", "text", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return _measured(rows).withColumn("failed", failed)


def passes(policy: Policy, failed: str = "failed") -> Column:
    return F.col(failed).bitwiseAND(F.lit(policy.mask())) == 0


def keep_passing(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The documents that pass ``policy``, with the columns they came with."""
    return where_measured(quality_ledger(docs), passes(policy)).select("row.*")


def ablation(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """(rule, n_failed, n_only, n_kept_without): for each rule of ``policy`` the documents that
    fail it, those that fail no other, and those kept if the policy dropped the rule.

    The ledger is first counted by its failure bits, of which there are few combinations.
    """
    places = [(r.name, 1 << i) for i, r in enumerate(rules()) if r.name in policy.rules]
    bits = F.col("failed").bitwiseAND(F.lit(policy.mask())).alias("bits")
    counts = ledger.groupBy(bits).agg(F.count("*").alias("n"))
    each = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(bit).cast("bigint").alias("bit"))
        for name, bit in places
    ]))
    fails = F.col("bits").bitwiseAND(F.col("of.bit")) != 0
    only = F.col("bits") == F.col("of.bit")

    def total(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0))

    return counts.withColumn("of", each).groupBy(F.col("of.rule").alias("rule")).agg(
        total(fails).alias("n_failed"),
        total(only).alias("n_only"),
        total(only | (F.col("bits") == 0)).alias("n_kept_without"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements, failure bits and verdicts of the base and the standard policy."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_ledger(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *[F.col(c).cast("long").alias(c) for c in counts],
        (~passes(BASE)).alias("base_failed"),
        passes(STANDARD).alias("kept"),
        "failed",
    )
