"""The corpus pipeline: from raw documents to packed training sequences.

Documents that break quality rules or score low are dropped, one document of each group of near
copies stays, passages that repeat an earlier document are cut out, and the rest is packed. Every
stage is written to the shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyhall.llm import (
    packing,
    quality_ranking,
    quality_rules,
    repeated_passages,
    shingle_join,
)
from tallyhall.llm.storage import stored
from tallyhall.sources.tables import read_table


def rule_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the standard policy."""
    return quality_rules.keep_passing(docs)


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that rank below the quality cut, learned from all labels."""
    ranking = quality_ranking.fit_ranking(docs, read_table(spark, sf_dir, "labels"))
    return quality_ranking.keep_ranked(docs, ranking)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return shingle_join.keep_one_of_each(docs, n=5, percent=80)


def first_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document already has."""
    return repeated_passages.keep_first_passages(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, path)


STAGES = [
    ("quality rules", rule_filter),
    ("quality ranking", quality_filter),
    ("near copies", one_of_near_copies),
    ("repeated passages", first_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
