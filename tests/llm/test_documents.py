"""Operators on documents against brute-force versions, over small made-up texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhall.llm import (
    bpe,
    packing,
    phrase_prints,
    quality_ranking,
    quality_rules,
    repeated_passages,
    shingle_join,
    word_classes,
)
from tests.llm.conftest import documents

WORD = "[^\x20\x09-\x0d]+"


def keyed(df, *columns):
    return Counter(tuple(r[c] for c in columns) for r in df.collect())


def test_ids_equal_those_of_the_tokenizers_library(odd_documents, odd_rows, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    want = Counter()
    for i, text in odd_rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[i, tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    got = bpe.encode_texts(odd_documents, tokenizer_file).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in got) == want


def test_packed_sequences_hold_every_document_without_gaps(odd_documents, odd_rows, tokenizer_file):
    library, capacity = Tokenizer.from_file(tokenizer_file), 512
    pieces = packing.token_pieces(odd_documents, tokenizer_file, capacity, 1, keep_ids=True)
    placed = packing.pack_documents(odd_documents, tokenizer_file, capacity).cache()
    total = sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in odd_rows)
    used = {}
    for r in placed.orderBy("sequence_id", "offset").collect():
        assert r.offset == used.get(r.sequence_id, 0) and r.length <= capacity
        used[r.sequence_id] = r.offset + r.length
    assert sum(used.values()) == total and max(used.values()) <= capacity
    assert len(used) == math.ceil(total / capacity)
    tokens = packing.sequence_tokens(pieces, placed).collect()
    assert {r.sequence_id: len(r.tokens) for r in tokens} == used


def test_quality_measurements_and_policies(odd_documents, odd_rows):
    ledger = quality_rules.quality_ledger(odd_documents)
    want = Counter()
    for i, text in odd_rows:
        words = re.findall(WORD, text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        seen = Counter(windows)
        again = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
        want[i, len(words), sum(map(len, words)), len(again)] += 1
    assert keyed(ledger, "doc_id", "n_words", "word_chars", "n_repeat_words") == want
    kept = quality_rules.keep_passing(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {1, 2, 3} <= {r.doc_id for r in kept.collect()}
    assert not {4, 5, 9, 11, 14, 15} & {r.doc_id for r in kept.collect()}
    report = {r.rule: r for r in quality_rules.ablation(ledger).collect()}
    few = report["few_words"]
    assert few.n_kept_without == few.n_only + kept.count() and few.n_failed >= few.n_only


def test_ranking_separates_held_out_labels(spark, small_dir):
    scores = quality_ranking.quality_scores(spark, small_dir).where("held_out")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    right = scores.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.95


def test_ranking_learns_from_every_label(spark):
    """Of 24,000 made-up texts a fifth are bad, and only they hold symbols, each in its own amount."""
    rows = spark.range(24_000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 5 != 0).cast("int").alias("quality"),
        F.when(F.col("id") % 5 != 0, "some plain words").otherwise(
            F.concat(F.lit("some # "), F.repeat(F.lit("words "), (F.col("id") % 97).cast("int") + 1))
        ).alias("text"),
    )
    ranking = quality_ranking.fit_ranking(rows, rows.select("doc_id", "quality"))
    table = quality_ranking.text_features(rows).select("row.quality", *quality_ranking.FEATURES).toPandas()
    strengths = table[list(quality_ranking.FEATURES)].to_numpy(float) @ np.array(ranking.weights)
    assert ranking.cut_strength == pytest.approx(np.quantile(strengths, 0.2), abs=1e-9)
    pairs = quality_ranking.preference_pairs(
        quality_ranking.text_features(rows).select("row.doc_id", "row.quality", *quality_ranking.FEATURES), 19_200, 4_800
    )
    assert pairs.count() == 24_000 * quality_ranking.PAIRS


def test_ranking_shuffles_no_texts(spark, odd_documents, capsys):
    labels = odd_documents.select("doc_id", F.lit(1).alias("quality"))
    features = quality_ranking.document_features(odd_documents)
    quality_ranking.labelled_features(features.hint("merge"), labels).explain("formatted")
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert any("capitals#" in columns for columns in shuffled)
    assert not any(re.search(r"\b(text|t)#", columns) for columns in shuffled)


def test_ranking_without_labels_keeps_every_document(spark, odd_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    ranking = quality_ranking.fit_ranking(odd_documents, labels)
    assert quality_ranking.keep_ranked(odd_documents, ranking).count() == odd_documents.count()


def test_groups_equal_brute_force(odd_documents, odd_rows, spark):
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(80)]
    rows = [(i, t) for i, t in odd_rows if i is not None and i != 7]
    for i in range(100, 160):  # near copies with up to four words changed, some alike, some not
        words = list(base)
        for k in rng.integers(0, 80, size=rng.integers(0, 5)):
            words[k] = f"new{rng.integers(3)}"
        rows.append((i, " ".join(words)))
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = shingle_join.alike_groups(documents(spark, rows), n=4, percent=85)
    want = Counter((i, len(s), group[i]) for i, s in sets.items())
    assert keyed(got, "doc_id", "n_shingles", "component_id") == want
    assert shingle_join.alike_groups(odd_documents).count() == len(odd_rows)


def test_passages_equal_brute_force(odd_documents, odd_rows, spark):
    rows = [(i, t) for i, t in odd_rows if i is not None and i != 7]
    seen, want = set(), Counter()
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        want[i, len(data), sum(gone), (b"\0" + gone).count(b"\0\1"), kept] += 1
    got = repeated_passages.remaining_texts(documents(spark, rows))
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect())
    assert got == want
    kept = repeated_passages.keep_first_passages(odd_documents)
    assert kept.columns == odd_documents.columns


def test_a_common_phrase_alone_removes_nothing(spark):
    """Many random texts of a window or a little more that share 32 bytes have no window in common."""
    texts = spark.range(260_000).select(
        F.col("id").alias("doc_id"),
        F.concat(F.sha2(F.col("id").cast("string"), 256), F.lit("licensed under these same terms:"), F.md5(F.col("id").cast("string")))
        .alias("text"),
    )
    assert repeated_passages.remaining_texts(texts).where("n_removed > 0").count() == 0


def test_base_scores_equal_word_counts(odd_documents, odd_rows):
    held = odd_documents.withColumn("held_out", F.col("doc_id").isin(3, 9))
    got = word_classes.score_documents(held).collect()
    tokens = [(i, (t or "").encode().lower().split() + [b"\n"]) for i, t in odd_rows]
    counts = Counter(w for i, words in tokens if i not in (3, 9, None) for w in words)
    total = sum(counts.values())
    assert {r.train_tokens for r in got} == {total} and len(got) == len(odd_rows)
    scale = math.log10(total + 0.1 * (len(counts) + 1))
    for i, words in tokens:
        base = sum(math.log10(counts[w] + 0.1) - scale for w in words)
        assert any(r.doc_id == i and r.base_score == pytest.approx(base) for r in got)


def test_fingerprints_follow_content_wherever_it_stands(odd_documents, odd_rows):
    rng = np.random.default_rng(1)
    passage, other, third = (bytes(rng.integers(97, 123, 4000, dtype=np.uint8)) for _ in range(3))
    prints = phrase_prints.fingerprints([passage, b"xyz" + passage, passage + other, third, b"", passage])
    near = phrase_prints.likeness(prints[[0, 0, 0, 0, 4]], prints[[5, 1, 2, 3, 4]])
    assert near[0] == 1 and near[1] > 0.9 and 0.3 < near[2] < 0.7 and near[3] < 0.1 and near[4] == 1
    got = phrase_prints.edited_prints(odd_documents)
    assert keyed(got, "doc_id", "n_chars") == Counter((i, len(t or "")) for i, t in odd_rows)


def test_empty_tables(spark, tokenizer_file):
    none = documents(spark, [])
    assert bpe.encode_texts(none, tokenizer_file).count() == 0
    assert packing.pack_documents(none, tokenizer_file).count() == 0
    assert quality_rules.keep_passing(none).count() == 0
    assert shingle_join.alike_groups(none).count() == 0
    assert repeated_passages.keep_first_passages(none).count() == 0
    assert phrase_prints.edited_prints(none).count() == 0
    assert word_classes.score_documents(none.withColumn("held_out", F.lit(False))).count() == 0
