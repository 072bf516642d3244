"""Toxicity scores, hard negatives and dataset manifests, over small made-up inputs."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyhall.llm import hard_negatives, merkle_manifest, toxicity
from tallyhall.llm.toxic_terms import FEATURES, TermFinder
from tests.llm.conftest import documents


def labelled_texts(spark, n=400):
    """Made-up texts, of which every fourth insults someone in one of two invented languages."""
    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in ("lor", "ips", "dol", "amet", "sit") for b in ("um", "or", "in", "es", "at")]
    rows = []
    for i in range(n):
        text = list(rng.choice(words, 40))
        if i % 4 == 0:
            text[rng.integers(40)] = ("grumpold", "Grumpolt!", "zorvikan", "z0rvikel")[i // 4 % 4]
        rows.append((i, " ".join(text)))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(n)], "doc_id long, toxic int")
    return documents(spark, rows), labels


def test_insults_are_learned_from_labels(spark, odd_documents, odd_rows):
    docs, labels = labelled_texts(spark)
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 5 != 0"))
    right = model.score(docs).where("doc_id % 5 = 0").select(
        F.avg(((F.col("score") >= 0.5) == (F.col("doc_id") % 4 == 0)).cast("int"))
    )
    assert right.first()[0] > 0.95
    scored = model.score(odd_documents, ("doc_id", "row")).collect()
    assert Counter(r.doc_id for r in scored) == Counter(i for i, _ in odd_rows)
    assert all(0 <= r.score <= 0.5 for r in scored)
    assert model.score(odd_documents.limit(0)).count() == 0


def test_without_both_labels_every_text_scores_alike(spark, odd_documents):
    none = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    for labels in (none, none.limit(0)):
        scores = toxicity.fit_toxicity(odd_documents, labels).score(odd_documents).collect()
        assert {r.score for r in scores} == {0.0}


def test_insults_are_found_disguised_and_aimed():
    finder = TermFinder({b" grump": 2.0})
    plain, aimed, disguised, long = (
        dict(zip(FEATURES, finder.measure(t), strict=True))
        for t in ("a grumpold walks", "you GRUMPOLD walk", "a gru*m*pold!", "word " * 300_000 + "grumpold")
    )
    assert plain["insults"] == 1 / 3 and plain["aimed"] == 0 and plain["strongest"] == 2
    assert aimed["aimed"] == 1 / 3 and aimed["capitals"] > 0.4
    assert disguised["insults"] == 1 / 2 and disguised["disguised"] == 1
    assert long["distinct"] == 1
    assert finder.measure(None) == finder.measure("") == finder.measure(" \n") == [0.0] * len(FEATURES)


def test_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(240, 6)).round(1)
    vectors[50:90] = vectors[50]  # a group of equal vectors, whose scores all tie
    rows = [(i, int(rng.integers(3)), [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(300, None, [1.0] * 6), (301, 1, None), (302, 1, [1.0, None]), (None, 1, [1.0] * 6),
           (303, 1, [float("nan")] * 6), (304, 1, [float("inf")] * 6), (305, 1, []), (306, 2, [2.0, 1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    found = hard_negatives.mine_hard_negatives(
        hard_negatives.usable(table.repartition(5)), F.col("id") % 10 == 0
    )
    usable = [(i, k, np.floor(256 * np.array((v + [0.0] * 6)[:6])).astype(int)) for i, k, v in
              rows + [(305, 1, []), (306, 2, [2.0, 1.0])]]
    want = set()
    for anchor, label, vector in usable:
        if anchor % 10:
            continue
        ranked = sorted((-int(v @ vector), i, k) for i, k, v in usable if i != anchor)
        for best, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(i, -s) for s, i, k in ranked if k != label and 50 * -best <= 100 * -s <= 95 * -best]
            want |= {(anchor, positive, n, i, -best, s) for n, (i, s) in enumerate(fits[:3], 1)}
    assert Counter(map(tuple, found.collect())) == Counter(want)
    nothing = hard_negatives.mine_hard_negatives(hard_negatives.usable(table.limit(0)), F.col("id") % 10 == 0)
    assert nothing.count() == 0 and nothing.columns == found.columns


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_proofs(nodes):
    """The root of a plain binary tree, and each leaf's siblings as (before, after) per level."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    proofs[leaf].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        nodes, under = [sha(*(nodes[k] for k in run)) for run in runs], [sum((under[k] for k in run), []) for run in runs]
    return nodes[0], proofs


def test_manifest_equals_a_plain_tree(spark):
    rows = [(i, f"text {i} é" if i % 9 else None, "sr", lang, i) for lang, n in
            (("en", 150), ("de", 8), ("fr", 9), (None, 3), ("", 1)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    changed = merkle_manifest.leaf_digest({"n_chars": F.col("n_chars") + 1})
    leaves = docs.withColumn("leaf", merkle_manifest.leaf_digest()).withColumn(
        "claim", F.when(F.col("doc_id") % 4 == 1, changed).otherwise(F.col("leaf"))
    )
    found = Counter(map(tuple, merkle_manifest.prove(leaves, height=3).collect()))

    def leaf(row, more=0):
        i, text, source, lang, n = row
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n + more, text)))

    groups = {}
    for row in rows:
        groups.setdefault(row[3], []).append(row)
    langs = sorted(groups, key=lambda x: (x is not None, x or ""))
    trees = [tree_proofs([leaf(r) for r in groups[lang]]) for lang in langs]
    root, tops = tree_proofs([t[0] for t in trees])
    want = Counter()
    for lang, (subroot, proofs), top in zip(langs, trees, tops, strict=True):
        for row, proof in zip(groups[lang], proofs, strict=True):
            folded = leaf(row, int(row[0] % 4 == 1))
            for before, after in proof + top:
                folded = sha(before, folded, after)
            want[row[0], leaf(row), subroot, root, sha(*(s for p in proof + top for s in p)), folded, folded == root] += 1
    assert found == want
    repeated = leaves.limit(1).unionByName(leaves.limit(1)).unionByName(
        leaves.limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    )
    assert merkle_manifest.prove(repeated).count() == 3
    assert merkle_manifest.prove(leaves.limit(0)).count() == 0
