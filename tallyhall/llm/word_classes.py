"""A class-based bigram model, and what it says about each document.

Every word belongs to one class. A text's probability is the product, token by token, of the
chance that a class follows the class before it and the chance that the class emits the word.
Exchange clustering finds the classes: it moves words to the class that makes their neighbours'
classes and their own count likeliest, and repeats.

Words that make up at least ``COMMON`` of all tokens are moved one by one; there are at most
``1 / COMMON`` of them, so they fit in memory at any size of corpus. Rarer words, and words never
seen in training, move together with those that have the same ending.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm.storage import stored
from tallyhall.sources.tables import read_table

COMMON = 1e-5
ENDINGS = 1024
ENDING_BYTES = 3
CLASSES = 32
PASSES = 10
#: Added to the count of every word, and to a word that stands for all unseen ones.
EXTRA = 0.1
#: A worker hands on its word counts once it has so many different words.
COUNTED_WORDS = 500_000


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or b"").lower().split()


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all rows of ``docs``, which has a binary ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(tokens(text.as_py()))
                if len(seen) > COUNTED_WORDS:
                    yield counted(seen)
                    seen.clear()
        yield counted(seen)

    def counted(seen: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
            ["word", "n"],
        )

    return (
        docs.select("text").mapInArrow(count, "word binary, n long")
        .groupBy("word").agg(F.sum("n").alias("n"))
    )


def encode_units(docs: DataFrame, common: dict[bytes, int]) -> DataFrame:
    """(doc_id, held_out, units, rare): the unit of every token, and the words that aren't common.

    Unit 0 is the end of a text, 1 to ``len(common)`` are the common words, and the rest are
    endings.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, first = shared.value, len(shared.value) + 1
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                units, rare = [], []
                for text in part.column(2):
                    words = tokens(text.as_py())
                    found = list(map(known.get, words))
                    others = [w for w, u in zip(words, found) if u is None]
                    if others:
                        ends = iter([first + zlib.crc32(w[-ENDING_BYTES:]) % ENDINGS for w in others])
                        found = [next(ends) if u is None else u for u in found]
                    found.append(0)
                    units.append(np.asarray(found, dtype=np.int32))
                    rare.append(others)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(1),
                        pa.array(units, pa.list_(pa.int32())),
                        pa.array(rare, pa.list_(pa.binary())),
                    ],
                    ["doc_id", "held_out", "units", "rare"],
                )

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        encode, "doc_id long, held_out boolean, units array<int>, rare array<binary>"
    )


def _flat(units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All units of a batch, and where each text begins. No text is without a unit."""
    units = units.combine_chunks() if isinstance(units, pa.ChunkedArray) else units
    starts = np.cumsum(np.append(0, units.value_lengths().to_numpy()))[:-1]
    return units.flatten().to_numpy(), starts


def neighbour_counts(encoded: DataFrame, classes: np.ndarray) -> np.ndarray:
    """For each unit, how often each class follows it and how often each class comes before it.

    A text begins after an end. Workers add up their own counts; the result has a row per unit.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(classes)
    n_units = len(classes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = shared.value.astype(np.int64)
        total = np.zeros((2, n_units, CLASSES), dtype=np.int64)
        for batch in batches:
            units, starts = _flat(batch.column(0))
            units = units.astype(np.int64)
            before = np.empty_like(units)
            before[1:] = units[:-1]
            before[starts] = 0
            for side, (unit, other) in enumerate(((before, units), (units, before))):
                total[side] += np.bincount(
                    unit * CLASSES + of[other], minlength=n_units * CLASSES
                ).reshape(n_units, CLASSES)
        seen = np.flatnonzero(total.any((0, 2)))
        columns = [pa.array(total[side, seen, k]) for side in (0, 1) for k in range(CLASSES)]
        yield pa.RecordBatch.from_arrays([pa.array(seen), *columns], ["unit", *names])

    names = [f"{side}{k}" for side in ("after", "before") for k in range(CLASSES)]
    rows = (
        encoded.select("units")
        .mapInArrow(count, "unit long, " + ", ".join(f"{n} long" for n in names))
        .groupBy("unit").agg(*[F.sum(n).alias(n) for n in names])
        .toPandas()
    )
    out = np.zeros((n_units, 2 * CLASSES), dtype=np.int64)
    out[rows["unit"].to_numpy()] = rows[names].to_numpy()
    return out


def exchange(counts: np.ndarray, classes: np.ndarray, turn: int) -> np.ndarray:
    """Move every second unit to its likeliest class, all others staying where they are.

    A unit's own counts are left out of its present class, so that nothing holds it there but the
    company of others.
    """
    after, before = counts[:, :CLASSES].astype(float), counts[:, CLASSES:].astype(float)
    size = before.sum(1)
    follows, follow_own = np.zeros((CLASSES, CLASSES)), np.zeros(CLASSES)
    np.add.at(follows, classes, after)
    np.add.at(follow_own, classes, size)
    log_next = np.log(follows + 0.5)
    log_size = np.log(follow_own + 1)
    gain = after @ log_next.T + before @ log_next - 2 * size[:, None] * log_size
    row = np.arange(len(classes))
    left = follows[classes] - after
    led = follows.T[classes] - before
    rest = np.log(np.maximum(follow_own[classes] - size, 0) + 1)
    gain[row, classes] = (
        (after * np.log(np.maximum(left, 0) + 0.5)).sum(1)
        + (before * np.log(np.maximum(led, 0) + 0.5)).sum(1)
        - 2 * size * rest
    )
    moved = np.where((row + turn) % 2 == 0, gain.argmax(1), classes)
    moved[0] = 0  # ends keep a class of their own, more or less: others may join it
    return np.where(size > 0, moved, classes)


def score_documents(docs: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Log10 probability of each text under the class model and under single word counts.

    ``docs`` has doc_id, text and the boolean column ``held_out``; the model learns from rows where
    it is false. Returned are doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score and score. Each row counts as a document, repeated or not; a null or
    empty text is a lone end; a null ``held_out`` counts as true.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(held_out), F.lit(True)).alias("held_out"),
        F.col("text").cast("string").cast("binary").alias("text"),
    )
    train = texts.where(~F.col("held_out"))
    counts = stored(word_counts(train), "word-counts")
    n_ends = train.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + n_ends, distinct + (n_ends > 0)

    common = counts.where(F.col("n") >= max(1.0, COMMON * total)).toPandas()
    common = common.sort_values(["n", "word"], ascending=[False, True])
    head = {bytes(w): i + 1 for i, w in enumerate(common["word"])}
    encoded = stored(
        encode_units(texts, head).withColumn("row", F.monotonically_increasing_id()), "word-units"
    )

    # How many different words, and tokens, each unit has in training.
    ending = F.crc32(F.substring("word", -ENDING_BYTES, ENDING_BYTES)) % ENDINGS
    others = (
        counts.where(F.col("n") < max(1.0, COMMON * total))
        .groupBy(ending.alias("ending")).agg(F.count("*").alias("words"), F.sum("n").alias("n"))
        .toPandas()
    )
    n_units = 1 + len(head) + ENDINGS
    words, uses = np.zeros(n_units), np.zeros(n_units)
    words[0], uses[0] = n_ends > 0, n_ends
    words[1 : len(head) + 1], uses[1 : len(head) + 1] = 1, common["n"]
    at = 1 + len(head) + others["ending"].to_numpy(np.int64)
    words[at], uses[at] = others["words"], others["n"]

    classes = np.arange(n_units) % CLASSES
    seen = encoded.where(~F.col("held_out"))
    for turn in range(PASSES):
        classes = exchange(neighbour_counts(seen, classes), classes, turn)
    follows = np.zeros((CLASSES, CLASSES))
    np.add.at(follows, classes, neighbour_counts(seen, classes)[:, :CLASSES])
    log_next = np.log10((follows + EXTRA) / (follows.sum(1, keepdims=True) + EXTRA * CLASSES))
    class_uses, class_words = (np.bincount(classes, x, CLASSES) for x in (uses, words))
    log_class = np.log10(class_uses + EXTRA * (class_words + 1))
    log_total = math.log10(total + EXTRA * (distinct + 1))
    # Of rare words only the class is known here; their own counts are joined below.
    own = np.where(np.arange(n_units) <= len(head), np.log10(uses + EXTRA), 0.0)
    model = docs.sparkSession.sparkContext.broadcast((classes, log_next, log_class, own))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, step, size, emitted = model.value
        for batch in batches:
            if not batch.num_rows:
                continue
            units, starts = _flat(batch.column(3))
            now = of[units]
            before = np.empty_like(now)
            before[1:] = now[:-1]
            before[starts] = of[0]
            length = np.diff(starts, append=len(units))
            base = np.add.reduceat(emitted[units], starts)
            moves = np.add.reduceat(step[before, now] - size[now], starts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(length), pa.array(base - length * log_total),
                 pa.array(base + moves)],
                ["row", "doc_id", "held_out", "n_tokens", "base_score", "score"],
            )

    scored = encoded.select("row", "doc_id", "held_out", "units").mapInArrow(
        score,
        "row long, doc_id long, held_out boolean, n_tokens long, base_score double, score double",
    )
    n = F.coalesce(F.col("n"), F.lit(0))
    rare = (
        encoded.select("row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row").agg(
            F.sum(F.log10(n + EXTRA)).alias("rare_score"),
            F.count("*").alias("n_rare"),
            F.count("n").alias("n_rare_known"),
        )
    )
    joined = scored.join(rare, "row", "left")
    rare_score = F.coalesce("rare_score", F.lit(0.0))
    unknown = F.coalesce(F.col("n_rare") - F.col("n_rare_known"), F.lit(0))
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - unknown - F.lit(int(n_ends == 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + rare_score).alias("base_score"),
        (F.col("score") + rare_score).alias("score"),
    )


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them."""
    docs = read_table(spark, source_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_documents(docs.withColumn("held_out", fold))
