"""Document fingerprints from locally consistent parsing.

A text's bytes are cut into phrases by deterministic coin tossing: each symbol gets a label from
the lowest bit in which it differs from the one before it; after three rounds few labels are left,
and phrases begin where they have a local minimum. Runs of one symbol are never cut. Every phrase becomes one symbol, named by a
hash of its content, and the next level cuts those. Where a cut falls depends only on a few
neighbours, so two texts that share a passage get the same names inside it, wherever it stands.

A fingerprint samples the phrase names of several levels. Comparing two of them estimates how
large a part of the phrases the texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.sources.tables import read_table

#: Levels whose phrases are sampled (about 9 and 28 bytes long), and sampled names of each.
LEVELS = (2, 3)
SLOTS = 64
#: A comparison uses the longest phrases of which the two texts fill so many slots.
FILLED = 16
#: Texts are parsed together until they have so many bytes.
TOGETHER = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


_BYTE_NAMES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _before(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The symbol before each one; 0 at the start of a text."""
    left = np.empty_like(symbols)
    left[1:] = symbols[:-1]
    left[starts] = 0
    return left


def _tossed(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """2 * (lowest bit that differs from the symbol before) + that bit's value, as a byte."""
    one = symbols.dtype.type(1)
    apart = symbols ^ _before(symbols, starts)
    place = np.bitwise_count((apart & (~apart + one)) - one)
    bit = (symbols >> np.minimum(place, symbols.dtype.itemsize * 8 - 1).astype(symbols.dtype)) & one
    return (2 * place + bit.astype(np.uint8)).astype(np.uint8)


def parse_level(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of ``symbols`` and the place of each text's first phrase.

    ``starts`` has the place of each text's first symbol; texts must not be empty.
    """
    labels = symbols
    for _ in range(3):
        labels = _tossed(labels, starts)
    cut = np.zeros(len(labels), dtype=bool)
    cut[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] <= labels[2:])
    cut[starts[1:] - 1] = False  # what follows a text has no say in its last cut
    cut[starts] = True
    at = np.flatnonzero(cut)
    # A phrase is named by a polynomial of its symbols, moved to where the phrase begins.
    names = _BYTE_NAMES[symbols] if symbols.dtype == np.uint8 else symbols
    upto = np.cumsum(names * _UP[: len(names)])
    total = np.diff(upto[at[1:] - 1], prepend=np.uint64(0), append=upto[-1])
    return _mixed(total * _DOWN[at]), np.searchsorted(at, starts)


_UP, _DOWN = _powers(_BASE, 0), _powers(pow(_BASE, -1, 1 << 64), 0)


def fingerprints(texts: Sequence[bytes]) -> np.ndarray:
    """One row of ``len(LEVELS) * SLOTS`` 16-bit numbers for each text.

    A slot has the least hash of the phrase names that fall into it, or 0 if there is none. Texts
    that end before a level's first cut still have one phrase there; an empty text has none.
    """
    global _UP, _DOWN
    out = np.zeros((len(texts), len(LEVELS), SLOTS), dtype=np.uint16)
    filled = [i for i, t in enumerate(texts) if t]
    if not filled:
        return out.reshape(len(texts), -1)
    symbols = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(symbols) > len(_UP):
        _UP = _powers(_BASE, 2 * len(symbols))
        _DOWN = _powers(pow(_BASE, -1, 1 << 64), 2 * len(symbols))
    starts = np.cumsum([0] + [len(texts[i]) for i in filled[:-1]])
    for level in range(1, max(LEVELS) + 1):
        symbols, starts = parse_level(symbols, starts)
        if level in LEVELS:
            counts = np.diff(starts, append=len(symbols))
            text = np.repeat(np.asarray(filled), counts)
            slot = (symbols % np.uint64(SLOTS)).astype(np.int64)
            least = np.full(len(texts) * SLOTS, np.iinfo(np.uint64).max, dtype=np.uint64)
            np.minimum.at(least, text * SLOTS + slot, symbols)
            value = ((_mixed(least) >> np.uint64(40)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
            value[least == np.iinfo(np.uint64).max] = 0
            out[:, LEVELS.index(level)] = value.reshape(len(texts), SLOTS)
    return out.reshape(len(texts), -1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common phrases, row by row, from 0 to 1; 1 for two empty texts."""
    a, b = (x.reshape(-1, len(LEVELS), SLOTS) for x in (a, b))
    filled = ((a > 0) | (b > 0)).sum(2)
    same = ((a == b) & (a > 0)).sum(2)
    enough = np.minimum((a > 0).sum(2), (b > 0).sum(2)) >= FILLED
    level = np.where(enough.any(1), len(LEVELS) - 1 - np.argmax(enough[:, ::-1], 1), 0)
    row = np.arange(len(a))
    return np.where(
        filled[row, level] > 0, same[row, level] / np.maximum(filled[row, level], 1), 1.0
    )


def next_in_order(docs: DataFrame) -> DataFrame:
    """(block, extra, doc_id, text), where each block is a stretch of descending ids followed by a
    copy of the document after it (``extra``); after the last document comes the first.

    Blocks end at ids taken from quantiles, so the document after a block is the one whose id is
    the next block's edge, and each text is sent once.
    """
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.agg(
        F.percentile_approx("doc_id", [(i + 1) / n for i in range(n)], 100 * n), F.max("doc_id")
    ).first()
    edges = np.unique(np.asarray([*(found[0] or []), *([found[1]] if found[0] else [])], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            block = np.searchsorted(edges, ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block), pa.array(np.zeros(len(ids), bool)), *batch.columns], names
            )
            if len(at := np.flatnonzero(edges[block] == ids)):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((block[at] + 1) % len(edges)),
                        pa.array(np.ones(len(at), bool)),
                        *batch.take(pa.array(at)).columns,
                    ],
                    names,
                )

    names = ["block", "extra", "doc_id", "text"]
    return (
        rows.mapInArrow(deal, "block long, extra boolean, doc_id long, text string")
        .repartition(n, "block")
        .sortWithinPartitions("block", "extra", F.desc("doc_id"), "text")
    )


def edited_prints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited copy that ends like the next document.

    The edited copy has its last floor(n_chars / 2) code points replaced by the first as many of
    the next document, by descending doc_id (after the last comes the first). Returned are doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. A null text
    counts as ''. Repeated rows each have a row; among equal ids the order is that of the texts,
    and null ids come last.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            size = 0
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.append(row)
                size += len(row[3])
                if size > TOGETHER:
                    yield compared(held)
                    held, size = held[-1:], 0
            if len(held) > 1:
                yield compared(held)
                held = held[-1:]

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        texts = [r[3] for r in rows]
        pairs = [i for i, r in enumerate(rows[:-1]) if not r[1] and rows[i + 1][0] == r[0]]
        edited = []
        for i in pairs:
            keep = len(texts[i]) - len(texts[i]) // 2
            edited.append((texts[i][:keep] + texts[i + 1][: len(texts[i]) // 2]).encode())
        prints = fingerprints([t.encode() for t in texts] + edited)
        own, changed = prints[pairs], prints[len(texts) :]
        following = prints[[i + 1 for i in pairs]]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([None if rows[i][2] == -(2**63) else rows[i][2] for i in pairs], pa.int64()),
                pa.array([len(texts[i]) for i in pairs], pa.int64()),
                pa.array([hashlib.sha256(e).hexdigest() for e in edited], pa.string()),
                pa.array([p.astype(">u2").tobytes().hex() for p in own], pa.string()),
                pa.array([p.astype(">u2").tobytes().hex() for p in changed], pa.string()),
                pa.array(likeness(own, changed), pa.float64()),
                pa.array(likeness(own, following), pa.float64()),
            ],
            [c.split()[0] for c in schema.split(", ")],
        )

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    return next_in_order(docs).mapInArrow(compare, schema)


def document_prints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and with the next document."""
    return edited_prints(read_table(spark, source_dir, "documents"))
