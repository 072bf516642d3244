"""Removing passages that an earlier text already has, byte by byte.

A string of ``WINDOW`` bytes is removed wherever an equal one starts earlier. Suffixes are ordered
only as deep as that, by passes over ever longer digits: first by 32 bytes, then by 64, last by
whole windows. Only groups of equals go on to the next pass, and those that are left after the last
one are exactly the repeated strings.

Neighbouring windows mostly share their digits, so the passes don't sort each suffix on its own.
Every window is filed under the smallest hash of the digits within it. Equal windows have equal
smallest digits, and a stretch of some 35 windows in a row (20 for the longer digits) has one and
the same. Both passes sort such stretches as one row each; the last one looks at single windows, and
only in stretches that agree in part.

Strings are told apart by hashes: by 96 bits or more in general, and by 64 where they share the
digits or the first 64 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm.storage import stored, where_measured
from tallyhall.sources.tables import read_table

WINDOW = 100
#: Bytes that the first and the second pass sort by.
DIGITS = (32, 64)
#: Windows hashed at once; a longer text is taken in parts.
PART = 1 << 20
#: The lower bits of ``at`` hold a place in the text, the upper ones tell texts of one id apart.
PLACE_BITS = 40

_MIX = np.uint64(0xD6E8FEB86659FD93)
_STEP = 0x9E3779B97F4A7C15


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_STEP, n, 1 << 64))


def window_hashes(text: bytes) -> dict[int, np.ndarray]:
    """Hashes of all strings of 32, 64 and WINDOW bytes in a text that holds a window, by length.

    Hashes of twice the length are put together from two of the shorter ones.
    """
    words = np.ndarray((len(text) - 7,), np.uint64, text, 0, (1,)) * _MIX
    words ^= words >> np.uint64(32)
    words *= _MIX
    words ^= words >> np.uint64(29)
    of16 = words[:-8] + words[8:] * _power(1)
    of32 = of16[:-16] + of16[16:] * _power(2)
    of64 = of32[:-32] + of32[32:] * _power(4)
    n = len(text) - WINDOW + 1
    whole = of64[:n] + of32[64 : 64 + n] * _power(8) + words[92 : 92 + n] * _power(12)
    return {32: of32, 64: of64, WINDOW: whole}


def stretches(text: bytes, digit: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows with the same smallest string of ``digit`` bytes.

    Four arrays: that string's hash, a hash of the stretch's whole text, the first window's place
    and how many windows follow it.
    """
    hashes = window_hashes(text)
    digits, whole = hashes[digit], hashes[WINDOW]
    place = np.arange(len(digits), dtype=np.uint64)
    # The place in the lower bits makes the leftmost of equal strings the smallest.
    least = (digits & np.uint64(0xFFFFFFFFFF000000)) | place
    reach, size = 1, WINDOW - digit + 1
    while 2 * reach <= size:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: len(whole)], least[size - reach :][: len(whole)])
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    last = np.append(first[1:], len(whole)) - 1
    smallest = digits[(least[first] & np.uint64(0xFFFFFF)).astype(np.int64)]
    content = (whole[first] ^ (whole[last] * _MIX)) * _MIX
    # Different digits with one number only cost time, so 40 bits do and shorten what is shuffled.
    return (smallest >> np.uint64(24)).astype(np.int64), content.view(np.int64), first, last - first


def _texts(docs: DataFrame, *more: Column) -> DataFrame:
    """(doc_id, at, text[, more]): ids without nulls, the upper bits of ``at``, the text's bytes."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    mark = F.xxhash64(text).bitwiseAND(F.lit((1 << (62 - PLACE_BITS)) - 1))
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
        F.shiftleft(mark, PLACE_BITS).alias("at"),
        text.cast("binary").alias("text"),
        *more,
    )


def _repeats(rows: DataFrame, key: list[str], extra: list[str]) -> DataFrame:
    """The rows that have an earlier one with the same ``key``.

    The earliest is found by an aggregate and joined back, so a key with any number of rows is
    combined before it is shuffled, and the join can split it.
    """
    first = (
        rows.groupBy(*key)
        .agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select(*key, "first")
    )
    return rows.join(first, key).where(F.struct("doc_id", "at") != F.col("first")).select(
        "doc_id", "at", *extra
    )


def sifted(rows: DataFrame) -> DataFrame:
    """One pass over stretches (digit, content, more, doc_id, at, piece), sorted in that order.

    Returns (doc_id, at, more, piece, open). Stretches that equal an earlier one as a whole are not
    ``open``. The first of each kind is open if its digit has other kinds too, and left out
    otherwise. Sorted rows need only be compared with their neighbours, so a digit with any number
    of rows can spread over many tasks; next to the borders of a task all first ones stay open.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, joined = None, True  # the first row of the latest kind; whether its digit had others
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if waiting is None else [waiting, batch])
            table = table.combine_chunks()
            digit, more, content, doc_id, at = (c.to_numpy() for c in table.columns[:5])
            same_digit = digit[1:] == digit[:-1]
            same = same_digit & (content[1:] == content[:-1]) & (more[1:] == more[:-1])
            first = np.flatnonzero(np.append(True, ~same))
            others = np.append(joined, same_digit)[first]
            of = np.repeat(first, np.diff(np.append(first, len(digit))))
            # Rows that repeat a document repeat its stretches too, in the same place.
            again = np.flatnonzero((doc_id != doc_id[of]) | (at != at[of]))
            yield from result(table.take(again), False)
            yield from result(table.take(first[:-1][others[:-1] | others[1:]]), True)
            waiting, joined = table.slice(first[-1], 1).to_batches()[0], others[-1]
        if waiting is not None:
            yield from result(pa.Table.from_batches([waiting]), True)

    def result(table: pa.Table, is_open: bool) -> list[pa.RecordBatch]:
        piece = table["piece"] if is_open else pa.nulls(len(table), pa.binary())
        columns = [table["doc_id"], table["at"], table["more"], piece, np.full(len(table), is_open)]
        return pa.table(columns, ["doc_id", "at", "more", "piece", "open"]).to_batches()

    order = ["digit", "content", "more", "doc_id", "at"]
    return (
        rows.select("digit", "more", "content", "doc_id", "at", "piece").repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(compare, "doc_id long, at long, more long, piece binary, open boolean")
    )


def filed_stretches(docs: DataFrame, digit: int) -> DataFrame:
    """Stretches of all texts for ``sifted``.

    If ``docs`` has ``spans``, only stretches that touch one of them, with their text as ``piece``.
    """
    partly = "spans" in docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                found, pieces = [np.zeros((5, 0), np.int64)], []
                for doc_id, mark, text, *spans in zip(
                    *(c.to_pylist() for c in batch.slice(at, 512).columns), strict=True
                ):
                    for start in range(0, len(text) - WINDOW + 1, PART):
                        part = text[start : start + PART + WINDOW - 1]
                        digits, content, first, more = stretches(part, digit)
                        rows = np.stack(
                            [digits, content, more, np.full(len(first), doc_id), mark + start + first]
                        )
                        if partly:
                            inside = np.append(0, np.cumsum(covered(len(text), spans[0], 1)))[start:]
                            rows = rows[:, inside[first + more + 1] > inside[first]]
                            pieces += [
                                part[p : p + m + WINDOW]
                                for p, m in zip((rows[4] - mark - start).tolist(), rows[2].tolist())
                            ]
                        found.append(rows)
                columns = [pa.array(c) for c in np.concatenate(found, axis=1)]
                piece = pa.array(pieces, pa.binary()) if partly else pa.nulls(len(columns[0]), pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, piece], names)

    names = ["digit", "content", "more", "doc_id", "at", "piece"]
    return docs.select("doc_id", "at", "text", *["spans"] * partly).mapInArrow(
        cut, "digit long, content long, more long, doc_id long, at long, piece binary"
    )


def single_windows(pieces: DataFrame) -> DataFrame:
    """(window, opening, doc_id, at): hashes of each window in ``piece`` and of its first 64 bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            doc_id, at, more = (c.to_numpy() for c in batch.columns[:3])
            hashes = window_hashes(b"".join(batch.column(3).to_pylist()))
            start = np.cumsum(more + WINDOW) - more - WINDOW
            n = more + 1
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            places = np.repeat(start, n) + step
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[WINDOW][places].view(np.int64)),
                    pa.array((hashes[64][places] >> np.uint64(32)).astype(np.int64)),
                    pa.array(np.repeat(doc_id, n)),
                    pa.array(np.repeat(at, n) + step),
                ],
                ["window", "opening", "doc_id", "at"],
            )

    return pieces.select("doc_id", "at", "more", "piece").mapInArrow(
        cut, "window long, opening long, doc_id long, at long"
    )


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, at, more): windows that start earlier elsewhere, as runs of ``more`` + 1 of them.

    ``docs`` comes from ``_texts``.
    """
    run = ["doc_id", "at", "more"]
    first = stored(sifted(filed_stretches(docs, DIGITS[0])).drop("piece"), "short-digits")
    partly = _with_text(docs, _spans(first.where("open")), "inner")
    second = stored(sifted(filed_stretches(partly, DIGITS[1])), "long-digits")
    single = _repeats(single_windows(second.where("open")), ["window", "opening"], [])
    return (
        first.where("not open").select(*run)
        .unionByName(second.where("not open").select(*run))
        .unionByName(single.withColumn("more", F.lit(0).cast("long")))
    )


def _place(at: str) -> Column:
    return F.col(at).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _with_text(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` joined to rows of ``found`` for the same id and text."""
    marked = docs.withColumn("mark", F.shiftright("at", PLACE_BITS))
    return marked.join(found, ["doc_id", "mark"], how)


def _spans(runs: DataFrame) -> DataFrame:
    """(doc_id, mark, spans): the runs of windows in each text that has some."""
    return runs.groupBy("doc_id", F.shiftright("at", PLACE_BITS).alias("mark")).agg(
        F.collect_list(F.struct(_place("at").alias("place"), "more")).alias("spans")
    )


def remaining_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, kept binary, n_bytes, n_removed, n_spans) of every row of ``docs``.

    Removed is each byte of a WINDOW-byte string that also starts earlier: in a text with a smaller
    doc_id, or before it in the same text. ``kept`` strings the other bytes together; it may split a
    character. Texts shorter than a window stay whole, and a null text counts as ''. Texts that
    share an id come in an order of their own; rows that repeat an id and its text count as one
    text, and each gets its result. Null ids come last.
    """
    texts = _texts(docs)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                rows = [
                    (None if doc_id == 2**63 - 1 else doc_id, *without(text, spans))
                    for doc_id, text, spans in zip(*(c.to_pylist() for c in part.columns), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
                )

    types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    found = _with_text(texts, _spans(repeated_windows(texts)), "left")
    return found.select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def covered(size: int, spans: Sequence[dict], width: int) -> np.ndarray:
    """Which of ``size`` places lie in the ``width`` ones from a window of ``spans`` on."""
    edges = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edges, [s["place"] for s in spans], 1)
    np.add.at(edges, [s["place"] + s["more"] + width for s in spans], -1)
    return np.cumsum(edges[:-1]) > 0


def without(text: bytes, spans: Sequence[dict] | None) -> tuple[bytes, int, int, int]:
    """The bytes of ``text`` outside all windows of ``spans``; its length, and how many bytes and
    separate stretches are gone."""
    if spans is None or not len(spans):
        return text, len(text), 0, 0
    gone = covered(len(text), spans, WINDOW)
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    n_spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0])
    return kept, len(text), len(text) - len(kept), n_spans


def keep_first_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``. Documents that held nothing else go.

    Texts and ids are treated as in ``remaining_texts``. Characters that a cut would split are
    dropped. Other columns stay as they are, but ``n_chars`` is counted anew if there is one.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(
            [t if t is None else without(t, s)[0].decode(errors="ignore") for t, s in zip(texts, spans, strict=True)]
        )

    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    runs = repeated_windows(_texts(docs))
    found = _with_text(_texts(docs, row).drop("text"), _spans(runs), "left")
    touched = F.col("spans").isNotNull()
    text = F.col("row.text").cast("string").cast("binary")
    # A filter that repeats ``cut`` would take a second Python worker for each task.
    left = where_measured(
        found.select(
            "row", touched.alias("touched"), F.when(touched, cut(F.when(touched, text), "spans")).alias("left")
        ),
        ~F.col("touched") | F.col("left").rlike(r"[^\x20\x09-\x0D]"),
    )
    new = {"text": F.when(F.col("touched"), F.col("left")).otherwise(F.col("row.text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(
            F.col("touched"), F.length("left").cast(docs.schema["n_chars"].dataType)
        ).otherwise(F.col("row.n_chars"))
    return left.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def document_remainders(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages that stand earlier in the table."""
    remainders = remaining_texts(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
    return stored(remainders, "remainders")
