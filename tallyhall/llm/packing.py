"""Packing documents into training sequences of a fixed number of tokens, by sum of squares.

Open sequences are counted by the room they have left. Each document goes where the sum of the
squares of these counts becomes smallest, which keeps many different gaps open, so that later
documents find one that they fill exactly. Longest documents come first, and a new sequence opens
only where no open one has room.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhall.llm.chunks import ChunkIds, id_lists, is_latin_word, letter_forms
from tallyhall.llm.storage import stored
from tallyhall.sources.tables import read_table

#: Pieces that one task packs together; more of them only add whole groups.
GROUP_PIECES = 100_000


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, for lengths from 1 to ``capacity``.

    The room left in the open sequences decides everything, so a step costs as much for a million
    open sequences as for one. Full sequences are closed and no longer counted.
    """
    room = np.zeros(capacity + 1, dtype=np.int64)  # open sequences by the room they have left
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Moving one sequence from gap g to g - size changes the sum of squares by
        # 2 * (room[g - size] - room[g] + 1); a gap of 0 isn't counted, which saves one more.
        change = 2 * (room[: capacity + 1 - size] - room[size:] + 1)
        change[0] = 1 - 2 * room[size]
        change[room[size:] == 0] = np.iinfo(np.int64).max
        gap = int(np.argmin(change)) + size
        if room[gap]:
            into = open_at[gap].pop()
            room[gap] -= 1
        else:
            into, gap = made, capacity
            made += 1
        sequence[i], offset[i] = into, capacity - gap
        if gap > size:
            room[gap - size] += 1
            open_at[gap - size].append(into)
    return sequence, offset


@lru_cache(maxsize=1)
def library_ids(definition: str) -> ChunkIds:
    """The tokenizer with the words it has met; a worker keeps it from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor runs a worker for each core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    forms, model = letter_forms(tokenizer), tokenizer.model

    def encode(chunk: str) -> list[int]:
        if forms and is_latin_word(chunk):
            return [token.id for token in model.tokenize(chunk.translate(forms))]
        return tokenizer.encode(chunk, add_special_tokens=False).ids

    return ChunkIds(encode, ignore_case=forms.get(ord("A"), "A") == forms.get(ord("a")))


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, keep_ids: bool = False
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]): each document's ids and the end id after
    them, cut every ``capacity`` tokens. Null and empty texts are a lone end id.

    ``ids_crc32`` is the CRC-32 of the piece's ids as little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = library_ids(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows, pieces = [], []
                for doc_id, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    ids = chunks.encode(text) + end
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        pieces.append(ids[start : start + 4 * capacity])
                        rows.append(
                            (doc_id, k, start // 4, len(pieces[-1]) // 4, zlib.crc32(pieces[-1]))
                        )
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types)]
                yield pa.RecordBatch.from_arrays(
                    columns + [id_lists(pieces)] * keep_ids, names[: len(columns) + keep_ids]
                )

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, schema + (", ids array<int>" if keep_ids else "")
    )


def pack_pieces(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the sequence and the place in it that each row gets.

    Only ids and lengths travel. Rows are dealt by a hash of their document and piece to groups of
    about ``group_pieces``, each packed by one task; a document's share of the rows or a repeated
    id makes no group larger than the others. ``pieces`` must be stored, since it is read twice.
    """
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids_crc32"], kind="stable")
        sequence, offset = pack_lengths(group["length"].to_numpy(), capacity)
        return group.assign(
            sequence_id=group["pack_group"].to_numpy() * (1 << 32) + sequence, offset=offset
        ).drop(columns="pack_group")

    salted = F.xxhash64("doc_id", "piece", "ids_crc32")
    return (
        pieces.withColumn("pack_group", F.pmod(salted, F.lit(groups)))
        .groupBy("pack_group")
        .applyInPandas(
            pack,
            "doc_id long, piece int, start long, length long, ids_crc32 long, "
            "sequence_id long, offset long",
        )
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Place every document in as few sequences of ``capacity`` tokens as possible.

    One row for each piece: (doc_id, piece, start, length, ids_crc32, sequence_id, offset). Only
    documents longer than a sequence are cut. Null and empty texts hold just the end id; rows with
    a repeated or null id are packed like any other; further columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, end_id), "pieces")
    return pack_pieces(pieces, capacity)


def sequence_tokens(pieces_with_ids: DataFrame, placed: DataFrame) -> DataFrame:
    """(sequence_id, tokens array<int>): the packed sequences themselves.

    Joins the ids of ``token_pieces(..., keep_ids=True)`` to the places of ``pack_pieces`` and
    strings them together; a sequence never holds more than its capacity.
    """
    keys = ["doc_id", "piece", "ids_crc32"]
    ids = pieces_with_ids.select(*keys, "ids").dropDuplicates(keys)
    both = placed.alias("p").join(
        ids.alias("i"), [F.col(f"p.{k}").eqNullSafe(F.col(f"i.{k}")) for k in keys]
    )
    return both.groupBy("sequence_id").agg(
        F.flatten(
            F.transform(F.array_sort(F.collect_list(F.struct("offset", "i.ids"))), lambda x: x.ids)
        ).alias("tokens")
    )


def packed_documents(
    spark: SparkSession, source_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """All documents in sequences of 4096 tokens, each document ended by id 1."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, source_dir, "documents"), path)
