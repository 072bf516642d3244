"""Byte-pair encoding and decoding by dynamic programming over the prefixes of a word.

A sequence of tokens is what byte-pair merging produces exactly when every two neighbours stay
apart if merged on their own. So each prefix of a word has one possible last token: a vocabulary
entry that ends there and is compatible with the last token of the prefix before it. An automaton
over the vocabulary finds the entries that end at each place; following the stored tokens back
from the end gives the ids, without replaying the merges of the word.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from struct import unpack

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhall.llm.chunks import ChunkIds, id_lists, is_latin_word, letter_forms
from tallyhall.sources.tables import read_table

#: Stands for the end of a word inside the automaton; byte-level letters don't include it.
WORD_END = "\x00"
#: Compatibility results and pieces that one worker remembers before it starts again.
REMEMBERED = 300_000
NEVER = 1 << 30


class PrefixBpe:
    """Encoder and decoder for a tokenizer file that holds a BPE model with word ends.

    The file's own normalizer and split pattern cut a text into words. They must drop white
    space, and the file must have no decoder; other kinds raise ValueError.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        self.suffix = model.get("end_of_word_suffix")
        if not self.suffix or split.get("behavior") != "Removed" or spec.get("decoder"):
            raise ValueError("only BPE models with word ends that drop white space are supported")
        rules = Tokenizer.from_str(definition)
        self.normalize = rules.normalizer.normalize_str
        self.split = rules.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = re.compile(f"({'|'.join(map(re.escape, self.special)) or '(?!)'})")
        vocabulary = {t: i for t, i in model["vocab"].items() if t not in self.special}
        self.token_of = {i: t for t, i in [*vocabulary.items(), *self.special.items()]}
        #: For each pair of ids that merge: their rank. For each merged id: its rank and its parts.
        self.rank: dict[tuple[int, int], int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for i, (left, right) in enumerate(model["merges"]):
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = i
            self.made_of.setdefault(vocabulary[left + right], (i, *pair))
        self.forms = letter_forms(rules)
        self.ignores_case = self.forms.get(ord("A"), "A") == self.forms.get(ord("a"))
        self.endings = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if token.endswith(self.suffix) and token != self.suffix:
                token = token[: -len(self.suffix)] + WORD_END
            self.endings.add_word(token, (len(token), i))
        self.endings.make_automaton()
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.apart: dict[tuple[int, int], bool] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at the right (2) or left (1) edge of ``token`` while it is merged together:
        (token, rank of the merge that takes it up), from a single character to the whole."""
        if (token, side) not in self.edges:
            states, until, part = [], NEVER, token
            while True:
                states.append((part, until))
                if part not in self.made_of:
                    break
                until, part = self.made_of[part][0], self.made_of[part][3 - side]
            self.edges[token, side] = states[::-1]
        return self.edges[token, side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging both tokens' characters leaves the two tokens apart.

        Follows what stands on either side of their border in the order of the merges. The tokens
        join if the pair at the border ever has a lower rank than what either side merges next;
        of equal ranks the leftmost pair merges first.
        """
        ends, starts = self.edge(left, 1), self.edge(right, 2)
        i = j = 0
        fits = True
        while fits:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            across = self.rank.get((a, b), NEVER)
            if across < a_until and across <= b_until and across != NEVER:
                fits = False
            elif a_until == b_until == NEVER:
                break
            elif a_until <= b_until:
                i += 1
            else:
                j += 1
        if len(self.apart) > REMEMBERED:
            self.apart.clear()
        self.apart[left, right] = fits
        return fits

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given in the letters that stand for its bytes."""
        size, apart = len(word) + 1, self.apart
        last, starts = [-1] * (size + 1), [0] * (size + 1)
        for at, (length, token) in self.endings.iter(word + WORD_END):
            end = at + 1
            if last[end] < 0:
                start = end - length
                before = last[start]
                if start == 0:
                    fits = True
                elif before < 0:
                    fits = False
                else:
                    fits = apart.get((before, token))
                    if fits is None:
                        fits = self.compatible(before, token)
                if fits:
                    last[end], starts[end] = token, start
        ids, end = [], size
        while end:
            ids.append(last[end])
            end = starts[end]
        ids.reverse()
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the strings of special tokens give those tokens' ids."""
        if self.forms and is_latin_word(text):
            return self.encode_word(text.translate(self.forms))
        ids: list[int] = []
        for part in self.at_special.split(text):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                words = self.split(self.normalize(part))
                ids += [i for word, _ in words for i in self.encode_word(word)]
        return ids

    def decode(self, ids: Sequence[int]) -> str:
        """Token strings joined by spaces, as files without a decoder of their own prescribe."""
        return " ".join([self.token_of[i] for i in ids])


class DecodedParts(dict[bytes, str]):
    """Decoded text of parts of an id sequence, by their ids as little-endian 32-bit numbers.

    Decoding joins tokens with spaces, so a sequence's text is that of its parts joined the same way.
    """

    def __init__(self, bpe: PrefixBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, ids: bytes) -> str:
        if len(self) > REMEMBERED:
            self.clear()
        self[ids] = text = self.bpe.decode(unpack(f"<{len(ids) // 4}I", ids))
        return text


@lru_cache(maxsize=1)
def prefix_ids(definition: str) -> tuple[ChunkIds, DecodedParts]:
    """Encoder and decoder with the words they have met; a worker keeps them from task to task."""
    bpe = PrefixBpe(definition)
    return ChunkIds(bpe.encode, bpe.ignores_case), DecodedParts(bpe)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids array<int>, decoded string) of every row's whole text.

    ``decoded`` is what decoding ``ids`` gives. Null and empty texts have no ids and decode to ''.
    Repeated rows and ids stay as they are; further columns are ignored. The tokenizer file is
    read once by the driver and sent to the workers (its size doesn't depend on the data).
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, decoded_parts = prefix_ids(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids, decoded = [], []
                for text in part.column(1):
                    found = chunks.parts(text.as_py())
                    ids.append(b"".join(found))
                    decoded.append(" ".join([decoded_parts[p] for p in found if p]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), id_lists(ids), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string"
    )


def text_encodings(
    spark: SparkSession, source_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Digests of every document's ids and of the text they decode to, for comparing encoders."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(read_table(spark, source_dir, "documents"), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
