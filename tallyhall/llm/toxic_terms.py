"""Dense features of a text that tell insults: how many learned terms it holds, whom they are aimed
at, and how it is written.

Terms are word beginnings, so they also find inflected forms. They are looked up in a plain form of
the text: in lower case, marks between words read as spaces, and disguised spellings (``1d1ot``,
``i*d*i*o*t``) put right. Work on a text takes memory in proportion to its length and little time
for each byte, whatever its vocabulary.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters of a word that may make a term.
BEGINNINGS = (4, 5, 6, 8)
#: Terms that a lexicon holds at most, the most telling ones first.
LEXICON_TERMS = 5_000
#: A term needs this log-odds ratio, and this much evidence (toxic documents times that ratio).
LEAST_ODDS, LEAST_EVIDENCE = 2.3, 15.0
#: Bytes between an insult and the person it is aimed at, at most.
NEAR = 30
#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself du dich dir dein deine euch tu te toi ton ta tes vous votre vos tú ti "
    "usted ustedes vosotros"
).split()
FEATURES = (
    "insults", "strongest", "distinct", "aimed", "pronouns", "capitals", "emphasis", "punctuation",
    "disguised",
)
#: What a byte of a text is. Bytes beyond ASCII belong to letters.
SMALL, CAPITAL, SPACE, EMPHASIS, MARK, STAND_IN = range(6)

_KINDS = np.full(256, MARK, np.uint8)
_KINDS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = SMALL
_KINDS[0x41:0x5B] = CAPITAL
_KINDS[[*b" \t\n\v\f\r"]] = SPACE
_KINDS[[*b"!?"]] = EMPHASIS
_KINDS[[*b"0123456789@$*"]] = STAND_IN
# Digits and signs that stand in for letters become those letters, and other marks spaces.
_PLAIN = bytearray(c if _KINDS[c] == SMALL else 0x20 for c in range(256))
for sign, letter in zip(b"013457@$", b"oieastas", strict=True):
    _PLAIN[sign] = letter
_PLAIN = bytes(_PLAIN)


def plain(text: str) -> bytes:
    """``text`` as described above, with a space at either end."""
    return b" " + text.lower().encode().translate(_PLAIN, b"*_-'") + b" "


def terms(text: str | None) -> set[bytes]:
    """Every term that a text holds."""
    return {b" " + word[:n] for word in set(plain(text or "").split()) for n in BEGINNINGS if len(word) >= n}


class TermFinder:
    """Finds a lexicon's terms and second-person pronouns in texts."""

    def __init__(self, lexicon: dict[bytes, float]):
        # The automaton reads characters, so each byte travels as the character of its number.
        self.automaton = ahocorasick.Automaton()
        for number, (term, weight) in enumerate(lexicon.items()):
            self.automaton.add_word(term.decode("latin-1"), (number, weight))
        for word in SECOND_PERSON:
            self.automaton.add_word(f" {word} ".encode().decode("latin-1"), None)
        self.automaton.make_automaton()

    def measure(self, text: str | None) -> list[float]:
        """The FEATURES of a whole text; one without words has only zeros."""
        data = np.frombuffer((text or "").encode(), np.uint8)
        kinds = _KINDS[data]
        spaces = kinds == SPACE
        n_words = int(np.count_nonzero(spaces[:-1] & ~spaces[1:])) + int(len(data) > 0 and not spaces[0])
        if not n_words:
            return [0.0] * len(FEATURES)
        insults, people, weights = [], [], {}
        for end, term in self.automaton.iter(plain(text).decode("latin-1")):
            if term is None:
                people.append(end)
            else:
                insults.append(end)
                weights[term[0]] = term[1]
        edges = np.array([-NEAR - 1, *people, 1 << 60])
        after = np.searchsorted(edges, insults)
        aimed = np.count_nonzero(np.minimum(edges[after] - insults, insults - edges[after - 1]) <= NEAR)
        of = np.bincount(kinds, minlength=6)
        letters = kinds <= CAPITAL
        disguised = np.count_nonzero(letters[:-2] & (kinds[1:-1] == STAND_IN) & letters[2:])
        return [
            len(insults) / n_words, max(weights.values(), default=0.0), float(len(weights)), aimed / n_words,
            len(people) / n_words, of[CAPITAL] / len(data), of[EMPHASIS] / n_words, of[MARK] / n_words,
            disguised / n_words,
        ]


def text_features(docs: DataFrame, lexicon: dict[bytes, float], keep: Iterable[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and ``features``, the FEATURES of the whole ``text``.

    Each document is measured by itself: repeated rows and ids keep their rows, and a null or
    empty text has zeros only.
    """
    keep = list(keep)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder(lexicon)
        for batch in batches:
            rows = [finder.measure(text.as_py()) for text in batch.column(len(keep))]
            columns = [batch.column(i) for i in range(len(keep))]
            features = pa.array(rows, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*columns, features], [*keep, "features"])

    chosen = docs.select(*keep, F.col("text").cast("string").alias("text to measure"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1])
    return chosen.mapInArrow(measured, f"{fields}, features array<double>")


def learn_lexicon(labelled: DataFrame) -> dict[bytes, float]:
    """Terms that tell toxic documents of ``labelled`` (text, toxic) from clean ones, and their
    weights: the logarithm of their evidence.

    A term's evidence is its smoothed log-odds ratio times the toxic documents that hold it. Spark
    counts the terms, once per document; only those that pass both limits reach the driver.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch.column(0), batch.column(1), strict=True):
                (toxic if label.as_py() else clean).update(terms(text.as_py()))
            found = list(toxic)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*found, *clean], pa.binary()),
                 pa.array([*(toxic[t] for t in found), *[0] * len(clean)], pa.int64()),
                 pa.array([*[0] * len(found), *clean.values()], pa.int64())], ["term", "toxic", "clean"])

    n_toxic, n = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    counts = labelled.select("text", "toxic").mapInArrow(counted, "term binary, toxic long, clean long")
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n - n_toxic + 1))
    telling = (
        counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .select("term", odds.alias("odds"), (F.col("toxic") * odds).alias("evidence"))
        .where((F.col("odds") >= LEAST_ODDS) & (F.col("evidence") >= LEAST_EVIDENCE))
        .orderBy(F.desc("evidence"), "term").limit(LEXICON_TERMS)
    )
    return {bytes(r.term): math.log(r.evidence) for r in telling.collect()}
