"""Groups of documents whose sets of word n-grams are alike, by their exact Jaccard similarity.

The global order of all n-grams is cut into fragments. Each pair's common n-grams are counted in each
fragment separately, and the counts are summed.

Pairs to count come from keys: each joins the least n-grams of a set under a few random orders, so
sets that are alike share some key, and sets with just a passage in common hardly ever do. Every
member of a key is compared with one leader, not with all others: two documents that are both like
the leader are in one group already, and two that are not must also share a difference from the
leader, which brings them together in a second step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhall.llm.components import component_roots
from tallyhall.llm.storage import stored
from tallyhall.sources.tables import read_table

FRAGMENTS = 4
#: Random orders whose least n-grams make up one key.
ORDERS = 3
#: The chance at most that two sets just alike enough share no key.
MISSED = 1e-12
#: N-grams put in all orders at once; a larger set is taken in parts.
PART = 1024
REMEMBERED_WORDS = 300_000

#: Stands for a null id inside the join.
NO_ID = 2**63 - 1

_MIX = np.uint64(0xD6E8FEB86659FD93)


class Shingles:
    """Sorted hashes of the distinct n-grams of texts; words are cut at ASCII white space and have
    A-Z in lower case. A text with fewer words has its whole sequence as one; no words, none."""

    def __init__(self, n: int):
        self.n = n
        self.known: dict[bytes, int] = {}

    def of(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").lower().split()
        if not words:
            return np.zeros(0, np.int64)
        try:
            hashes = list(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > REMEMBERED_WORDS:
                self.known = {}
            for word in words:
                if word not in self.known:
                    self.known[word] = xxhash.xxh3_64_intdigest(word)
            hashes = list(map(self.known.__getitem__, words))
        hashes = np.array(hashes, dtype=np.uint64)
        size = min(self.n, len(words))
        total = np.full(len(words) - size + 1, size, dtype=np.uint64)
        for k in range(size):
            total = (total ^ hashes[k : k + len(total)]) * _MIX
            total ^= total >> np.uint64(31)
        return np.unique(total.view(np.int64))


def _texts(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        text.cast("binary").alias("text"),
        F.xxhash64(text).alias("mark"),
    )


def random_orders(percent: int) -> np.ndarray:
    """Odd factors that each put n-gram hashes in another order: enough for ``MISSED``.

    Sets whose similarity is j have the same least n-gram with chance j in every order.
    """
    agree = (percent / 100) ** ORDERS
    n_keys = 1 if agree == 1 else math.ceil(math.log(MISSED) / math.log(1 - agree))
    factors = np.random.default_rng(7).integers(1 << 31, size=n_keys * ORDERS, dtype=np.uint32)
    return 2 * factors + np.uint32(1)


def set_keys(own: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The keys of one set of n-gram hashes; an empty set has none."""
    if not len(own):
        return np.zeros(0, np.int64)
    hashes = (own.view(np.uint64) >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(hashes), PART):
        ordered = factors[:, None] * hashes[None, at : at + PART]
        np.minimum(least, ordered.min(axis=1), out=least)
    keys = np.arange(len(factors) // ORDERS, dtype=np.uint64)
    for part in least.reshape(-1, ORDERS).T:
        keys = (keys ^ part) * _MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def keyed_sets(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """(doc_id, mark, set_id, n_shingles, keys) of each text; ``set_id`` is a hash of its set."""
    factors = random_orders(percent)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(n)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                ids, sizes, keys = [], [], []
                for text in part.column(1):
                    own = shingles.of(text.as_py())
                    ids.append(xxhash.xxh3_64_intdigest(own.tobytes()) >> 1)
                    sizes.append(len(own))
                    keys.append(set_keys(own, factors))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(ids, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                    ["doc_id", "mark", "set_id", "n_shingles", "keys"],
                )

    return texts.mapInArrow(
        cut, "doc_id long, mark long, set_id long, n_shingles long, keys array<long>"
    )


def leader_pairs(sets: DataFrame) -> DataFrame:
    """(a, b): each set a that shares a key with others, beside the key's leader b.

    The leader is the member that has most others in its keys. In a group of near copies that is
    the text the others were made from, or one close to it, and the same one for most keys.
    """
    members = sets.select(F.explode("keys").alias("key"), "set_id")
    shared = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "key"), "shared-keys")
    weights = members.groupBy("set_id").agg(F.sum("n").alias("weight"))
    leaders = (
        members.join(weights, "set_id")
        .groupBy("key").agg(F.max(F.struct("weight", "set_id")).alias("l"))
        .select("key", F.col("l.set_id").alias("b"))
    )
    return (
        members.join(leaders, "key").where("set_id != b")
        .select(F.col("set_id").alias("a"), "b").distinct()
    )


def fragments(texts: DataFrame, n: int) -> DataFrame:
    """(set_id, size, fragment, part): each set cut at fixed places of the hashes' order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(n)
        edges = np.linspace(-(2.0**63), 2.0**63, FRAGMENTS + 1)[1:-1].astype(np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                sets = [shingles.of(t.as_py()) for t in rows.column(1)]
                parts = [p for s in sets for p in np.split(s, np.searchsorted(s, edges))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(rows.column(0).to_numpy(), FRAGMENTS)),
                        pa.array(np.repeat([len(s) for s in sets], FRAGMENTS)),
                        pa.array(np.tile(np.arange(FRAGMENTS), len(sets))),
                        pa.array(parts, pa.list_(pa.int64())),
                    ],
                    ["set_id", "size", "fragment", "part"],
                )

    return texts.select("set_id", "text").mapInArrow(
        cut, "set_id long, size long, fragment long, part array<long>"
    )


def overlaps(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b, compared) with ``linked``: whether their common n-grams reach ``percent``
    of all.

    The overlap is the sum of those in all fragments. For pairs that are ``compared``, ``apart`` has
    the n-grams that only one of a and b has. The sizes of both sets come along.
    """
    both = pairs.join(
        parts.select(F.col("set_id").alias("a"), F.col("size").alias("size_a"), "fragment",
                     F.col("part").alias("part_a")), "a"
    ).join(
        parts.select(F.col("set_id").alias("b"), F.col("size").alias("size_b"), "fragment",
                     F.col("part").alias("part_b")), ["b", "fragment"]
    )
    differences = F.concat(F.array_except("part_a", "part_b"), F.array_except("part_b", "part_a"))
    counted = both.select(
        "a", "b", "size_a", "size_b", "fragment",
        F.size(F.array_intersect("part_a", "part_b")).alias("common"),
        F.when(F.col("compared"), differences).otherwise(F.array().cast("array<bigint>")).alias("apart"),
    )
    # Rows that repeat a document repeat all of its fragments, which the row count evens out.
    common = F.sum("common") * FRAGMENTS / F.count("*")
    total = F.max("size_a") + F.max("size_b")
    return counted.groupBy("a", "b").agg(
        (100 * common >= percent * (total - common)).alias("linked"),
        F.max("size_a").alias("size_a"),
        F.max("size_b").alias("size_b"),
        F.flatten(F.collect_set("apart")).alias("apart"),
    )


def pairs_beside_leaders(led: DataFrame, percent: int) -> DataFrame:
    """(a, b): sets with the same leader that may be alike although one of them isn't like it.

    ``led`` comes from ``overlaps``. What sets a apart from b is what sets one of them, but not both,
    apart from the leader. So alike sets have most of these differences in common. Ordered from
    the rarest in the leader's group to the most frequent, only so many can come before the first
    common one, and differences that nearly all members share come too late to make a pair.
    """
    apart = led.select(
        "a", "b", "linked", "size_a", "size_b", F.size("apart").alias("n"), F.explode("apart").alias("gram")
    )
    shared = apart.groupBy("b", "gram").agg(F.count("*").alias("members")).where("members > 1")
    later = Window.partitionBy("a", "b").orderBy(F.desc("members"), "gram")
    # At most (n - n' + d) / 2 differences of a set stand before the first it shares with another,
    # for n and n' differences in all and d that the two sets may have between them.
    placed = apart.join(shared, ["b", "gram"]).withColumn(
        "excess", F.col("n") - 2 * F.row_number().over(later)
    )
    # A set apart from its leader has more than this share of the leader's size as differences.
    least = F.col("size_b") * (100 - percent) / 100
    most = F.col("size_a") * (100 - percent) / percent
    x = placed.where(~F.col("linked") & (F.col("excess") <= most)).alias("x")
    y = placed.where(F.col("excess") + least <= most).alias("y")
    between = (F.col("x.size_a") + F.col("y.size_a")) * (100 - percent)
    return (
        x.join(
            y,
            (F.col("x.b") == F.col("y.b")) & (F.col("x.gram") == F.col("y.gram"))
            & (F.col("y.linked") | (F.col("x.a") < F.col("y.a")))
            & ((F.col("x.excess") + F.col("y.n")) * (100 + percent) <= between)
            & ((F.col("y.excess") + F.col("x.n")) * (100 + percent) <= between),
        )
        .select(F.col("x.a").alias("a"), F.col("y.a").alias("b"))
        .distinct()
    )


def alike_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs``.

    Two documents are linked if the n-grams of ``n`` words that they have in common are at least
    ``percent`` percent of those that either has. ``component_id`` is the smallest doc_id that
    links lead to. Documents without a word, or with a null text, are linked with nothing. Repeated
    rows each have a row. A null id comes after all others, so it names a group only if no member
    has an id.

    Every link is decided by exact counts. Two documents just alike enough are never compared with
    a chance of at most ``MISSED``, and closer ones with a far smaller one.
    """
    texts = _texts(docs)
    first = stored(keyed_sets(texts, n, percent), "keyed-sets")
    sets = stored(first.where("n_shingles > 0").dropDuplicates(["set_id"]), "sets")
    pairs = stored(leader_pairs(sets), "leader-pairs")

    involved = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    chosen = sets.join(involved, "set_id").select("set_id", "doc_id", "mark")
    parts = stored(fragments(texts.join(chosen, ["doc_id", "mark"]), n), "fragments")

    # A leader of two or more sets may stand between sets that are alike but not like it.
    led = pairs.groupBy("b").agg((F.count("*") > 1).alias("compared"))
    led = stored(overlaps(pairs.join(led, "b"), parts, percent), "led-pairs")
    second = stored(
        pairs_beside_leaders(led, percent).withColumn("compared", F.lit(False)), "second-pairs"
    )
    links = led.where("linked").select("a", "b").unionByName(
        overlaps(second, parts, percent).where("linked").select("a", "b")
    )

    roots = component_roots(links)
    named = first.groupBy("set_id").agg(F.min("doc_id").alias("least"))
    groups = named.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "least", F.coalesce("root", "set_id").alias("root")
    )
    least = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    of_set = groups.join(least, "root").select("set_id", "component_id")
    return first.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif(
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")),
            F.lit(NO_ID),
        ).alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of ``alike_groups``: the one with the smallest id.

    Of rows that repeat that id, one stays. Documents without words or without an id all stay.
    """
    groups = alike_groups(docs, n, percent)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
    with_id = kept.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    return with_id.unionByName(kept.where(F.col("doc_id").isNull()))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their 4-word shingles."""
    return alike_groups(read_table(spark, source_dir, "documents"), n=4, percent=85)
