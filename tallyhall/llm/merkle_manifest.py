"""A Merkle tree over a dataset: one digest that changes if any document does, and for every
document a proof that it belongs to that digest.

Documents are the leaves of one tree per language, and the languages' roots are the leaves of a last
one. A node is labelled with the interval of leaf ranks that it covers, so its parent is the node
that contains that interval, and its sibling covers the rest of the parent's. Twelve levels at a
time are worked on in blocks of 4096 nodes. A block's top is a node of the next round; on the way
back, containment attaches each block to the path above its top. So the largest tree takes a few
rounds, no task sees more than a block at once, and no key is larger than one.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.storage import stored
from tallyhall.operators.numbering import number_rows

#: Levels that a block spans by default. It holds up to ``2 ** LEVELS`` nodes.
LEVELS = 12
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The steps from a node to the root are separated by spaces. Each is the sibling's digest after the
#: side it stands on, or ALONE.
LEFT, RIGHT, ALONE = "<", ">", "-"


def leaf_digest(changed: Mapping[str, Column] | None = None) -> Column:
    """SHA-256 of a document's fields, each as its length in bytes, ``:`` and its value, or ``-`` if
    null. ``changed`` replaces fields by other values."""
    fields = {name: F.col(name) for name in LEAF_FIELDS} | dict(changed or {})
    texts = [fields[name].cast("string") for name in LEAF_FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def grow(leaves: list[str], levels_above: int) -> list[dict[int, tuple[int, str]]]:
    """The levels of a block from its leaves up; each maps a node's first rank to the rank after its
    last one and to its digest. There are at least ``levels_above``, even above a lone node."""
    levels = [{i: (i + 1, leaf) for i, leaf in enumerate(leaves)}]
    while len(levels[-1]) > 1 or len(levels) <= levels_above:
        nodes = list(levels[-1].items())
        runs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        levels.append({run[0][0]: (run[-1][1][0], digest(*(d for _, (_, d) in run))) for run in runs})
    return levels


def path_up(levels: list[dict[int, tuple[int, str]]], rank: int) -> list[str]:
    """The steps from the leaf at ``rank`` to the block's top. A node's sibling covers what its
    parent's interval has before or after its own."""
    steps, start = [], rank
    for height, (level, above) in enumerate(zip(levels, levels[1:], strict=False), 1):
        parent = start >> height << height
        end = level[start][0]
        if parent < start:
            steps.append(LEFT + level[parent][1])
        elif end < above[parent][0]:
            steps.append(RIGHT + level[end][1])
        else:
            steps.append(ALONE)
        start = parent
    return steps


def fold(leaf: str, steps: list[str]) -> str:
    """The root that a leaf leads to by ``steps``."""
    for step in steps:
        other = step[1:]
        leaf = digest(other, leaf) if step[0] == LEFT else digest(leaf, other)
    return leaf


def _block(nodes: pa.Table, height: int) -> tuple[pa.Table, list]:
    """A block's nodes by rank, and its levels. Only a tree's first block can be its only one, which
    ends at the root; every other has its full height."""
    nodes = nodes.sort_by("rank")
    only = nodes["rank"][0].as_py() >> height == 0
    return nodes, grow(nodes["digest"].to_pylist(), 0 if only else height)


def block_tops(nodes: DataFrame, height: int) -> DataFrame:
    """The next round's nodes: the top of each block of ``nodes`` (tree, rank, digest)."""

    def top(block: pa.Table) -> pa.Table:
        nodes, levels = _block(block, height)
        rank = nodes["rank"][0].as_py() >> height
        return pa.table({"tree": nodes["tree"][:1], "rank": [rank], "digest": [levels[-1][0][1]]})

    return (
        nodes.select("tree", "rank", "digest")
        .groupBy("tree", F.shiftright("rank", height).alias("block"))
        .applyInArrow(top, "tree string, rank long, digest string")
    )


def with_paths(nodes: DataFrame, tops: DataFrame, height: int, finish, schema: str) -> DataFrame:
    """``finish(block, paths, top)`` for every block of ``nodes``: its rows, each one's steps to the
    root, and the row of ``tops`` (tree, rank, path, ...) that continues it."""

    def attach(block: pa.Table, top: pa.Table) -> pa.Table:
        nodes, levels = _block(block, height)
        above = top["path"][0].as_py().split()
        return finish(nodes, [path_up(levels, i) + above for i in range(len(nodes))], top)

    blocks = nodes.groupBy("tree", F.shiftright("rank", height).alias("block"))
    return blocks.cogroup(tops.groupBy("tree", "rank")).applyInArrow(attach, schema)


PATHS = "tree string, rank long, digest string, path string, subroot string, root string"


def _pass_down(nodes: pa.Table, paths: list[list[str]], top: pa.Table) -> pa.Table:
    n = len(nodes)
    return pa.table({
        "tree": nodes["tree"], "rank": nodes["rank"], "digest": nodes["digest"], "path": [" ".join(p) for p in paths],
        "subroot": top["subroot"].to_pylist() * n, "root": top["root"].to_pylist() * n,
    })


def tree_rounds(leaves: DataFrame, height: int) -> list[DataFrame]:
    """``leaves`` (tree, rank, digest), the tops of their blocks, and so on up to one per tree."""
    rounds = [leaves]
    while len(rounds) == 1 or not rounds[-1].where("rank > 0").isEmpty():
        rounds.append(stored(block_tops(rounds[-1], height), "merkle-nodes"))
    return rounds


def prove(leaves: DataFrame, height: int = LEVELS) -> DataFrame:
    """The manifest of ``leaves`` (doc_id, lang, leaf, claim), one row for each of theirs.

    ``leaf`` is a document's digest in the tree, and ``claim`` that of the document to verify. A row
    has the language's ``subroot``, the ``root``, ``proof_sha256`` (a digest of all siblings on the
    way up), ``folded_root`` (where ``claim`` leads by those siblings) and ``verified``, whether that
    is the root. Within a language leaves go by doc_id, nulls first, and then by digest, so repeated
    ids and rows have places of their own. A null language is one of its own. Blocks span ``height``
    levels, which changes the work and not the result.
    """
    named = leaves.select(F.col("lang").cast("string").alias("tree"), "doc_id", F.col("leaf").alias("digest"), "claim")
    ranked = number_rows(named, ["doc_id", "digest", "claim"], "place", partition_by=["tree"])
    ranked = ranked.withColumn("rank", F.col("place") - 1).drop("place")
    rounds = tree_rounds(ranked, height)

    subroots = rounds[-1].select("tree", "digest")
    languages = number_rows(subroots, ["tree"], "place").select(
        F.lit("").alias("tree"), (F.col("place") - 1).alias("rank"), "digest", F.col("tree").alias("lang")
    )
    upper = tree_rounds(languages, height)
    paths = upper.pop().select("tree", "rank", F.lit("").alias("path"), F.lit("").alias("subroot"),
                               F.col("digest").alias("root"))
    while upper:
        paths = with_paths(upper.pop().select("tree", "rank", "digest"), paths, height, _pass_down, PATHS)
    paths = paths.join(languages.select("rank", "lang"), "rank").select(
        F.col("lang").alias("tree"), F.lit(0).cast("long").alias("rank"), "path",
        F.col("digest").alias("subroot"), "root",
    )
    for nodes in rounds[-2:0:-1]:
        paths = with_paths(nodes, paths, height, _pass_down, PATHS)

    def finished(nodes: pa.Table, steps: list[list[str]], top: pa.Table) -> pa.Table:
        subroot, root = top["subroot"][0].as_py(), top["root"][0].as_py()
        n = len(nodes)
        folded = [fold(claim, way) for claim, way in zip(nodes["claim"].to_pylist(), steps, strict=True)]
        return pa.table({
            "doc_id": nodes["doc_id"], "leaf": nodes["digest"], "subroot": [subroot] * n, "root": [root] * n,
            "proof_sha256": [digest(*(s[1:] for s in way)) for way in steps],
            "folded_root": folded, "verified": [f == root for f in folded],
        })

    return with_paths(ranked, paths, height, finished, (
        "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
        "verified boolean"
    ))
