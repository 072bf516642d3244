"""All stages of the corpus pipeline in a row, on small made-up texts."""

from __future__ import annotations

import time
import zlib
from struct import pack

from tokenizers import Tokenizer

import corpus_pipeline
from tallyhall.llm import repeated_passages
from tallyhall.llm.storage import stored

PASSAGE = (
    "Visitors may borrow up to four books for three weeks, unless another reader has already "
    "asked for one of them at the front desk of the library. "
)


def sentence(start: int, n: int) -> str:
    """Made-up prose of ``n`` different words that no other start repeats."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [letters[i // 26 % 26] + "o" + letters[i % 26] + "er" for i in range(start, start + n)]
    return " ".join(words) + ". "


def test_stages_keep_each_text_once_and_pack_what_is_left(spark, tmp_path, tokenizer_file):
    first = sentence(0, 60) + PASSAGE + sentence(60, 60)
    own = sentence(200, 60), sentence(300, 60)
    rows = [
        (1, first), (2, first), (3, first.replace("aoc", "changed", 1)), (4, own[0] + PASSAGE + own[1]),
        (5, None), (6, ""), (7, "too short"), (8, sentence(400, 120)), (8, sentence(400, 120)),
    ]
    # Further columns are named as columns that the stages make themselves.
    schema = "doc_id long, text string, n_chars long, dropped long, spans string, row string"
    docs = [(i, t, None if t is None else len(t), i, "s", None) for i, t in rows]
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    library = Tokenizer.from_file(tokenizer_file)
    want = {}
    # The words before the passage end alike in both texts, so that end goes with it.
    for i, text in {1: first, 4: own[0].removesuffix("er. ") + own[1], 8: sentence(400, 120)}.items():
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        want[i] = len(ids), zlib.crc32(pack(f"<{len(ids)}I", *ids))
    placed = corpus_pipeline.run(spark, str(tmp_path)).orderBy("offset").collect()
    assert len(placed) == len(want)
    assert {r.doc_id: (r.length, r.ids_crc32) for r in placed} == want
    assert len({r.sequence_id for r in placed}) == 1
    assert [r.offset for r in placed] == [0, placed[0].length, placed[0].length + placed[1].length]


def test_passages_are_cut_out_once(spark, capsys):
    docs = spark.createDataFrame([(1, PASSAGE), (2, PASSAGE + sentence(0, 30))], "doc_id long, text string")
    repeated_passages.keep_first_passages(docs).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}

    before = shuffle_files()
    table = stored(spark.range(1000).repartition(4, "id"), "shuffled")
    for _ in range(50):  # executors delete them a moment later
        if not shuffle_files() - before:
            break
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert table.count() == 1000
