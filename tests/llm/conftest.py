from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, row string, words int, n long, n_chars long, mark string"


def documents(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, "r", 1, 2, None if t is None else len(t), "m") for i, t in rows], SCHEMA
    )


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: copies, near copies, nulls, empty and long ones, repeated rows and ids."""
    base = " ".join(f"word{i * i % 101}x{i}" for i in range(120))
    near = base.replace("word4x2 ", "changed ")
    passage = "A passage of more than a hundred bytes that stands in several of these texts, " * 2
    return [
        (1, base), (2, base), (3, near), (4, None), (5, ""), (6, "  \n\t "), (7, "one two"),
        (8, "One TWO"), (9, passage + "first end"), (10, "another start " + passage), (11, "$$$ ### " * 40),
        (12, "ΣΑΣ é ́a <|endoftext|>x 🎉🎉 İstanbul"), (13, "a" * 350), (14, "lots of words " * 3000),
        (7, "one two"), (7, "another text with the same id"), (None, base), (None, None),
        (15, "SHOUTED WORDS ALL OVER THIS TEXT AND NOTHING ELSE AT ALL IN IT"),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return documents(spark, odd_rows)


@pytest.fixture(scope="session")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")
