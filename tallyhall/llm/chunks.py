"""Token ids of whole texts, put together from the ids of their space-separated chunks.

Tokenizers that drop white space never let a token reach across it, so a text's ids are those of
its chunks in order. Words repeat so often that most chunks come from a small cache.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import islice
from struct import pack

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Chunks that one Python worker remembers. When the cache is full the older half goes.
CACHED_CHUNKS = 800_000
#: Marks that often follow a word. They are tokens of their own, so the word is looked up alone.
MARKS = ".,;:!?#$%&*"
#: How the strings of special tokens begin. They are the only ones whose case always matters.
SPECIAL = "<|"


def letter_forms(tokenizer: Tokenizer) -> dict[int, str]:
    """What ``tokenizer`` makes of each Latin-1 letter before it looks for tokens.

    A word of these letters can be translated by this table and handed to the tokenizer's model
    alone. Empty if the tokenizer treats letters in a row otherwise than one by one.
    """
    letters = [c for c in map(chr, range(256)) if c.isalpha()]
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    if not tokenizer.normalizer or not tokenizer.pre_tokenizer or any(map(str.isalpha, special)):
        return {}

    def words(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text)
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    forms = {ord(c): "".join(words(c)) for c in letters}
    row = "".join(letters)
    return forms if words(row) == [row.translate(forms)] else {}


def is_latin_word(chunk: str) -> bool:
    """Whether a chunk holds only letters, all of them from Latin-1."""
    return chunk.isalpha() and (chunk.isascii() or max(chunk) <= "\xff")


class ChunkIds(dict[str, bytes]):
    """The ids of each chunk as little-endian unsigned 32-bit numbers.

    A chunk is encoded by ``encode_new`` when it is first looked up. For a tokenizer that reads
    text in lower case, ``ignore_case`` saves encoding each spelling.
    """

    def __init__(
        self,
        encode_new: Callable[[str], Sequence[int]],
        ignore_case: bool = False,
        cached: int = CACHED_CHUNKS,
    ):
        super().__init__()
        self.encode_new = encode_new
        self.ignore_case = ignore_case
        self.cached = cached

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; null and '' have none."""
        return b"".join(self.parts(text))

    def parts(self, text: str | None) -> list[bytes]:
        """The ids of each chunk of ``text`` in order, as ``encode`` strings them together."""
        text = (text or "").replace("\n", " ")
        if self.ignore_case and SPECIAL not in text:
            text = text.encode().lower().decode()  # ASCII letters only; others may depend on their place
        return list(map(self.__getitem__, text.split(" ")))

    def __missing__(self, chunk: str) -> bytes:
        if len(self) > self.cached:
            newer = dict(islice(self.items(), len(self) // 2, None))
            self.clear()
            self.update(newer)
        word = chunk.rstrip(MARKS)
        if len(word) < len(chunk) and is_latin_word(word[-1:]):
            ids = self[word] + self[chunk[len(word) :]]
        else:
            new = self.encode_new(chunk)
            ids = pack(f"<{len(new)}I", *new)
        self[chunk] = ids
        return ids


def id_lists(encoded: Sequence[bytes]) -> pa.Array:
    """An Arrow list<int32> column from the bytes that ``ChunkIds.encode`` returns."""
    offsets = np.zeros(len(encoded) + 1, dtype=np.int32)
    np.cumsum([len(e) // 4 for e in encoded], out=offsets[1:])
    values = pa.Array.from_buffers(
        pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(encoded))]
    )
    return pa.ListArray.from_arrays(pa.array(offsets), values)
