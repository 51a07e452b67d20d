"""A fast front for word-level tokenizers: each different word is encoded once.

For byte-level tokenizers that lower the case, drop white space and never merge across it,
a text's ids are the ids of its white-space separated words, one after the other.  Words are looked up in a bounded
cache kept for one task, so the tokenizer sees only new words.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Words kept by one task (about 200 bytes each).
CACHE_WORDS = 1 << 18
#: Texts encoded at a time, by their characters.
BLOCK_CHARS = 1 << 19
#: Separators for Python that the tokenizers take for symbols.
_ODD_SPACE = re.compile("[\x1c-\x1f]")
#: Western letters with at most one mark behind them: no normalisation but lower case applies.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|]?)")


def byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1 stands
    for itself, the other bytes follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = (b for b in range(256) if b not in plain)
    return {b: b for b in plain} | {b: 0x100 + k for k, b in enumerate(rest)}


class _Words(dict):
    """The ids of words as little-endian unsigned 32-bit numbers, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.merge, self.letters = tokenizer, tokenizer.model.tokenize, byte_letters()

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if m := _PLAIN.fullmatch(word):
            letters, mark = m.groups()
            letters = letters.lower()
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [x.id for x in self.merge(letters)]).tobytes()
            ids += self[mark] if mark else b""
        else:
            ids = self.whole(word)
        self[word] = ids
        return ids


class WordTokenizer:
    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        self.words = _Words(tokenizer)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
        ids = self.words.__getitem__
        return [self.words.whole(text) if _ODD_SPACE.search(text) else b"".join(map(ids, text.split())) for text in texts]

    def encode_blocks(self, column: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Blocks of a text column: the first row, all ids with ``end_id`` after each text,
        and each text's number of ids."""
        end, first, texts, size = np.uint32(end_id).tobytes(), 0, [], 0
        for row, text in enumerate(column):
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= BLOCK_CHARS or row == len(column) - 1:
                ids = [x + end for x in self.encode(texts)]
                yield first, np.frombuffer(b"".join(ids), "<u4"), np.array([len(x) // 4 for x in ids], np.int64)
                first, texts, size = row + 1, [], 0
