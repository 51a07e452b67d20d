"""Token counts without token ids, by transducers compiled from a tokenizer file.

Two deterministic machines read the text.  The first one finds where pre-tokens start.  It
has five states, so a chunk of text is a map from entry state to exit state; the maps of all
chunks compose in a parallel prefix scan, which tells the state at each chunk's start however
long the text is.  The second one reads the bytes of a pre-token, and each of its transitions
says how many tokens more or fewer the best split of what is read has by then.  Its states
are compiled from the merge table when a text first needs them.

A state of the second machine holds every place in the pre-token where a longer token may
still begin, with the token that ends there.  A token may follow another one if merging both
texts together gives just these two, which the table decides from the order of its merges.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, normalizers

from tierline.llm.tables import load, texts
from tierline.llm.tokens import byte_letters

#: The pre-token pattern that the first machine implements.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: What stands at the end of a pre-token's last piece in the vocabulary.
END = "</w>"
#: From U+0300 on, marks combine and libraries may change case in different ways.
_LATER = re.compile("[\u0300-\U0010ffff]")
#: Characters in a chunk of the scan, and in the texts that are read together.
CHUNK, BLOCK_CHARS = 64, 1 << 19
#: Bytes of a pre-token read side by side with others; longer ones go on alone.
TOGETHER = 64
#: Transitions kept (about 250 bytes each) before the second machine starts afresh.
TRANSITIONS = 1 << 19

SPACE, LETTER, NUMBER, MARK, SHORT, LONG = range(6)
_FRESH, _WORD, _MARKS, _ONE_LEFT, _TWO_LEFT = range(5)
#: By state and kind of character: the next state, and whether a pre-token starts here.
#: An apostrophe that opens a contraction of one or two letters is SHORT or LONG.
_NEXT = np.array([
    [_FRESH, _WORD, _FRESH, _MARKS, _ONE_LEFT, _TWO_LEFT],
    [_FRESH, _WORD, _FRESH, _MARKS, _ONE_LEFT, _TWO_LEFT],
    [_FRESH, _WORD, _FRESH, _MARKS, _MARKS, _MARKS],
    [_FRESH] * 6,
    [_ONE_LEFT] * 6,
], np.uint8)
_STARTS = np.array([
    [False, True, True, True, True, True],
    [False, False, True, True, True, True],
    [False, True, True, False, False, False],
    [False] * 6,
    [False] * 6,
])


def pretoken_starts(kinds: np.ndarray) -> np.ndarray:
    """Whether each character starts a pre-token, from the characters' kinds."""
    count = -(-len(kinds) // CHUNK)
    chunks = np.zeros((CHUNK, count), np.uint8)
    chunks.T.flat[: len(kinds)] = kinds
    maps = np.repeat(np.arange(5, dtype=np.uint8)[:, None], count, 1)
    for column in chunks:
        maps = _NEXT.ravel().take(maps * np.uint8(6) + column)
    step = 1
    while step < count:
        maps[:, step:] = np.take_along_axis(maps[:, step:], maps[:, :-step], 0)
        step *= 2
    state = np.append(np.uint8(_FRESH), maps[_FRESH, :-1]) if count else maps[0]
    starts = np.empty((CHUNK, count), bool)
    for k, column in enumerate(chunks):
        starts[k] = _STARTS[state, column]
        state = _NEXT[state, column]
    return starts.T.ravel()[: len(kinds)]


class _Table:
    """Numbers by key, looked up for whole arrays of keys."""

    def __init__(self, bits: int = 16) -> None:
        self.shift, self.used = np.uint64(64 - bits), 0
        self.keys, self.values = np.full(1 << bits, -1), np.zeros(1 << bits, np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is, or the free slot where it belongs."""
        at = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)
        wrong = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] >= 0))
        while len(wrong):
            at[wrong] = at[wrong] + 1 & len(self.keys) - 1
            now = self.keys[at[wrong]]
            wrong = wrong[(now != keys[wrong]) & (now >= 0)]
        return at

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Store different keys that are not in the table yet."""
        self.used += len(keys)
        if 2 * self.used > len(self.keys):
            keys, values = np.append(self.keys[self.keys >= 0], keys), np.append(self.values[self.keys >= 0], values)
            self.__init__((2 * len(keys)).bit_length() + 1)
            self.used = len(keys)
        while len(keys):
            at = self.slots(keys)
            self.keys[at], self.values[at] = keys, values
            lost = self.keys[at] != keys  # another key took the same free slot
            keys, values = keys[lost], values[lost]


class PieceCounter:
    """The second machine.  A transition is keyed by state and symbol: a byte, plus 256 for
    the last one of a pre-token.  Its value is the next state and the change of the count."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        letters = {chr(letter): byte for byte, letter in byte_letters().items()}
        self.merged = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        parts = {vocabulary[a + b]: (vocabulary[a], vocabulary[b], rank) for rank, (a, b) in enumerate(merges)}
        self.first, self.last = self._edges(vocabulary, parts, 0), self._edges(vocabulary, parts, 1)
        self.below: list[dict[int, int]] = [{}]
        self.token = [-1]
        single = {x for letter in letters for x in (letter, letter + END)}
        for text, token in vocabulary.items():
            if token not in parts and text not in single:
                continue  # special tokens never come from merges
            symbols = [letters[c] for c in text.removesuffix(END)]
            symbols[-1] += 256 * text.endswith(END)
            node = 0
            for symbol in symbols:
                if symbol not in self.below[node]:
                    self.below[node][symbol] = len(self.below)
                    self.below.append({})
                    self.token.append(-1)
                node = self.below[node][symbol]
            self.token[node] = token
        self.clear()

    @staticmethod
    def _edges(vocabulary: dict[str, int], parts: dict, side: int) -> dict[int, list[tuple[int, float]]]:
        """The pieces that stand at one edge of each token while it is merged, each with the
        rank of the merge that ends it."""
        edges = {}
        for token in vocabulary.values():
            piece, ends, found = token, float("inf"), []
            while True:
                found.append((piece, ends))
                if piece not in parts:
                    break
                piece, ends = parts[piece][side], parts[piece][2]
            edges[token] = found
        return edges

    def clear(self) -> None:
        self.states = {((0, -1, 0),): 0}
        self.places = list(self.states)
        self.table = _Table()

    def may_follow(self, left: int, right: int) -> bool:
        """Whether no merge across the border comes before those that build both tokens.  Of
        equal merges the leftmost one goes first."""
        for a, a_ends in self.last[left]:
            for b, b_ends in self.first[right]:
                rank = self.merged.get((a, b))
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True

    def compile(self, key: int) -> int:
        """The transition of a state and symbol."""
        state, symbol = key >> 9, key & 511
        going, ended = [], None
        for node, before, count in self.places[state]:
            node = self.below[node].get(symbol)
            if node is None:
                continue
            if ended is None and self.token[node] >= 0 and (before < 0 or self.may_follow(before, self.token[node])):
                ended = self.token[node], count + 1
            if self.below[node]:
                going.append((node, before, count))
        token, change = ended
        target = 0
        if symbol < 256:
            places = (*((node, before, count - change) for node, before, count in going), (0, token, 0))
            target = self.states.setdefault(places, len(self.states))
            if target == len(self.places):
                self.places.append(places)
        return target << 16 | change + (1 << 15)

    def step(self, state: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states and the changes of the counts."""
        keys = state << 9 | symbols
        at = self.table.slots(keys)
        new = self.table.keys[at] < 0
        if new.any():
            missing = np.unique(keys[new])
            self.table.add(missing, np.array([self.compile(key) for key in missing.tolist()]))
            at = self.table.slots(keys)
        found = self.table.values[at]
        return found >> 16, (found & 0xFFFF) - (1 << 15)

    def count(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of tokens of each pre-token."""
        if self.table.used > TRANSITIONS:
            self.clear()
        lengths = ends - starts
        order = np.argsort(-lengths, kind="stable")
        at, lengths = starts[order], lengths[order]
        state, counts = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        longest = int(lengths[0]) if len(lengths) else 0
        for k in range(min(TOGETHER, longest)):
            going = np.searchsorted(-lengths, -k, "left")
            state[:going], change = self.step(state[:going], symbols[at[:going] + k])
            counts[:going] += change
        for row in range(np.searchsorted(-lengths, -TOGETHER, "left")):
            counts[row] += self._count_alone(int(state[row]), symbols[at[row] + TOGETHER : at[row] + lengths[row]])
        out = np.empty_like(counts)
        out[order] = counts
        return out

    def _count_alone(self, state: int, symbols: np.ndarray) -> int:
        known: dict[int, int] = {}
        total = 0
        for symbol in symbols.tolist():
            key = state << 9 | symbol
            if key not in known:
                next_state, change = self.step(np.array([state]), np.array([symbol]))
                known[key] = int(next_state[0]) << 16 | int(change[0]) + (1 << 15)
            state, change = known[key] >> 16, (known[key] & 0xFFFF) - (1 << 15)
            total += change
        return total


class TokenCounter:
    """Counts the tokens of texts as the library that reads ``path`` would."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        split = [x["pattern"].get("Regex") for x in rules["pre_tokenizer"].get("pretokenizers", []) if x["type"] == "Split"]
        model = rules["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != END or split != [PATTERN]:
            raise ValueError(f"{path} is not a word-end BPE with the pre-token pattern {PATTERN}")
        self.pieces = PieceCounter(model["vocab"], [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]])
        self.normalize = Tokenizer.from_file(path).normalizer.normalize_str
        special = sorted((x["content"] for x in rules["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        # The library's own character tables: other libraries know other versions of Unicode.
        every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
        code = np.frombuffer(every.encode("utf-32-le"), np.uint32)
        self.kinds = np.full(0x110000, MARK, np.uint8)
        for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
            marked = normalizers.Replace(Regex(pattern), "\0").normalize_str(every)
            self.kinds[code[(np.frombuffer(marked.encode("utf-32-le"), np.uint32) == 0) & (code > 0)]] = kind

    def _parts(self, text: str) -> tuple[str, int]:
        """The normalised text without its special strings, and their number."""
        parts = self.special.split(text)
        plain = lambda part: unicodedata.normalize("NFC", part).lower() if part.isascii() or not _LATER.search(part) else self.normalize(part)
        return " ".join(map(plain, parts)), len(parts) - 1

    def count(self, texts: list[str]) -> np.ndarray:
        parts, special = zip(*map(self._parts, texts))
        data = " ".join(parts)
        code = np.frombuffer(data.encode("utf-32-le"), np.uint32)
        kinds = self.kinds[code]
        for at in np.flatnonzero(code == ord("'")).tolist():
            if data[at + 1 : at + 2] in ("s", "t", "m", "d"):
                kinds[at] = SHORT
            elif data[at + 1 : at + 3] in ("re", "ve", "ll"):
                kinds[at] = LONG
        starts = pretoken_starts(kinds)
        edges = np.append(starts | (kinds == SPACE), True)
        symbols = np.frombuffer(data.encode(), np.uint8).astype(np.int64)
        byte_of = np.append(np.flatnonzero(symbols & 0xC0 != 0x80), len(symbols))
        first = np.flatnonzero(starts)
        edges = np.flatnonzero(edges)
        start, end = byte_of[first], byte_of[edges[np.searchsorted(edges, first, "right")]]
        symbols[end - 1] += 256
        rows = np.searchsorted(np.cumsum([len(x) + 1 for x in parts]), first, "right")
        counts = np.bincount(rows, self.pieces.count(symbols, start, end), len(texts))
        return counts.astype(np.int64) + np.array(special)


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    """Kept by each Python worker, which serves one task after the other."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_bytes (of the text in UTF-8) and n_tokens of each row of ``docs`` (doc_id,
    text; other columns are ignored).

    Counts are those of the library's plain call: strings of special tokens inside a text
    count as one token each, and none are added.  Null and empty texts have 0 bytes and 0
    tokens.  Repeated rows are counted each.  A very long text is read in one task, which
    takes some 60 bytes of memory for each of its characters.  Every node must be able to read
    ``tokenizer_file``; one with other rules than a BPE with word ends is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_file)
        for batch in batches:
            counts, block, size = [], [], 0
            for row, text in enumerate(batch.column(1)):
                block.append(text.as_py() or "")
                size += len(block[-1])
                if size >= BLOCK_CHARS or row == batch.num_rows - 1:
                    counts.append(counter.count(block))
                    block, size = [], 0
            n_bytes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))], names=["doc_id", "n_bytes", "n_tokens"])

    return texts(docs).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds a context of 2,048."""
    counted = count_tokens(load(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)
