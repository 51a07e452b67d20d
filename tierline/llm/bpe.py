"""Byte-level BPE encoding and decoding by a table of merge ranks.

A text is split by a pattern and each match is merged on its own.  Pairs that may merge
wait in a queue with one bucket for each rank; a bitmap in levels of 64 tells the lowest
rank that has any, so a pre-token of n bytes takes O(n) queue steps however long it is.
The new pre-tokens of many texts are merged together and share the steps by rank.
Entries whose pair has changed meanwhile are skipped when they come up.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.tables import load, texts

#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens kept by one task, and the longest that is kept.
CACHE_WORDS, CACHE_CHARS = 1 << 18, 64
#: Texts encoded at a time, by their characters.
BLOCK_CHARS = 1 << 21


class RankQueue:
    """Positions by merge rank.  The lowest rank that has any comes first."""

    def __init__(self, ranks: int) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.levels = [[0] * (ranks // 64 + 1)]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * (len(self.levels[-1]) // 64 + 1))

    def add(self, rank: int, positions: list[int]) -> None:
        """Put ``positions`` into a bucket that is new or was taken."""
        self.buckets[rank] = positions
        for level in self.levels:
            had = level[rank >> 6]
            level[rank >> 6] = had | 1 << (rank & 63)
            if had:
                break
            rank >>= 6

    def take(self) -> tuple[int, list[int]] | None:
        """The lowest rank and its positions from left to right."""
        rank = 0
        for level in reversed(self.levels):
            bits = level[rank]
            if not bits:
                return None
            rank = rank << 6 | (bits & -bits).bit_length() - 1
        at = rank
        for level in self.levels:
            level[at >> 6] ^= 1 << (at & 63)
            if level[at >> 6]:
                break
            at >>= 6
        return rank, sorted(self.buckets.pop(rank))


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """The merge rank of each token, which is its id too."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class BytePairs(dict):
    """The ids of pre-tokens as little-endian unsigned 32-bit numbers."""

    def __init__(self, rank_file: str, pattern: str = PATTERN) -> None:
        self.ranks = read_ranks(rank_file)
        self.of_two = np.array([self.ranks.get(bytes(divmod(k, 256)), -1) for k in range(1 << 16)])
        self.split = regex.compile(pattern).findall
        self.queue = RankQueue(max(self.ranks.values()) + 1)

    def merge(self, pieces: list[bytes]) -> tuple[array, list[int]]:
        """The ids of all pre-tokens and where each one's start and end.  All of them lie in one linked list, without links from
        one to the next, so they share the queue's steps."""
        data, queue, rank_of = b"".join(pieces), self.queue, self.ranks.get
        buckets, n = queue.buckets, len(data)
        starts = np.cumsum([0, *map(len, pieces)])
        codes = np.frombuffer(data + b"\0", np.uint8).astype(np.int64)
        pair, before = self.of_two[codes[:-1] << 8 | codes[1:]], np.arange(-1, n)
        pair[starts[1:] - 1] = before[starts] = -1
        order = np.argsort(pair, kind="stable")
        ranks, first = np.unique(pair[order], return_index=True)
        for rank, positions in zip(ranks.tolist(), np.split(order, first[1:])):
            if rank >= 0:
                queue.add(rank, positions.tolist())
        pair, before, after = pair.tolist(), before.tolist(), list(range(1, n + 1))
        while found := queue.take():
            rank, positions = found
            for k, i in enumerate(positions):
                if pair[i] != rank:
                    continue  # the pair has changed since it was queued
                gone, left = after[i], before[i]
                after[i] = end = after[gone]
                pair[gone] = right_rank = left_rank = -1
                if before[end] >= 0:
                    before[end] = i
                    right_rank = rank_of(data[i : after[end]], -1)
                    if right_rank >= 0:
                        if right_rank in buckets:
                            buckets[right_rank].append(i)
                        else:
                            queue.add(right_rank, [i])
                pair[i] = right_rank
                if left >= 0:
                    pair[left] = left_rank = rank_of(data[left:end], -1)
                    if left_rank >= 0:
                        if left_rank in buckets:
                            buckets[left_rank].append(left)
                        else:
                            queue.add(left_rank, [left])
                if 0 <= right_rank < rank or 0 <= left_rank < rank:  # the new pair goes first
                    if k + 1 < len(positions):
                        queue.add(rank, positions[k + 1 :])
                    break
        ids, ends, i = array("I"), [0], 0
        for stop in starts[1:].tolist():
            while i < stop:
                ids.append(self.ranks[data[i : after[i]]])
                i = after[i]
            ends.append(len(ids))
        return ids, ends

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        rows = [self.split(text) for text in texts]
        new = list(set().union(*rows) - self.keys())
        if new:
            pieces = [word.encode() for word in new]
            ids, ends = self.merge(pieces)
            ids = ids.tobytes()
            self.update((word, ids[4 * a : 4 * b]) for word, a, b in zip(new, ends, ends[1:]))
            # A pre-token that is a token itself is that token, whatever its pairs merge to.
            self.update((word, self.ranks[x].to_bytes(4, "little")) for word, x in zip(new, pieces) if x in self.ranks)
        out = [b"".join(map(self.__getitem__, row)) for row in rows]
        if len(self) > CACHE_WORDS:
            self.clear()
        for word in new:
            if len(word) > CACHE_CHARS:
                self.pop(word, None)
        return out


def encode(docs: DataFrame, rank_file: str, pattern: str = PATTERN) -> DataFrame:
    """doc_id and ``token_ids`` of each row of ``docs`` (doc_id, text; other columns are
    ignored).  A null or empty text has no ids; no string in a text is a special token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(rank_file, pattern)

        def block(keys: pa.Array, ids: list[bytes]) -> pa.RecordBatch:
            offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            return pa.RecordBatch.from_arrays([keys, lists], names=["doc_id", "token_ids"])

        for batch in batches:
            first, texts, size = 0, [], 0
            for row, text in enumerate(batch.column(1)):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BLOCK_CHARS or row == batch.num_rows - 1:
                    yield block(batch.column(0)[first : row + 1], pairs.encode(texts))
                    first, texts, size = row + 1, [], 0

    return texts(docs).mapInArrow(run, "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that each row's ``token_ids`` stand for.  An
    unknown id is an error."""

    @F.arrow_udf("binary")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = {rank: token for token, rank in read_ranks(rank_file).items()}.__getitem__
        for ids in columns:
            values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            yield pa.array([b"".join(map(token, values[a:b].tolist())) for a, b in zip(ends[:-1], ends[1:])], pa.binary())

    return encoded.withColumn("decoded", run("token_ids"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Hashes of every document's ids and of the bytes decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return decode(encode(load(spark, folder, "documents"), ranks), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
