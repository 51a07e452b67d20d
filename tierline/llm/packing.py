"""Packing documents into training sequences without padding.

A document's token ids are cut into pieces whose lengths are powers of two, longest first,
as in the binary form of its length.  Each piece is a sequence of its own, and sequences of
equal length form a bucket from which batches are drawn, so no sequence crosses documents
and none is padded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.tables import load, texts
from tierline.llm.tokens import WordTokenizer

LONGEST = 4096
END_ID = 2


def piece_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """Powers of two, none above ``longest`` (itself one), that add up to ``n``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer_file: str, longest: int = LONGEST, end_id: int = END_ID) -> DataFrame:
    """One row for each sequence made of ``docs`` (doc_id, text; other columns are ignored).

    Returns ``doc_id``, ``start`` (the document's tokens before it), ``length`` (a power of
    two, the bucket it belongs to), ``token_ids``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` (0: a sequence holds one piece).  Each document ends with ``end_id``; a null
    or empty text is that id alone.  Repeated rows are packed again.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_file)
        for batch in batches:
            for first, ids, counts in tokenizer.encode_blocks(batch.column(1), end_id):
                pieces = [piece_lengths(n, longest) for n in counts.tolist()]
                each = np.array([len(x) for x in pieces])
                lengths = np.array([n for x in pieces for n in x], np.int64)
                ends = np.cumsum(lengths)
                rows = np.repeat(np.arange(len(counts)), each)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows + first)),
                        pa.array(ends - lengths - (np.cumsum(counts) - counts)[rows]),
                        pa.array(lengths),
                        pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.view(np.int32))),
                        pa.array(counts[rows]),
                    ],
                    names=["doc_id", "start", "length", "token_ids", "doc_tokens"],
                )

    pieces = texts(docs).mapInArrow(
        cut, "doc_id long, start long, length long, token_ids array<int>, doc_tokens long"
    )
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``ids_crc32``, the CRC of each piece's ids as little-endian unsigned
    32-bit numbers, in place of ``token_ids``."""

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        data = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<i4")).cast("B")
        ends = ids.offsets.to_numpy() * 4
        return pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())

    return pieces.withColumn("ids_crc32", checksum("token_ids")).drop("token_ids")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    pieces = pack(load(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return with_checksums(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
