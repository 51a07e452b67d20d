"""The corpus pipeline: raw documents in, training sequences out.

Each stage reads all that the one before it kept.  Its result is stored before the next one
starts, so a run that loses executors repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import exact, language, near, packing, pii
from tierline.llm.tables import load, new_folder


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any language (null texts and those without a letter) go.  A missing
    ``lang`` is filled in with the prediction."""
    found = language.predict(docs, language.train(docs))
    lang = F.coalesce("lang", "lang_pred").alias("lang")
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(*(lang if c == "lang" else F.col(c) for c in docs.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, the document with the smallest doc_id stays; of repeated rows, one."""
    return exact.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of near-duplicate texts, the one with the smallest doc_id stays.  Rows
    that share a doc_id are judged each by its own text."""
    return near.without_near_duplicates(docs)


def hide_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data in the texts gives way to pseudonyms of the same format."""
    return pii.pseudonymize(docs, pii.session_key(spark)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("pii", hide_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``.  What the stages but the last return
    is kept as Parquet in a new folder beside the session's checkpoints."""
    docs = load(spark, folder, "documents")
    kept = new_folder(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{kept}/{name}")
        docs = spark.read.parquet(f"{kept}/{name}")
    return STAGES[-1][1](spark, docs, folder)
