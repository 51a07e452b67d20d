"""Language identification in two steps: the family first, then the language within it.

Texts become normalised counts of hashed byte n-grams.  One linear support vector machine
for each family tells it from the others; within a family, one for each pair of languages
votes.  They are trained on a bounded sample of labelled documents and predict on whole
texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.llm.tables import free_name, limit_batches, load
from tierline.llm.words import blocks

#: Language families by ISO 639-1 code.  A language not listed forms a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNDETERMINED = "und"
BUCKETS = 4096
#: Labelled documents used for training, in equal parts from each language.
SAMPLE = 3000

#: ASCII letters in lower case, other ASCII as a space, the rest as it is.
_FOLD = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalpha() else 32 for b in range(128)] + [*range(128, 256)], np.uint32)


def features(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of a text column: the first row and the rows' feature vectors."""
    for first, offsets, data in blocks(column, rows=256):
        n, rows = len(offsets) - 1, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        b = np.append(_FOLD[data], [32, 32]).astype(np.uint32)
        one, two, three = b[:-2], b[1:-1], b[2:]
        counts = np.zeros(n * BUCKETS)
        for grams in (one, one + two * np.uint32(257) + np.uint32(1 << 16), one + two * np.uint32(257) + three * np.uint32(66049) + np.uint32(1 << 25)):
            bucket = (grams * np.uint32(2654435761)) >> np.uint32(20)
            counts += np.bincount(rows * BUCKETS + bucket, minlength=n * BUCKETS)
        x = np.sqrt(counts.reshape(n, BUCKETS)).astype(np.float32)
        yield first, x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def train_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights (the last one a bias) of a linear support vector machine: squared hinge loss,
    both classes with equal weight, minimised by accelerated gradient descent."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 0.25  # rows have length sqrt(2) at most, so the loss is smooth enough for it
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * (x.T @ (share * y * slack)))
        ahead, w = new + (k / (k + 3)) * (new - w), new
    return w


@dataclass(frozen=True)
class LanguageModel:
    languages: list[list[str]]  # by family
    family: np.ndarray  # a column of weights for each family
    pairs: dict[tuple[int, int, int], np.ndarray]  # by family and the places of two languages in it

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and how sure that is, from 0 to 1."""
        sure = lambda margin: 1 / (1 + np.exp(-4 * np.clip(margin, -5, 5)))
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        margins = x @ self.family
        chosen = margins.argmax(1)
        score = sure(margins.max(1)) if len(self.languages) > 1 else np.ones(len(x))
        out = np.empty(len(x), object)
        for f, names in enumerate(self.languages):
            rows = np.flatnonzero(chosen == f)
            votes = np.zeros((len(rows), len(names)))
            for (family, a, b), w in self.pairs.items():
                if family == f:
                    for_a = sure(x[rows] @ w)
                    # Whole votes decide; the sums of certainties break ties.
                    votes[:, a] += (for_a >= 0.5) + for_a / len(names)
                    votes[:, b] += (for_a < 0.5) + (1 - for_a) / len(names)
            best = votes.argmax(1)
            out[rows] = np.array(names, object)[best]
            if len(names) > 1:
                most = (len(names) - 1) * (1 + 1 / len(names))
                score[rows] *= votes.max(1) / most
        return out, score


def train(labelled: DataFrame, families: dict[str, tuple[str, ...]] = FAMILIES, sample: int = SAMPLE) -> LanguageModel | None:
    """Fit a model on at most ``sample`` rows of ``labelled`` (doc_id, text, lang), in equal
    parts from each language and chosen by a hash of doc_id.  Of rows with equal doc_ids and
    labels one is used, of rows without a doc_id none.  None if no row has a label."""
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", F.col("lang").cast("string").alias("lang"), "text")
    limit_batches(labelled.sparkSession)
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy("lang").limit(sample).collect()}
    known = list(counts)
    if not known:
        return None
    each = max(1, sample // len(known))
    # Low hashes come first, so only the lowest ones, some twice as many as needed, are ranked.
    low = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, (2 * each + 20) / n))))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(2**32))
    few = rows.select("lang", "doc_id", place.alias("place")).where(F.col("place") < F.element_at(low, F.col("lang")) * 2**32)
    order = Window.partitionBy("lang").orderBy("place", "doc_id")
    chosen = few.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= each)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x in features(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[first : first + len(x)], pa.array([r.tobytes() for r in x])], names=["lang", "x"])

    found = F.broadcast(chosen.select("lang", "doc_id").distinct())  # at most ``sample`` ids
    picked = rows.join(found, ["lang", "doc_id"]).dropDuplicates(["lang", "doc_id"])
    got = picked.select("lang", "text").mapInArrow(vectors, "lang string, x binary").toArrow()
    lang = np.array(got["lang"].to_pylist(), object)
    x = np.frombuffer(b"".join(got["x"].to_pylist()), np.float32).reshape(-1, BUCKETS)
    own = {code: name for name, codes in families.items() for code in codes}
    groups: dict[str, list[str]] = {}
    for code in known:
        groups.setdefault(own.get(code, code), []).append(code)
    languages = list(groups.values())
    pairs = {}
    for f, names in enumerate(languages):
        for a, b in combinations(range(len(names)), 2):
            rows_of = np.isin(lang, [names[a], names[b]])
            pairs[f, a, b] = train_machine(x[rows_of], lang[rows_of] == names[a])
    return LanguageModel(languages, np.stack([train_machine(x, np.isin(lang, names)) for names in languages], 1), pairs)


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns that have these names already are
    replaced.  Only ``text`` is read.  A text that is null or has no letter, and any text
    where there is no model, is ``und`` with score 0."""
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in ("lang_pred", "score")]

    @F.arrow_udf("lang string, score double")
    def run(texts: pa.Array) -> pa.Array:
        lang, score = [], []
        for _, x in features(texts):
            names, sure = model.predict(x)
            lang += names.tolist()
            score += sure.tolist()
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    if model is None:
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = free_name(docs, "found")
    once = run.asNondeterministic()  # else a filter on the result would predict again
    has_letter: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn(found, once(F.col("text").cast("string"))).select(
        *kept,
        F.when(has_letter, F.col(f"{found}.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(has_letter, F.col(f"{found}.score")).otherwise(0.0).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents and those without a doc_id, never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = load(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out(F.col("doc_id")))
    return predict(docs, train(docs.where("NOT held_out"))).select("doc_id", "held_out", "lang_pred", "score")
