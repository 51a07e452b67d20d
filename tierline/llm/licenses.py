"""Licence scan: finds licence texts and notices in documents, also altered ones.

Hashes of word triples, thinned by winnowing, index the known wordings.  Places where a
document shares a triple with a wording are candidates; a word alignment within a band
around that place tells how much of the wording is there and where.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.license_texts import TEMPLATES
from tierline.llm.tables import load, texts
from tierline.llm.words import blocks, shingles, words

GRAM, WINDOW = 3, 2  # any four words in common share an indexed triple
BAND = 12  # words that may be missing or added between two matches, in sum
COVERAGE = 0.8

_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class TemplateIndex:
    """The wordings' words and an inverted index of their winnowed triples."""

    def __init__(self, templates: dict[str, list[str]]) -> None:
        self.names = [name for name, wordings in templates.items() for _ in wordings]
        self.words: list[np.ndarray] = []
        places = defaultdict(list)
        for t, text in enumerate(text for wordings in templates.values() for text in wordings):
            data = np.frombuffer(text.encode(), np.uint8)
            hashes, rows, _, _ = words(np.array([0, len(data)]), data, _BETWEEN)
            self.words.append(hashes)
            grams, _ = shingles(hashes, rows, GRAM)
            for start in range(max(1, len(grams) - WINDOW + 1)):
                i = start + int(grams[start : start + WINDOW].argmin())
                if (t, i) not in places[int(grams[i])]:
                    places[int(grams[i])].append((t, i))
        self.places = places
        self.keys = np.sort(np.fromiter(places, np.uint64, len(places)))

    def candidates(self, grams: np.ndarray) -> Iterator[tuple[int, int]]:
        """(wording, place of its first word) for each shared triple, without repeats."""
        at = np.minimum(np.searchsorted(self.keys, grams), len(self.keys) - 1)
        seen = set()
        for i in np.flatnonzero(self.keys[at] == grams).tolist():
            for t, k in self.places[int(grams[i])]:
                # Places nearby are kept: an alignment from one does not cover another's whole band.
                if (t, i - k) not in seen:
                    seen.add((t, i - k))
                    yield t, i - k


def align(template: np.ndarray, text: np.ndarray, start: int, band: int = BAND) -> list[int]:
    """Places in ``text`` of the words of a longest common subsequence with ``template`` that
    stays within ``band`` words of the diagonal from ``start``."""
    width, n = 2 * band + 1, len(template)
    best = np.zeros((n + 1, width + 1), np.int32)  # by template word and place in the band
    same = np.zeros((n, width), bool)
    for i in range(n):
        at = np.arange(start + i - band, start + i + band + 1)
        inside = (at >= 0) & (at < len(text))
        same[i, inside] = text[at[inside]] == template[i]
        # One word on in the template alone moves one place down in the band.
        row = np.maximum(best[i, :width] + same[i], best[i, 1:])
        best[i + 1, :width] = np.maximum.accumulate(row)
    found, i, j = [], n, width - 1
    while i and j >= 0:
        value = best[i, j]
        if j and best[i, j - 1] == value:
            j -= 1
        elif same[i - 1, j] and best[i - 1, j] + 1 == value:
            found.append(start + i - 1 + j - band)
            i -= 1
        else:
            i, j = i - 1, j + 1
            if j == width:
                j -= 1
    return found[::-1]


def scan(docs: DataFrame, templates: dict[str, list[str]] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """One row for each licence found in ``docs`` (doc_id, text; other columns are ignored).

    Returns ``doc_id``, ``license``, ``coverage`` (share of the wording's words found, at
    least ``coverage``), ``start`` and ``length`` in characters, and ``matched``, the text
    there.  Of wordings found at overlapping places, the one with the most words found stays;
    ties go to the higher coverage, then the earlier wording.  Null and empty texts have none.
    """
    templates = templates or TEMPLATES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for batch in batches:
            out = []
            for first, offsets, data in blocks(batch.column(1)):
                hashes, rows, starts, ends = words(offsets, data, _BETWEEN)
                grams, of = shingles(hashes, rows, GRAM)
                at = np.minimum(np.searchsorted(index.keys, grams), len(index.keys) - 1)
                for row in np.unique(of[index.keys[at] == grams]).tolist():
                    a, b = np.searchsorted(rows, [row, row + 1])
                    own = grams[slice(*np.searchsorted(of, [row, row + 1]))]
                    for t, place in _best(index, own, hashes[a:b], coverage):
                        low, high = starts[a + place[0]], ends[a + place[-1]]
                        before = len(data[offsets[row] : low].tobytes().decode())
                        matched = data[low:high].tobytes().decode()
                        share = len(place) / len(index.words[t])
                        out.append((batch.column(0)[first + row].as_py(), index.names[t], share, before, len(matched), matched))
            columns = list(zip(*out)) or [()] * 6
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "license", "coverage", "start", "length", "matched"])

    return texts(docs).mapInArrow(
        run, "doc_id long, license string, coverage double, start long, length long, matched string"
    )


def _best(index: TemplateIndex, grams: np.ndarray, text: np.ndarray, coverage: float) -> list[tuple[int, list[int]]]:
    """The wordings found in one document that no better one overlaps."""
    found = []
    for t, start in index.candidates(grams):
        wanted = coverage * len(index.words[t])
        # An alignment finds no more words than those that occur near the place at all.
        near = text[max(0, start - BAND) : max(0, start + len(index.words[t]) + BAND)]
        if np.isin(index.words[t], near).sum() < wanted:
            continue
        place = align(index.words[t], text, start)
        if len(place) >= wanted:
            found.append((-len(place), -len(place) / len(index.words[t]), t, place))
    taken: list[tuple[int, int]] = []
    kept = []
    for _, _, t, place in sorted(found):
        if all(place[-1] < a or place[0] > b for a, b in taken):
            taken.append((place[0], place[-1]))
            kept.append((t, place))
    return sorted(kept, key=lambda x: x[1][0])


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences found in all documents."""
    return scan(load(spark, folder, "documents"))
