"""Language identification by the nearest centroid of character n-gram vectors.

A text is a vector of hashed byte trigrams with A-Z folded: logarithmic counts,
weighted by inverse document frequency and normalised.  Each language has
several centroids, found by clustering a bounded sample of labelled texts.
The closest centroid by cosine names the language; a text that is farther from
it than nearly all of that cluster's own texts is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from kerbside.llm.text import pieces, slices

FEATURES = 4096
UNKNOWN = "und"
FOUND = ["lang_pred", "score", "rejected"]
# The model is fitted on about this many labelled texts of each language.
TEXTS_PER_LANGUAGE = 500
CLUSTERS = 4
# A text is rejected below this share of the least typical similarity (first percentile) in its cluster.  Shorter texts
# than LONG_TEXT bytes are less similar to any centroid, about as the cube root of their length.
REJECT_SHARE, LONG_TEXT = 0.7, 1000

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_ROWS = 256


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    limits: np.ndarray


def _features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Trigram vectors of successive texts, and which of these texts have a letter."""
    for first, data, offsets in slices(column):
        folded = _FOLD[data]
        grams = np.zeros(len(data), np.uint32)
        if len(data) > 2:
            grams[:-2] = (folded[:-2] * np.uint32(0x9E3779B1) + folded[1:-1] * np.uint32(0x85EBCA77)
                          + folded[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
        ascii_letters = np.concatenate([[0], np.cumsum(_LETTER[data])])[offsets]
        for at in range(0, len(offsets) - 1, _ROWS):
            ends = offsets[at: at + _ROWS + 1].tolist()
            counts = np.zeros((len(ends) - 1, FEATURES), np.float32)
            lettered = ascii_letters[at + 1: at + len(ends)] > ascii_letters[at: at + len(ends) - 1]
            for k, (a, b) in enumerate(zip(ends, ends[1:], strict=False)):
                counts[k] = np.bincount(grams[a: max(a, b - 2)], minlength=FEATURES)
                if not lettered[k] and b > a:
                    lettered[k] = any(map(str.isalpha, column[first + at + k].as_py() or ""))
            yield np.log1p(counts), lettered


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        found = [row.astype(np.float16).tobytes() for rows, _ in _features(batch.column(0)) for row in rows]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["vector", "lang"])


def _clusters(rows: np.ndarray, count: int) -> np.ndarray:
    """Unit centroids of spherical k-means, started from texts far from each other."""
    centroids = rows[:1]
    while len(centroids) < min(count, len(rows)):
        centroids = np.vstack([centroids, rows[np.argmin((rows @ centroids.T).max(axis=1))]])
    for _ in range(10):
        nearest = (rows @ centroids.T).argmax(axis=1)
        centroids = _unit(np.array([rows[nearest == k].mean(axis=0) if (nearest == k).any() else centroids[k]
                                    for k in range(len(centroids))]))
    return centroids


def train(labelled: DataFrame) -> LanguageModel:
    """A model from ``doc_id, text, lang``; rows without text or language are left out.

    About ``TEXTS_PER_LANGUAGE`` texts of each language are used, chosen by a hash of the id.
    """
    usable = labelled.where("text is not null and lang is not null")
    step = F.greatest(F.lit(1), F.floor(F.count("*") / TEXTS_PER_LANGUAGE))
    sizes = usable.groupBy("lang").agg(step.alias("step"))
    chosen = usable.join(F.broadcast(sizes), "lang").where("pmod(xxhash64(doc_id), step) = 0")
    sample = chosen.select("text", "lang").mapInArrow(_vectors, "vector binary, lang string").collect()
    sample.sort(key=lambda r: (r.lang, bytes(r.vector)))
    if not sample:
        return LanguageModel([], np.ones(FEATURES, np.float32), np.zeros((0, FEATURES), np.float32), np.zeros(0))
    counts = np.array([np.frombuffer(r.vector, np.float16) for r in sample]).astype(np.float32)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    rows, names = _unit(counts * weights), np.array([r.lang for r in sample])
    languages, centroids, limits = [], [], []
    for name in sorted(set(names)):
        own = rows[names == name]
        found = _clusters(own, CLUSTERS)
        typical = np.percentile((own @ found.T).max(axis=1), 1)
        languages += [name] * len(found)
        centroids.append(found)
        limits += [REJECT_SHARE * typical] * len(found)
    return LanguageModel(languages, weights, np.vstack(centroids).astype(np.float32), np.array(limits))


def _classified(model: LanguageModel, text: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        limits = np.append(model.limits, 0)
        for batch in pieces(batches):
            languages, scores, rejected = [], [], []
            for counts, lettered in _features(batch.column(text)):
                near = np.full((len(counts), len(model.languages) + 1), -1.0, np.float32)
                near[:, :-1] = _unit(counts * model.weights) @ model.centroids.T
                best = np.where(lettered, near.argmax(axis=1), len(model.languages))
                if not model.languages:
                    best[:] = 0
                score = near[np.arange(len(best)), best]
                known = best < len(model.languages)
                judged = counts.any(axis=1)  # a text of one or two characters tells nothing
                languages.extend(names[best])
                scores.extend(np.where(known, score.clip(0, 1), 0).tolist())
                length = np.expm1(counts).sum(axis=1)
                least = limits[best] * np.cbrt(np.minimum(1, length / LONG_TEXT))
                rejected.extend((~known | judged & (score < least)).tolist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(rejected, pa.bool_())], [*batch.schema.names, *FOUND])
    return rows


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``, from the whole text alone.

    ``score`` is the cosine with the nearest centroid.  A text that is null or
    has no letter is ``und`` with score 0, and rejected; so is every text
    where the model was fitted on nothing.  Columns of the same names are replaced.
    """
    rest = docs.drop(*FOUND)
    schema = StructType([*rest.schema.fields, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType()), StructField("rejected", BooleanType())])
    return rest.mapInArrow(_classified(model, rest.columns.index("text")), schema)
