"""Text quality by votes of the nearest labelled documents in a latent-semantic space.

A document is a histogram of hashed byte trigrams, weighted by how rare they are,
with a few shares that tell its style (repeated words, capitals, digits, marks),
projected on the main directions of a labelled sample. Each document is
compared with every sampled one, and the nearest vote for their label with their
cosine as weight. The sample, a few megabytes of vectors whatever the corpus,
goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .samples import sample_of_each
from .words import text_bytes, text_slices, word_hashes

# Bounds for the sample of each label; what is fitted on takes some 50 MB.
SAMPLE_BYTES, SAMPLE_TEXTS = 4 << 20, 1500
TRIGRAMS, DIRECTIONS, VOTERS = 4096, 48, 15
ACCEPT_FROM = 0.3
UNKNOWN_SCORE = 0.5
_ROWS = 256


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: damped counts of hashed byte trigrams, scaled to unit length, and the shares of ``_style``."""
    data, offsets = text_bytes(texts)
    counts = np.zeros((len(texts), TRIGRAMS), np.float32)
    if len(data) > 2:
        wide = data.astype(np.uint32)
        feature = ((wide[:-2] * np.uint32(0x9E3779B1) ^ wide[1:-1] * np.uint32(0x85EBCA6B)) + wide[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(20)
        for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            if b - a > 2:
                counts[row] = np.bincount(feature[a : b - 2], minlength=TRIGRAMS)
    counts = np.log1p(counts)
    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)
    return np.hstack([counts, _style(texts, data, offsets)])


def _style(texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the shares of words that repeat the one before, and of capitals, digits and marks among the bytes."""
    words, first = word_hashes(texts)
    repeats = np.concatenate(([False], words[1:] == words[:-1]))[: len(words)]
    capitals = (data >= 65) & (data <= 90)
    digits = (data >= 48) & (data <= 57)
    marks = (data > 32) & (data < 127) & ~digits & ~capitals & ~((data >= 97) & (data <= 122))
    shares = []
    for held, bounds in ((repeats, first), (capitals, offsets), (digits, offsets), (marks, offsets)):
        total = np.concatenate(([0], np.cumsum(held)))
        shares.append((total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1))
    return np.sqrt(np.stack(shares, axis=1)).astype(np.float32)


@dataclass
class QualityModel:
    """Labelled vectors, and how to bring a text into their space; without labels there are none."""

    weights: np.ndarray | None = None
    directions: np.ndarray | None = None
    vectors: np.ndarray | None = None
    labels: np.ndarray | None = None

    def project(self, counts: np.ndarray) -> np.ndarray:
        return _unit((counts * self.weights) @ self.directions)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """For each text the share of the vote for label 1; 0 for a text of under three bytes."""
        if self.vectors is None:
            return np.full(len(texts), UNKNOWN_SCORE)
        vectors = self.project(features(texts))
        near = vectors @ self.vectors.T
        voters = min(VOTERS, near.shape[1])
        nearest = np.argpartition(-near, voters - 1, axis=1)[:, :voters]
        votes = np.maximum(np.take_along_axis(near, nearest, axis=1), 0).astype(np.float64)
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-12), 0.0).clip(0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> QualityModel:
    """Fit on the ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks, with about ``sample_bytes`` of text for each label.

    Rows without a text or label teach nothing, and copies of a text count once. Without any row
    the model knows nothing and gives every text the score ``UNKNOWN_SCORE``, which keeps it.
    """
    sample = sorted(sample_of_each(docs, labels, "quality", sample_bytes, SAMPLE_TEXTS).collect())
    if not sample:
        return QualityModel()
    counts = np.concatenate([features(part) for part in _parts(pa.array([r.text for r in sample]))])
    labels = np.array([r.quality for r in sample], np.float64)
    weights = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32)
    weights[TRIGRAMS:] = 1
    counts *= weights
    # The main directions, from a random projection that two multiplications sharpen.
    directions = np.random.default_rng(0).standard_normal((counts.shape[1], DIRECTIONS)).astype(np.float32)
    for _ in range(4):
        directions, _ = np.linalg.qr(counts.T @ (counts @ directions))
    model = QualityModel(weights, directions.astype(np.float32), np.zeros(0), labels)
    model.vectors = _unit(counts @ model.directions)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row (doc_id, score) per document of ``docs`` (doc_id, text); a null text scores like an empty one, 0."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(model, batch.column(1)))], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def of_quality(docs: DataFrame, model: QualityModel, accept_from: float = ACCEPT_FROM) -> DataFrame:
    """``docs`` with all its columns, without the documents that score under ``accept_from``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch.column("text")) >= accept_from))

    return docs.mapInArrow(keep, docs.schema)


def _scores(model: QualityModel, texts: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros(0), *map(model.scores, _parts(texts))])


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in slices whose features fit in a few megabytes."""
    for _, part in text_slices(texts):
        yield from (part.slice(i, _ROWS) for i in range(0, len(part), _ROWS))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
