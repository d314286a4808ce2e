"""Score texts for quality by the labels of their nearest neighbours.

A text becomes a vector of how it is written: shapes of three neighbouring
characters (capital, small, digit, blank, kinds of punctuation), hashed
three-character strings, and how often words repeat. The leading singular vectors
of labelled examples turn it into a short latent-semantic vector. Every text is
compared with all labelled vectors by cosine, a block at a time, and its nearest
neighbours vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from salesmart.llm.tokens import LOWER, NOT_BLANK, Words, words_of
from salesmart.session import stored

TRIGRAMS = 1024
REPEATS = 8
LATENT = 48
NEIGHBOURS = 15


def _shapes() -> np.ndarray:
    """Class of each byte: small, capital, digit, blank, line end, non-ASCII, punctuation."""
    kinds = np.full(256, 9)
    for kind, chars in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
                                  " \t", "\n\r", ".,;:'\"-()", "!?", "|/\\_=+<>[]{}")):
        kinds[[ord(c) for c in chars]] = kind
    kinds[128:] = 8
    return kinds


_SHAPES = _shapes()
SIZE = 1000 + TRIGRAMS + REPEATS


def features(words: Words, begin: int, end: int, first: int, last: int) -> np.ndarray:
    """Vector of the text at bytes ``begin`` to ``end`` with words ``first`` to ``last``."""
    out = np.zeros(SIZE, np.float32)
    raw = words.raw[begin:end]
    if len(raw) > 2:
        kind = _SHAPES[raw]
        shapes = np.bincount(kind[:-2] * 100 + kind[1:-1] * 10 + kind[2:], minlength=1000)
        low = LOWER[raw].astype(np.int64)
        grams = np.bincount((low[:-2] * 7919 + low[1:-1] * 104729 + low[2:] * 1299709 >> 3) % TRIGRAMS,
                            minlength=TRIGRAMS)
        out[:1000] = np.sqrt(shapes / len(raw))
        out[1000:1000 + TRIGRAMS] = 0.5 * np.sqrt(grams / len(raw))
    hashes = words.hash[first:last]
    if len(hashes) > 1:
        again = np.count_nonzero(hashes[1:] == hashes[:-1]) / (len(hashes) - 1)
        out[-REPEATS + min(REPEATS - 1, int(again * REPEATS))] = again
    return out


def vectors(texts: pa.Array) -> Iterator[np.ndarray]:
    """One feature vector for each text; null and empty texts have the zero vector."""
    for words in words_of(texts, NOT_BLANK):
        for i in range(len(words)):
            yield features(words, words.border[i], words.border[i + 1], words.first[i], words.first[i + 1])


@dataclass
class QualityModel:
    """Labelled vectors in latent space, with the projection that leads there."""

    mean: np.ndarray
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    weights: np.ndarray  # labelled documents that each example stands for

    def latent(self, rows: np.ndarray) -> np.ndarray:
        short = (rows - self.mean) @ self.projection
        return short / np.maximum(np.linalg.norm(short, axis=1, keepdims=True), 1e-9)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Share of good neighbours, by the fourth power of their similarity and their weights."""
        near = self.latent(rows) @ self.examples.T
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(near, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-3) ** 4 * self.weights[best]
        return (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_examples: int = 4000) -> QualityModel:
    """A model of at most ``max_examples`` labelled documents, up to half of each label.

    Examples are chosen by a hash of their id, and equal texts count once. Each stands
    for as many documents as its label has for every example, so the mix of labels
    is that of all labelled documents, however many there are. Documents without a
    label or text teach nothing. With no example at all every text scores 0.5.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.min(label_col).alias("_label"))
    totals = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    poor, good = (known.where(F.col("_label") == label).orderBy(F.xxhash64(id_col)).limit(max_examples // 2)
                  for label in (0, 1))
    examples = stored(
        docs.select(id_col, F.col(text_col).alias("_text")).where("_text is not null")
        .join(F.broadcast(poor.union(good)), id_col)
        .groupBy("_text").agg(F.min("_label").alias("_label"), F.min(id_col).alias("_id")), "quality-examples")

    @F.arrow_udf("binary")
    def vector(texts: pa.Array) -> pa.Array:
        return pa.array([v.tobytes() for v in vectors(texts)], pa.binary())

    rows = examples.select("_id", vector("_text").alias("v"), "_label").orderBy("_id").collect()
    if not rows:
        return QualityModel(np.zeros(SIZE, np.float32), np.zeros((SIZE, 1), np.float32),
                            np.zeros((1, 1), np.float32), np.array([0.5]), np.ones(1))
    table = np.stack([np.frombuffer(r["v"], np.float32) for r in rows])
    mean = table.mean(axis=0)
    _, directions = np.linalg.eigh((table - mean).T @ (table - mean))
    stands_for = {label: max(1.0, n / (max_examples // 2)) for label, n in totals.items()}
    model = QualityModel(mean, np.ascontiguousarray(directions[:, -LATENT:]), None,
                         np.array([r["_label"] for r in rows], float), np.array([stands_for[r["_label"]] for r in rows]))
    model.examples = model.latent(table)
    return model


def quality(text: Column, model: QualityModel, block: int = 256) -> Column:
    """Score of each text from 0 to 1, the higher the likelier it is good."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out, rows = [], []
        for row in vectors(texts):
            rows.append(row)
            if len(rows) == block:
                out.append(shared.value.scores(np.stack(rows)))
                rows = []
        if rows:
            out.append(shared.value.scores(np.stack(rows)))
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    return score(text)
