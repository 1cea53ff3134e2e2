"""A small convolutional network over the bytes of a text that tells good documents from bad ones.

Learned filters of ``WIDTH`` bytes run over the whole document. Their strongest response in each of the
overlapping chunks that cover it is averaged over the chunks and turned into one probability. As the
first layer sees single bytes, a filter is a table of one weight per place and byte.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

WIDTH, FILTERS, CHUNK = 6, 16, 512
#: Labelled documents of each class that the network is trained on, chosen by a hash of their id.
TRAINING_DOCUMENTS = 1500
#: Bytes of the longest text that is used for training; the driver holds all of them.
TRAINING_BYTES = 1 << 16
EPOCHS, BATCH, STEP = 12, 32, 0.02
_CHUNKS_AT_ONCE = 64


class ByteNetwork(NamedTuple):
    """``filters``: WIDTH x 256 x FILTERS weights; ``weights`` and ``bias`` of the probability's logit."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability of label 1 for each text; an empty text is one chunk of silence."""
        buffer, firsts = _chunked(texts)
        pooled, _ = _pooled(self.filters, buffer)
        means = np.add.reduceat(pooled, firsts[:-1]) / np.diff(firsts)[:, None]
        return 1 / (1 + np.exp(-np.clip(means @ self.weights + self.bias, -500, 500)))


def _chunked(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one buffer, each from a new chunk on and followed by zeros, and their first chunks."""
    chunks = [(len(t) + WIDTH - 1) // CHUNK + 1 for t in texts]
    data = b"".join([t.ljust(n * CHUNK, b"\0") for t, n in zip(texts, chunks)]) + bytes(WIDTH - 1)
    return np.frombuffer(data, np.uint8), np.append(0, np.cumsum(chunks))


def _pooled(filters: np.ndarray, buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest response in each chunk, not below 0, and its place in ``buffer``."""
    pooled, places = [], []
    for first in range(0, len(buffer) // CHUNK, _CHUNKS_AT_ONCE):
        part = buffer[first * CHUNK:(first + _CHUNKS_AT_ONCE) * CHUNK + WIDTH - 1].astype(np.intp)
        size = len(part) - WIDTH + 1
        responses = filters[0].take(part[:size], axis=0)
        more = np.empty_like(responses)
        for i in range(1, WIDTH):
            responses += filters[i].take(part[i:i + size], axis=0, out=more, mode="clip")  # other modes copy ``out``
        responses = responses.reshape(-1, CHUNK, FILTERS)
        best = responses.argmax(axis=1)
        pooled.append(np.maximum(np.take_along_axis(responses, best[:, None], axis=1)[:, 0], 0))
        places.append(best + (np.arange(len(best))[:, None] + first) * CHUNK)
    return np.concatenate(pooled), np.concatenate(places)


def train(texts: list[bytes], labels: np.ndarray, prior: float, seed: int = 0) -> ByteNetwork:
    """Fit a network with Adam steps on the log loss; ``prior`` is the share of label 1 outside the sample.

    The sample should hold both labels; the bias is shifted from its own share of label 1 to ``prior``.
    """
    random = np.random.default_rng(seed)
    filters = random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
    filters[:, 0] = 0
    values = [filters, random.normal(0, 0.3, FILTERS).astype(np.float32), np.zeros(1, np.float32)]
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in values]
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            own = order[at:at + BATCH]
            buffer, firsts = _chunked([texts[i] for i in own])
            chunk_of, counts = np.repeat(np.arange(len(own)), np.diff(firsts)), np.diff(firsts)
            pooled, places = _pooled(filters, buffer)
            means = np.add.reduceat(pooled, firsts[:-1]) / counts[:, None]
            chances = 1 / (1 + np.exp(-np.clip(means @ values[1] + values[2], -50, 50)))
            error = (chances - labels[own]) / len(own)
            # Only the place of each chunk's strongest response passes the error on.
            passed = (error / counts)[chunk_of, None] * values[1] * (pooled > 0)
            slopes = np.zeros_like(filters)
            column = np.broadcast_to(np.arange(FILTERS), places.shape)
            for i in range(WIDTH):
                slots = buffer[places + i].astype(np.int64) * FILTERS + column
                slopes[i] = np.bincount(slots.ravel(), passed.ravel(), 256 * FILTERS).reshape(256, FILTERS)
            slopes[:, 0] = 0
            step += 1
            for value, moment, slope in zip(values, moments, (slopes, means.T @ error, error.sum(keepdims=True))):
                moment[0] += 0.1 * (slope - moment[0])
                moment[1] += 0.001 * (slope * slope - moment[1])
                value -= STEP * (moment[0] / (1 - 0.9 ** step)) / (np.sqrt(moment[1] / (1 - 0.999 ** step)) + 1e-8)
    share = float(labels.mean())
    shift = math.log(prior / (1 - prior)) - math.log(share / (1 - share))
    return ByteNetwork(filters, values[1], float(values[2][0]) + shift)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit_quality_model(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ByteNetwork:
    """Train on up to ``documents`` whole texts of each label among those that aren't held out or very long.

    Rows without a label, doc_id or text are passed over. Unless both labels occur, every text gets the
    share of label 1 as its score, or 0.5 where there are no labels.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where(
        "quality in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id"))).distinct()
    counts = {q: n for q, n in known.groupBy("quality").count().collect()}
    prior = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    texts = docs.where(F.octet_length("text") <= TRAINING_BYTES).select("doc_id", F.col("text").cast("binary").alias("text"))
    picked = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents) for q in (0, 1)]
    rows = texts.join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("doc_id", "quality", "text").collect()
    rows.sort()
    marks = np.array([row.quality for row in rows], np.float32)
    if len(set(marks.tolist())) < 2:
        odds = math.inf if prior == 1 else -math.inf if prior == 0 else math.log(prior / (1 - prior))
        return ByteNetwork(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(FILTERS, np.float32), odds)
    return train([bytes(row.text) for row in rows], marks, prior)


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """The network's probability that a text is good, from all of it; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [network.scores(texts.iloc[at:at + 100].tolist()) for at in range(0, len(texts), 100)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return score(F.coalesce(text, F.lit("")).cast("binary"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a network trained on ``labels`` does not reject, all columns as they were."""
    network = fit_quality_model(docs, labels)
    return docs.where(quality_score(docs["text"], network) >= 0.5)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of all documents."""
    docs = read_table(spark, sf_dir, "documents")
    network = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                       quality_score(F.col("text"), network).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
