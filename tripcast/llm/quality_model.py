"""Supervised subword embeddings that score the quality of whole texts.

A text is the average of learned vectors of hashed features: its words, its byte n-grams, a mark for
each word that repeats the one before it, and one mark that every text has. A softmax over the
average gives the probability of each label. Vectors and softmax are trained together by stochastic
gradient descent on a bounded sample of labelled texts. As average and output are both linear, the
trained model is folded into one weight per feature for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from tripcast.llm import textscan

BUCKET_BITS = 17
GRAMS = (3, 4)
TRAINING_TEXTS = 4000
_TRAINING_SLICE = 1 << 18


def text_features(part: textscan.Slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, bucket) arrays of every feature in a slice, a kind at a time."""
    shift = np.uint64(64 - BUCKET_BITS)
    yield np.arange(part.rows), np.zeros(part.rows, np.int64)
    found = textscan.words(part, lower=False)
    yield found.row, (found.hashes >> shift).astype(np.int64)
    same = np.flatnonzero((found.hashes[1:] == found.hashes[:-1])
                          & (found.row[1:] == found.row[:-1]))
    yield found.row[same], np.ones(len(same), np.int64)
    row = np.repeat(np.arange(part.rows), np.diff(part.offsets))
    for width in GRAMS:
        if len(part.data) < width:
            continue
        value = np.zeros(len(part.data) - width + 1, np.uint32)
        for step in range(width):
            value = value << np.uint32(8) | part.data[step:len(value) + step]
        value = value * np.uint32(0x9E3779B1) ^ np.uint32(width * 0x85EBCA6B & 0xFFFFFFFF)
        value = (value * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BUCKET_BITS)
        whole = row[:len(value)] == row[width - 1:]
        yield row[:len(value)][whole], value[whole].astype(np.int64)


def score_slice(part: textscan.Slice, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of a slice."""
    total, count = np.zeros(part.rows), np.zeros(part.rows)
    for row, bucket in text_features(part):
        total += np.bincount(row, weights[bucket], minlength=part.rows)
        count += np.bincount(row, minlength=part.rows)
    return 1 / (1 + np.exp(-total / count))


def train(texts: list[str], labels: list[int], dimensions: int = 8, epochs: int = 12,
          rate: float = 2.0, seed: int = 7) -> np.ndarray:
    """Fit embeddings and softmax; returns the log odds of label 1 that each feature adds."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (1 << BUCKET_BITS, dimensions)) / dimensions
    output = np.zeros((dimensions, 2))
    bags = []
    for part in textscan.slices(pa.array(texts, pa.large_string()), _TRAINING_SLICE):
        features = list(text_features(part))
        row = np.concatenate([r for r, _ in features])
        bucket = np.concatenate([b for _, b in features])
        pairs, counts = np.unique(row << BUCKET_BITS | bucket, return_counts=True)
        edges = np.searchsorted(pairs, np.arange(part.rows + 1) << BUCKET_BITS)
        for low, high in zip(edges[:-1], edges[1:]):
            share = counts[low:high] / counts[low:high].sum()
            bags.append(((pairs[low:high] & (1 << BUCKET_BITS) - 1).astype(np.int32),
                         share.astype(np.float32)))
    steps = epochs * len(bags)
    for step in range(steps):
        if step % len(bags) == 0:
            order = random.permutation(len(bags))
        at = order[step % len(bags)]
        bucket, share = bags[at]
        average = share @ vectors[bucket]
        logits = average @ output
        odds = np.exp(logits - logits.max())
        error = odds / odds.sum()
        error[labels[at]] -= 1
        error *= rate * (1 - step / steps)
        pull = output @ error
        output -= np.outer(average, error)
        vectors[bucket] -= share[:, None] * pull
    return vectors @ (output[:, 1] - output[:, 0])


def fit(docs: DataFrame, labels: DataFrame, learn, id_column: str = "doc_id",
        text_column: str = "text", label_column: str = "quality",
        sample: int = TRAINING_TEXTS) -> np.ndarray:
    """Train on at most ``sample`` labelled texts whose ids satisfy the condition ``learn``.

    The sample is the labelled ids of lowest hash, so it does not depend on row order. Without any
    labelled text every score is 0.5.
    """
    chosen = (labels.where(learn & F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .select(F.col(id_column).alias("__id"), F.col(label_column).alias("__label"))
              .orderBy(F.xxhash64("__id"), "__label").limit(sample))
    rows = (docs.join(F.broadcast(chosen), docs[id_column] == chosen["__id"])
            .select("__id", docs[text_column].alias("__text"), "__label").collect())
    rows = sorted(rows, key=lambda r: (r["__id"], r["__text"] or "", r["__label"]))
    if not rows:
        return np.zeros(1 << BUCKET_BITS)
    return train([r["__text"] for r in rows], [int(r["__label"]) for r in rows])


def score_quality(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``id_column`` and ``score``, the probability of label 1, for each document.

    Null and empty texts get the score of a text without words. Repeated rows keep a row each.
    """
    chosen = docs.select(F.col(id_column), F.col(text_column).alias("__text"))
    schema = T.StructType([chosen.schema[0], T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score_slice(part, weights) for part in textscan.slices(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores or [[]]), pa.float64())],
                names=schema.names)

    return chosen.mapInArrow(run, schema)
