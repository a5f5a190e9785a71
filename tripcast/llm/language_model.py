"""Scores of texts under a smoothed bigram model, read as a weighted backoff automaton.

A state of the automaton is the last word read, and the root stands for no context. An arc that was
seen in training carries the smoothed log-probability of its word; a failure arc leads back to the
root and carries the weight of backing off. Reading a text from left to right follows one arc or
one failure and one root arc per token and adds up their weights.

The model is as large as the corpus and never gathered in one place. Texts are dealt into blocks of
bounded size. A block asks for the counts of just the words and word pairs that it holds; requests
are dealt by hash, added up over all blocks, and answered in the order in which they were asked.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from tripcast.llm import textscan

BLOCK_BYTES = 4 << 20
#: Share of the seen word pairs in a word's probability; the rest backs off to single words.
PAIR_WEIGHT = 0.3
_END = np.uint64(0xA0761D6478BD642F)
#: Hashes travel as planes of bytes without the lowest: ascending ones then compress well.
_PLANES = 7


class Tokens(NamedTuple):
    """Hashes of all tokens of a block in text order, each text closed by an end token."""

    row: np.ndarray
    words: np.ndarray
    pairs: np.ndarray  # with the token before; the first token of a text has its own hash here
    first: np.ndarray


def tokens(column: pa.Array) -> Tokens:
    rows, words, total = [], [], 0
    for part in textscan.slices(column):
        found = textscan.words(part)
        counts = np.bincount(found.row, minlength=part.rows) + 1
        own = np.full(counts.sum(), _END)
        own[np.arange(len(found.row)) + found.row] = found.hashes
        rows.append(np.repeat(np.arange(part.rows), counts) + total)
        words.append(own)
        total += part.rows
    row = np.concatenate(rows or [np.empty(0, np.int64)])
    word = np.concatenate(words or [np.empty(0, np.uint64)]) & ~np.uint64(0xFF)
    first = np.ones(len(row), bool)
    first[1:] = row[1:] != row[:-1]
    pairs = word.copy()
    pairs[1:] = np.where(first[1:], word[1:],
                         textscan.mix(textscan.mix(word[:-1]) + word[1:]) & ~np.uint64(0xFF))
    return Tokens(row, word, pairs, first)


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each key; ascending keys have ascending shards."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _pack(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8).T[8 - _PLANES:].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(_PLANES, -1)
    whole = np.zeros((planes.shape[1], 8), np.uint8)
    whole[:, 8 - _PLANES:] = planes.T
    return whole.view("<u8").ravel()


class Requests(NamedTuple):
    """Distinct words and pairs of a block, ascending, and the order in which it asks for them."""

    keys: np.ndarray
    counts: np.ndarray  # in the block's own training texts
    order: np.ndarray  # by shard, then by count: equal counts side by side compress well
    place: np.ndarray  # in ``keys``, of every word and then of every pair that is not a first token


def requests(found: Tokens, learn: np.ndarray, shards: int) -> Requests:
    learn = learn[found.row]
    keys, place = np.unique(np.concatenate([found.words, found.pairs[~found.first]]),
                            return_inverse=True)
    counts = np.bincount(place[np.concatenate([learn, learn[~found.first]])],
                         minlength=len(keys)).astype(np.int32)
    return Requests(keys, counts, np.lexsort((counts, _shard(keys, shards))), place)


def _ask(shards: int):
    """Requests of a block, a row for each shard."""
    def run(block: pa.Table) -> pa.Table:
        asked = requests(tokens(block["text"].combine_chunks()), block["learn"].to_numpy(), shards)
        edges = np.searchsorted(_shard(asked.keys, shards), np.arange(shards + 1))
        some = np.flatnonzero(np.diff(edges))
        keys, counts = asked.keys[asked.order], asked.counts[asked.order]
        return pa.table({
            "shard": pa.array(some.astype(np.int32)),
            "block": pa.array(np.full(len(some), block["block"][0].as_py(), np.int32)),
            "keys": pa.array([_pack(keys[edges[i]:edges[i + 1]]) for i in some], pa.binary()),
            "counts": pa.array([counts[edges[i]:edges[i + 1]] for i in some],
                               pa.list_(pa.int32()))})
    return run


def _answer(shard: pa.Table) -> pa.Table:
    """Counts over all blocks, for each block in the order of its keys."""
    keys = [_unpack(k.as_py()) for k in shard["keys"]]
    counts = shard["counts"].combine_chunks().flatten().to_numpy()
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, counts).astype(np.int64)[place]
    offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])])
    return pa.table({"block": shard["block"], "shard": shard["shard"],
                     "totals": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                        pa.array(totals))})


def _traverse(total: int, distinct: int, once: int, shards: int):
    """Score the texts of a block by the counts it was answered."""
    base_size = np.log10(total + 0.5 * (distinct + 1))
    # Words seen once tell how often a word not seen before comes up.
    unseen = min(max(once, 1) / max(total, 2), 0.5)

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        found = tokens(block["text"].combine_chunks())
        asked = requests(found, block["learn"].to_numpy(), shards)
        counts = np.empty(len(asked.keys), np.int64)
        counts[asked.order] = answers.sort_by("shard")["totals"].combine_chunks().flatten()
        word = counts[asked.place[:len(found.words)]]
        pair = np.zeros_like(word)
        pair[~found.first] = counts[asked.place[len(found.words):]]
        context = np.zeros_like(word)
        context[1:] = np.where(found.first[1:], 0, word[:-1])

        root = np.where(word > 0, (1 - unseen) * word / max(total, 1), unseen)
        share = np.where(context > 0, PAIR_WEIGHT, 0)
        arcs = np.log10(share * pair / np.maximum(context, 1) + (1 - share) * root)
        rows = block.num_rows
        lengths = np.bincount(found.row, minlength=rows)
        return pa.table({
            "id": block["id"], "held_out": pa.array(~block["learn"].to_numpy()),
            "n_tokens": pa.array(lengths),
            "n_known": pa.array(np.bincount(found.row[word > 0], minlength=rows)),
            "train_tokens": pa.array(np.full(rows, total)),
            "base_score": pa.array(np.bincount(found.row, np.log10(word + 0.5), minlength=rows)
                                   - lengths * base_size),
            "score": pa.array(np.bincount(found.row, arcs, minlength=rows))})
    return run


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = np.unique(tokens(batch.column(0)).words, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)],
                                         names=["word", "times"])


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Log-probabilities of all texts under a model of those that satisfy ``learn``.

    Returns ``id_column``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words with half a count added) and ``score``. A null
    text reads as empty and has the end token alone; a null condition counts as held out. Repeated
    rows keep a row each.
    """
    rows = docs.select(F.col(id_column).alias("id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    size = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    words = (rows.where("learn").select("text").mapInArrow(_count_words, "word long, times long")
             .groupBy("word").agg(F.sum("times").alias("times")))
    total, distinct, once = words.agg(
        F.coalesce(F.sum("times"), F.lit(0)), F.count("*"), F.count_if(F.col("times") == 1)).first()

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))
    asked = dealt.groupBy("block").applyInArrow(
        _ask(blocks), "shard int, block int, keys binary, counts array<int>")
    answers = asked.groupBy("shard").applyInArrow(
        _answer, "block int, shard int, totals array<long>")
    schema = T.StructType([
        rows.schema["id"], T.StructField("held_out", T.BooleanType()),
        *(T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")),
        T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])
    return (dealt.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(_traverse(total, distinct, once, blocks), schema)
            .withColumnRenamed("id", id_column))
