"""Find and remove long byte strings that occur more than once in a corpus.

The suffixes of all texts are sorted into buckets by their first bytes and the buckets refined, as in
suffix sorting by bucket-pointer refinement, but only as deep as the string length that matters, and
only where a bucket still holds several suffixes. A bucket's identifier is a hash of the bytes that
its suffixes share, so every task names it alike and Spark groups equal ones.

Neighbouring starts are sorted together: a span of starts (low..high) stands for the strings that
begin there. All of them contain the same bytes, the span's *core*, and lie within the bytes from
``low`` to ``high + length``, its *hull*. In the first round a span is the run of starts whose
smallest core-sized string is the same one, the *anchor*. Later cuts are made at fixed distances from
the anchor, so equal strings always fall into spans with equal cores.

- A core that occurs once: none of the span's strings is repeated, and the span is dropped.
- A hull that occurs twice: all of them are repeated.
- Otherwise the span is cut into shorter ones, down to single starts, where core and hull agree.

Of spans with equal hulls, one goes on to the next round for all of them. Texts that occur more than
once as a whole are settled by counting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from tripcast.llm import textscan
from tripcast.llm.components import written

LENGTH = 400
#: A first span has at most so many starts, and a core of at least half the length.
FIRST_STARTS = 81
#: Spans are cut into about so many parts in each later round.
PARTS = 9
#: A string is frequent if it makes up more than this part (1 / n) of all spans; so fewer than n are.
FREQUENT = 1000


def first_core(length: int) -> int:
    """Bytes that all strings of a first span share."""
    return max(1, length // 2, length - FIRST_STARTS + 1)


def first_spans(part: textscan.Slice, sums: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, low, high, anchor, core hash) of a slice's first spans; positions are those in it."""
    core = first_core(length)
    reach = length - core + 1
    count = len(part.data) - core + 1
    if count < reach:
        return (*(np.empty(0, np.int64) for _ in range(4)), np.empty(0, np.uint64))
    starts = np.arange(count)
    bits = np.uint64(max(24, count.bit_length()))
    smallest = (sums[core:] - sums[:count]) * textscan.powers(textscan._BASE_INVERSE, count)
    smallest = textscan.mix(smallest) >> bits << bits | starts.astype(np.uint64)
    # Minimum over ``reach`` starts, by doubling; the low bits tell where it stands.
    width = 1
    while width < reach:
        step = min(width, reach - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    starts = starts[:len(smallest)]
    row = np.searchsorted(part.offsets, starts, "right") - 1 if part.rows > 1 else starts * 0
    whole = starts + length <= part.offsets[row + 1]
    anchor = (smallest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    low = np.flatnonzero(new & whole)
    # Starts too near the end of their text are never whole and follow all that are.
    change = np.append(np.flatnonzero(new | np.append(False, whole[:-1] & ~whole[1:])), len(starts))
    high = change[np.searchsorted(change, low, "right")] - 1
    at = anchor[low]
    return row[low], low, high, at, textscan.span_hash(sums, at, at + core)


def _first_cores(length: int):
    """Rows of text_key, core hash of a first span, and how often a slice has both together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textscan.slices(batch.column(1)):
                row, _, _, _, core = first_spans(part, textscan.prefix_hash(part.data), length)
                keys = batch.column(0).slice(part.first, part.rows).to_numpy()[row]
                order = np.lexsort((core, keys))
                keys, core = keys[order], core[order].view(np.int64)
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (core[1:] != core[:-1])
                first = np.flatnonzero(new)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first]), pa.array(core[first]),
                     pa.array(np.diff(np.append(first, len(keys))))],
                    names=["text_key", "core", "times"])
    return run


def _spans(batch: pa.RecordBatch, part: textscan.Slice, column: int) -> tuple[np.ndarray, ...]:
    """(row, low, high, anchor) from a column of [low, high, anchor, low, ...] lists."""
    lists = batch.column(column).slice(part.first, part.rows)
    counts = np.diff(lists.offsets.to_numpy()) // 3
    values = lists.flatten().to_numpy().astype(np.int64).reshape(-1, 3)
    return np.repeat(np.arange(part.rows), counts), *values.T


def _refine(length: int, width: int, first: bool):
    """Cut pending spans to at most ``width`` starts and hash the core and hull of each part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textscan.slices(batch.column(1)):
                sums = textscan.prefix_hash(part.data)
                if first:
                    row, low, high, anchor, core = first_spans(part, sums, length)
                    lists = batch.column(2).slice(part.first, part.rows)
                    owner = np.repeat(np.arange(part.rows), np.diff(lists.offsets.to_numpy()))
                    shared = np.stack([owner, lists.flatten().to_numpy()], axis=1)
                    pair = np.dtype([("row", np.int64), ("core", np.int64)])
                    mine = np.stack([row, core.view(np.int64)], axis=1)
                    keep = np.isin(np.ascontiguousarray(mine).view(pair).ravel(),
                                   np.ascontiguousarray(shared).view(pair).ravel())
                    row, low, high, anchor, core = (
                        a[keep] for a in (row, low, high, anchor, core))
                else:
                    row, low, high, anchor = _spans(batch, part, 2)
                    nearest, farthest = (anchor - high) // width, (anchor - low) // width
                    parts = farthest - nearest + 1
                    place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                    row, low, high, anchor, nearest = (
                        np.repeat(a, parts) for a in (row, low, high, anchor, nearest))
                    begin = part.offsets[row]
                    anchor = anchor + begin
                    end = anchor - (nearest + place) * width
                    low, high = np.maximum(low + begin, end - width + 1), np.minimum(high + begin, end)
                    core = textscan.span_hash(sums, end, end - width + 1 + length)
                hull = textscan.span_hash(sums, low, high + length)
                begin = part.offsets[row]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + part.first)),
                     pa.array((low - begin).astype(np.int32)),
                     pa.array((high - begin).astype(np.int32)),
                     pa.array((anchor - begin).astype(np.int32)),
                     pa.array(core.view(np.int64)), pa.array(hull.view(np.int64))],
                    names=["text_key", "low", "high", "anchor", "core", "hull"])
    return run


def _cut(length: int):
    """Join the repeated spans of each text and take their bytes out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, removed, runs, digests, texts = batch.column(0), [], [], [], []
            for part in textscan.slices(batch.column(1)):
                row, low, high, _ = _spans(batch, part, 2)
                edges = np.zeros(len(part.data) + 1, np.int64)
                np.add.at(edges, low + part.offsets[row], 1)
                np.add.at(edges, high + length + part.offsets[row], -1)
                inside = np.cumsum(edges[:-1]) > 0
                leading = part.data & 0xC0 != 0x80
                for begin, end in zip(part.offsets[:-1], part.offsets[1:]):
                    gone, data = inside[begin:end], part.data[begin:end]
                    removed.append(int(gone.sum()))
                    runs.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                    digests.append(hashlib.sha256(data[~gone].tobytes()).hexdigest())
                    # Text stays valid: a character goes only if all of its bytes do.
                    first = np.flatnonzero(leading[begin:end])
                    whole = np.logical_and.reduceat(gone, first) if len(first) else gone
                    texts.append(data[~np.repeat(whole, np.diff(np.append(first, len(data))))]
                                 .tobytes().decode())
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                 pa.array(digests, pa.string()), pa.array(texts, pa.string())],
                names=["text_key", "n_removed", "n_spans", "kept_sha256", "kept_text"])
    return run


def _by_text(spans: DataFrame) -> DataFrame:
    """One list [low, high, anchor, low, ...] for each text."""
    return spans.groupBy("text_key").agg(
        F.flatten(F.collect_list(F.array("low", "high", "anchor"))).alias("spans"))


def _repeated_spans(spans: DataFrame, hulls: DataFrame) -> DataFrame:
    """Spans whose hull occurs more than once.

    Frequent hulls, fewer than FREQUENT at any size of the input, are found by broadcast, so their
    spans stay where they are. Only the others meet their counts in a shuffle.
    """
    repeated = hulls.where("times > 1").select("core", "hull", "times")
    often = F.col("times") > spans.count() / FREQUENT
    frequent = F.broadcast(repeated.where(often).select("core", "hull"))
    keys = ["core", "hull"]
    rare = spans.join(frequent, keys, "left_anti").join(repeated.where(~often).drop("times"), keys)
    return spans.join(frequent, keys, "left_semi").unionByName(rare).select(
        "text_key", "low", "high", "anchor")


def cut_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              length: int = LENGTH) -> DataFrame:
    """What is left of each different text that shares a string with another place.

    Returns ``text_key`` (hash of the text), ``n_removed`` bytes, ``n_spans`` removed runs,
    ``kept_sha256`` of the remaining bytes, and ``kept_text``. Texts that occur more than once as a
    whole may be missing or incomplete here: see :func:`repeated_bytes`.
    """
    texts = docs.where(F.octet_length(text_column) >= length).select(
        F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text"),
        F.col(id_column).alias("id"))
    cores = texts.select("text_key", "text").mapInArrow(
        _first_cores(length), "text_key long, core long, times long")
    shared = cores.groupBy("core").agg(F.sum("times").alias("times")).where("times > 1").select("core")
    by_text = cores.select("text_key", "core").join(shared, "core").groupBy("text_key").agg(
        F.collect_set("core").alias("cores"))
    samples = texts.groupBy("text_key").agg(F.min("id").alias("sample"))
    chosen = by_text.join(samples, "text_key")
    pending = written(
        texts.join(chosen.withColumnRenamed("text_key", "key"),
                   (F.col("text_key") == F.col("key")) & F.col("id").eqNullSafe(F.col("sample")))
        .select("text_key", "text", "cores"), "texts-with-shared-strings")
    sources = pending.select("text_key", "text")

    schema = "text_key long, low int, high int, anchor int, core long, hull long"
    found, width, first = [], length - first_core(length) + 1, True
    while True:
        spans = written(pending.mapInArrow(_refine(length, width, first), schema), "string-spans")
        hulls = written(spans.groupBy("core", "hull").agg(
            F.count("*").alias("times"),
            F.min(F.struct("text_key", "low", "high", "anchor")).alias("one")), "string-counts")
        found.append(_repeated_spans(spans, hulls))
        if width == 1:
            break
        several = hulls.groupBy("core").count().where("count > 1").select("core")
        left = hulls.join(several, "core").select("one.*")
        pending = sources.join(_by_text(left), "text_key")
        width, first = -(-width // PARTS), False
    repeated = _by_text(reduce(DataFrame.union, found))
    return sources.join(repeated, "text_key").mapInArrow(
        _cut(length), "text_key long, n_removed long, n_spans long, kept_sha256 string, "
                      "kept_text string")


def repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """Bytes of each document that lie in a string of ``length`` bytes found in another place too.

    Returns ``id_column``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``. Another place
    may be in the same document; strings never run across documents. Null and empty texts have no
    bytes. Repeated rows are places of their own, so their texts vanish if long enough.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column), F.xxhash64(text_column).alias("text_key"),
                       F.octet_length(text).cast("long").alias("n_bytes"),
                       F.sha2(text, 256).alias("own_sha256"))
    copied = rows.where(F.col("n_bytes") >= length).groupBy("text_key").count().where("count > 1")
    cut = cut_texts(docs, id_column, text_column, length).drop("kept_text")
    known = cut.join(copied, "text_key", "full_outer")
    gone = F.col("count").isNotNull()
    return rows.join(known, "text_key", "left").select(
        id_column, "n_bytes",
        F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "own_sha256"))
        .alias("kept_sha256"))


def without_repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated strings taken out of their texts.

    Texts that occur more than once as a whole are left as they are, since removing them everywhere
    would lose them: merge copies first. All rows stay, and null texts stay null.
    """
    copied = (docs.where(F.octet_length(text_column) >= length)
              .groupBy(F.xxhash64(text_column).alias("text_key")).count().where("count > 1"))
    cut = cut_texts(docs, id_column, text_column, length).join(copied, "text_key", "left_anti")
    cut = cut.select(F.col("text_key").alias("__key"), F.col("kept_text").alias("__kept"))
    return (docs.join(cut, F.xxhash64(text_column) == F.col("__key"), "left")
            .withColumn(text_column, F.coalesce("__kept", text_column)).select(*docs.columns))
