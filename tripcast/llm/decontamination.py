"""Find short test items inside long documents by size-partitioned MinHash, then verify exactly.

Sketches are one-permutation MinHash: the hash range is cut into bins and the smallest shingle hash
of each bin is kept. Documents are partitioned by the size of their shingle set, and a partition's
bin count grows with that size, so that a long document hides a short item no better than a short
one does. Items are partitioned by size as well: fewer shingles need finer bins. Bins are chosen so
that an item at the threshold is missed with a chance of about one in a million. Every candidate is
then checked by exact containment of its shingles in the document.

Test items are a stated query set. They are read in blocks of a bounded number of shingles. Results of
one block are written before the one after the next is read, so at most two are held at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from tripcast.llm import textscan
from tripcast.llm.components import written

WORDS = 5
CONTAINMENT = 0.8
BLOCK_SHINGLES = 2_000_000
MISS = 1e-6


class Items(NamedTuple):
    """One block of test items: ids, and their shingle hashes with each item's bounds."""

    ids: list
    hashes: np.ndarray
    bounds: np.ndarray


def _finer(size: int, threshold: float) -> int:
    """Bits by which bins outnumber shingles, for items of ``size`` shingles or more."""
    shared = max(1, math.ceil(threshold * size))
    return max(1, math.ceil(-math.log2(MISS) / shared) - 1)


def _bits(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Bits of a bin number from which on a hash is the smallest of its owner's in its bin.

    Both arrays are ascending. A hash that leads its bin leads every finer bin too, so one number
    tells it for all bin counts: the place of the first bit that differs from the hash before.
    """
    bits = np.zeros(len(hashes), np.int8)
    differing = np.frexp((hashes[1:] ^ hashes[:-1]).astype(float))[1]
    bits[1:] = np.where(owner[1:] == owner[:-1], textscan.HASH_BITS + 1 - differing, 0)
    return bits


class Sketch(NamedTuple):
    """Shingles of the items of one size class, ascending, with each one's item and bits."""

    hashes: np.ndarray
    item: np.ndarray
    bits: np.ndarray


def sketches(items: Items, threshold: float) -> dict[int, Sketch]:
    """The items' sketches by the bits that their class adds to a document's."""
    sizes = np.diff(items.bounds)
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    bits = _bits(owner, items.hashes)
    finer = np.array([_finer(1 << int(s).bit_length() - 1, threshold) for s in sizes], np.int8)
    found = {}
    for extra in np.unique(finer):
        mine = np.flatnonzero(finer[owner] == extra)
        mine = mine[np.argsort(items.hashes[mine], kind="stable")]
        found[int(extra)] = Sketch(items.hashes[mine], owner[mine], bits[mine])
    return found


def find_items(sets: textscan.ShingleSets, items: Items, tables: dict[int, Sketch],
               threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, item, containment) of every item that a row holds at ``threshold`` or more."""
    hashes, row = sets.hashes, sets.row
    bits = _bits(row, hashes)
    classes = np.frexp(np.maximum(sets.sizes, 1).astype(float))[1]
    pairs = [np.empty((2, 0), np.int64)]
    for extra, known in tables.items():
        among = np.flatnonzero(bits <= classes[row] + extra)
        low = np.searchsorted(known.hashes, hashes[among], "left")
        found = known.hashes[np.minimum(low, len(known.hashes) - 1)] == hashes[among]
        among, low = among[found], low[found]
        many = np.searchsorted(known.hashes, hashes[among], "right") - low
        at = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        holder = np.repeat(row[among], many)
        leads = known.bits[at] <= classes[holder] + extra
        pairs.append(np.stack([holder[leads], known.item[at[leads]]]))
    row, item = np.unique(np.concatenate(pairs, axis=1), axis=1)
    sizes = np.diff(items.bounds)
    shared = np.empty(len(row), np.int64)
    for start in range(0, len(row), 4096):
        part = slice(start, start + 4096)
        many = sizes[item[part]]
        at = (np.repeat(items.bounds[item[part]] - np.cumsum(many) + many, many)
              + np.arange(many.sum()))
        keys = (np.repeat(row[part].astype(np.uint64), many) << np.uint64(textscan.HASH_BITS)
                | items.hashes[at])
        place = np.minimum(np.searchsorted(sets.keys, keys), len(sets.keys) - 1)
        shared[part] = np.add.reduceat(sets.keys[place] == keys, np.cumsum(many) - many)
    contained = shared / np.maximum(sizes[item], 1)
    keep = contained >= threshold - 1e-12
    return row[keep], item[keep], contained[keep]


def _item_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in textscan.slices(batch.column(1)):
            sets = textscan.shingle_sets(part, width)
            lists = pa.ListArray.from_arrays(pa.array(sets.bounds, pa.int32()),
                                             pa.array(sets.hashes.astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, part.rows), lists], names=["item", "shingles"])


def item_blocks(items: DataFrame, id_column: str, text_column: str, width: int) -> Iterator[Items]:
    """Test items with at least one word and an id, in blocks of about BLOCK_SHINGLES shingles."""
    chosen = items.select(F.col(id_column).alias("item"), F.col(text_column).alias("text"))
    schema = T.StructType([T.StructField("item", chosen.schema["item"].dataType),
                           T.StructField("shingles", T.ArrayType(T.LongType()))])
    sets = (chosen.where("item is not null and text is not null")
            .mapInArrow(lambda batches: _item_sets(batches, width), schema)
            .where(F.size("shingles") > 0))
    total = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_SHINGLES)
    for block in range(blocks):
        rows = sets.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        sizes = [len(r.shingles) for r in rows]
        yield Items([r.item for r in rows],
                    np.concatenate([np.array(r.shingles, np.uint64) for r in rows]),
                    np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))


def leaked_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text", item_id: str = "item_id", item_text: str = "text",
                 width: int = WORDS, threshold: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and a test item of which it holds ``threshold`` of the shingles or more.

    Returns ``id_column``, ``item_id`` and ``containment``. Null, empty and wordless texts, and
    items without an id, match nothing. Repeated documents each have their own rows, a repeated item
    one. Extra columns are ignored.
    """
    chosen = docs.select(F.col(id_column), F.col(text_column).alias("__text"))
    schema = T.StructType([chosen.schema[0],
                           T.StructField(item_id, items.schema[item_id].dataType),
                           T.StructField("containment", T.DoubleType())])
    id_type = pa.string() if isinstance(items.schema[item_id].dataType, T.StringType) else pa.int64()

    def search(block: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = sketches(block, threshold)
            for batch in batches:
                for part in textscan.slices(batch.column(1)):
                    sets = textscan.shingle_sets(part, width)
                    row, item, share = find_items(sets, block, tables, threshold)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row + part.first)),
                         pa.array([block.ids[i] for i in item], id_type), pa.array(share)],
                        names=[id_column, item_id, "containment"])
        return run

    found: list[DataFrame] = []
    for block in item_blocks(items, item_id, item_text, width):
        if found:
            found[-1] = written(found[-1], "leaked-items")
        found.append(chosen.mapInArrow(search(block), schema))
    if not found:
        return docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, found)


def without_leaks(docs: DataFrame, items: DataFrame, text_column: str = "text",
                  item_id: str = "item_id", item_text: str = "text", width: int = WORDS,
                  threshold: float = CONTAINMENT) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    at = docs.columns.index(text_column)

    def keep(block: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = sketches(block, threshold)
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for part in textscan.slices(batch.column(at)):
                    sets = textscan.shingle_sets(part, width)
                    clean[find_items(sets, block, tables, threshold)[0] + part.first] = False
                yield batch.filter(pa.array(clean))
        return run

    for number, block in enumerate(item_blocks(items, item_id, item_text, width)):
        if number:
            docs = written(docs, "clean-documents")
        docs = docs.mapInArrow(keep(block), docs.schema)
    return docs
