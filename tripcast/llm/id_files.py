"""Token ids of whole corpora in compact binary files, read back without loops over ids.

Ids are packed by Simple-8b coding: each 64-bit word starts with a four-bit selector that tells how
many values of which width fill its other 60 bits. A value too wide for any word goes to a table of
escapes, and its word holds the place there. Words never cross a block of ``BLOCK_IDS`` ids, and each
segment lists where its blocks start, so all blocks are decoded side by side.

A file is a row of segments, each of some documents:

    magic, documents, of these without an id, ids, words, escapes    (six words)
    document ids; number of ids per document; first word of each block; words; escapes

All numbers are little-endian 64-bit words. One word of zeros follows each segment. Files are
written by Spark's text writer, with that word as its line separator, so tasks commit as usual.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripcast.llm import chunked, textscan

MAGIC = 0x3842_4449_5330_3031
SEPARATOR = "\0" * 8
BLOCK_IDS = 1024
#: Text per file, so that a task can read a file whole.
FILE_BYTES = 32 << 20

#: Values per word by selector, and their width in bits. Selector 0 marks an escape.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


class Packed(NamedTuple):
    words: np.ndarray
    starts: np.ndarray  # first word of each block
    escapes: np.ndarray


#: By width of the widest value: the selector with room for it that takes the most values.
_BY_WIDTH = np.append(np.searchsorted(WIDTHS[1:], np.arange(61)) + 1, np.zeros(4, np.int64))
#: By number of values that fit: the selector that takes as many of them as any.
_BY_COUNT = np.array([1 + np.argmax(COUNTS[1:] <= n) for n in range(1, COUNTS.max() + 1)])


def _selectors(widths: np.ndarray, at: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Selector of the word that starts at each place of ``at`` and must not pass ``stop``."""
    widest = widths[at].astype(np.int64)
    chosen = _BY_WIDTH[widest]
    rest = np.flatnonzero(chosen)
    taken = 1
    while len(rest):
        # Words that reach their block's end have room to spare, the others grow while all fits.
        over = at[rest] + taken >= stop[rest]
        chosen[rest[over]] = _BY_WIDTH[widest[rest[over]]]
        rest = rest[~over]
        wider = np.maximum(widest[rest], widths[at[rest] + taken])
        fits = (COUNTS[_BY_WIDTH[wider]] > taken) & (_BY_WIDTH[wider] > 0)
        chosen[rest[~fits]] = _BY_COUNT[taken - 1]
        rest, taken = rest[fits], taken + 1
        widest[rest] = wider[fits]
    return chosen


def pack(values: np.ndarray) -> Packed:
    """Pack unsigned 64-bit values."""
    values = values.astype(np.uint64)
    total = len(values)
    blocks = -(-total // BLOCK_IDS)
    ends = np.minimum((np.arange(total) // BLOCK_IDS + 1) * BLOCK_IDS, total)
    widths = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    # All blocks step from word to word at the same time.
    first, chosen = np.zeros(total, bool), np.zeros(total, np.uint8)
    at = np.arange(blocks) * BLOCK_IDS
    stop = np.minimum(at + BLOCK_IDS, total)
    while len(at):
        first[at] = True
        chosen[at] = selector = _selectors(widths, at, stop)
        at = at + COUNTS[selector]
        at, stop = at[at < stop], stop[at < stop]
    begin = np.flatnonzero(first)
    selector = chosen[begin]
    words = selector.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([values, np.zeros(COUNTS.max(), np.uint64)])
    for code in np.unique(selector):
        here = np.flatnonzero(selector == code)
        if code == 0:
            words[here] |= np.arange(len(here), dtype=np.uint64)
            continue
        for place in range(COUNTS[code] if WIDTHS[code] else 0):
            spot = begin[here] + place
            value = np.where(spot < ends[begin[here]], padded[spot], np.uint64(0))
            words[here] |= value << np.uint64(place * WIDTHS[code])
    return Packed(words, np.searchsorted(begin, np.arange(blocks) * BLOCK_IDS),
                  values[begin[selector == 0]])


def unpack(packed: Packed, total: int) -> np.ndarray:
    """The ``total`` values that were packed."""
    selector = (packed.words >> np.uint64(60)).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(COUNTS[selector])])
    block = np.searchsorted(packed.starts, np.arange(len(selector)), "right") - 1
    begin = block * BLOCK_IDS + before[:-1] - before[packed.starts[block]]
    stop = np.minimum((block + 1) * BLOCK_IDS, total)
    values = np.zeros(total, np.uint64)
    for code in np.unique(selector):
        here = np.flatnonzero(selector == code)
        if code == 0:
            values[begin[here]] = packed.escapes[
                (packed.words[here] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        mask = np.uint64((1 << int(WIDTHS[code])) - 1)
        for place in range(COUNTS[code] if WIDTHS[code] else 0):
            inside = begin[here] + place < stop[here]
            some = here[inside]
            values[begin[some] + place] = packed.words[some] >> np.uint64(place * WIDTHS[code]) & mask
    return values


class Segment(NamedTuple):
    documents: pa.Array
    counts: np.ndarray
    ids: np.ndarray


def to_bytes(documents: pa.Array, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment. Documents without an id must come first."""
    packed = pack(ids)
    head = [MAGIC, len(documents), documents.null_count, len(ids), len(packed.words),
            len(packed.escapes)]
    parts = [head, documents.fill_null(0).to_numpy(), counts, packed.starts, packed.words,
             packed.escapes]
    return b"".join(np.asarray(p).astype("<u8").tobytes() for p in parts)


def segments(content: bytes) -> Iterator[Segment]:
    """All segments of a file."""
    words = np.frombuffer(content, "<u8")
    at = 0
    while at < len(words):
        magic, rows, missing, total, packed, escapes = words[at:at + 6].tolist()
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        sizes = [rows, rows, -(-total // BLOCK_IDS), packed, escapes]
        edges = at + 6 + np.concatenate([[0], np.cumsum(sizes)])
        if edges[-1] >= len(words) or words[edges[-1]]:
            raise ValueError("the file ends inside a segment")
        parts = [words[a:b] for a, b in zip(edges[:-1], edges[1:])]
        yield Segment(pa.array(parts[0].view("<i8"), mask=np.arange(rows) < missing),
                      parts[1].astype(np.int64),
                      unpack(Packed(parts[3], parts[2].astype(np.int64), parts[4]), total))
        at = edges[-1] + 1


def write_ids(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 0,
              id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the ids of all texts, each closed by ``end_id``, into ``folder``, which must not exist.

    ``vocabulary`` is a byte-level vocabulary file of the ``tokenizers`` library. Documents lie in
    ascending order of their (long) ids over all files, those without an id first; rows that repeat
    an id are ordered by text. A null text is empty. Files hold about ``FILE_BYTES`` of text each.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    name = chunked.ship(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunked.encoder(chunked.ByteLibrary, SparkFiles.get(name))
        for batch in batches:
            for part in textscan.slices(batch.column(1), 2 << 20):
                tokens, _ = encoder.encode(part)
                counts = np.diff(tokens.bounds) + 1
                closed = np.full(counts.sum(), end_id, np.int64)
                inside = np.ones(len(closed), bool)
                inside[np.cumsum(counts) - 1] = False
                closed[inside] = tokens.ids
                data = to_bytes(batch.column(0).slice(part.first, part.rows), counts, closed)
                yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["segment"])

    (rows.repartitionByRange(int(size // FILE_BYTES) + 1, "id").sortWithinPartitions("id", "text")
     .mapInArrow(run, "segment binary").select(F.col("segment").cast("string"))
     .write.option("lineSep", SEPARATOR).text(folder))


def read_ids(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per document: ``file``, ``place`` (ids before it in its file), ``document``,
    ``n_tokens``, ``crc32`` of its ids as little-endian 32-bit numbers, and the ``ids``.

    ``ids`` are null without ``with_ids``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column(0), batch.column(1)):
                before = 0
                for documents, counts, ids in segments(content.as_py()):
                    ends = np.cumsum(counts)
                    data = memoryview(ids.astype("<u4")).cast("B")
                    sums = [zlib.crc32(data[4 * a:4 * b])
                            for a, b in zip((ends - counts).tolist(), ends.tolist())]
                    lists = pa.ListArray.from_arrays(
                        pa.array(np.append(0, ends), pa.int32()),
                        pa.array(ids.view(np.int64))) if with_ids else pa.nulls(
                            len(counts), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number.as_py()] * len(counts), pa.int32()),
                         pa.array(before + ends - counts), documents, pa.array(counts),
                         pa.array(sums, pa.int64()),
                         lists],
                        names=["file", "place", "document", "n_tokens", "crc32", "ids"])
                    before += int(counts.sum())

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
             .where("length > 0")
             .select(F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("file"), "content"))
    return files.mapInArrow(run, "file int, place long, document long, n_tokens long, crc32 long, "
                                 "ids array<long>")


def with_starts(documents: DataFrame, group: int = 1000) -> DataFrame:
    """``documents`` of :func:`read_ids` with ``start``: the ids of all documents before each one.

    Files are added up in groups, and the groups before each group after that, so no task needs the
    totals of all files.
    """
    files = (documents.groupBy("file").agg(F.sum("n_tokens").alias("total"))
             .withColumn("files", F.floor(F.col("file") / group)))
    before = lambda window: F.coalesce(
        F.sum("total").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    groups = (files.groupBy("files").agg(F.sum("total").alias("total"))
              .select("files", before(Window.orderBy("files")).alias("earlier")))
    offsets = (files.withColumn("inside", before(Window.partitionBy("files").orderBy("file")))
               .join(groups, "files").select("file", (F.col("earlier") + F.col("inside")).alias("base")))
    return documents.join(offsets, "file").withColumn("start", F.col("base") + F.col("place"))
