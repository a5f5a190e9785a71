"""Phrases that stand together more often than their parts do, per language.

Counts are kept as two sorted streams of the frequent phrases: one in the order of a phrase's first
words, one in the order of its last words. Merge joins that walk both in step give the counts of the
parts on both sides of every cut, and of the longer phrases that extend a phrase by one word.

Only phrases that reach the least count take part. A first reading adds up fingerprints of all
phrases over the whole corpus and tells each block of texts which of its phrases can reach that
count; the phrases themselves are then counted exactly, by their bytes.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tripcast.llm import tally, textscan
from tripcast.llm.components import written

LONGEST = 4
#: Text whose words and phrases a task holds at once.
SLICE_BYTES = 1 << 19

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_OUTSIDE = _BREAK.copy()
_OUTSIDE[[0x20, 0x09]] = True
_SHORT = ~np.uint64(0xFF)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Pieces(NamedTuple):
    """All words of a slice, one space after each, and the piece of text that each stands in."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    piece: np.ndarray
    hashes: np.ndarray


def pieces(part: textscan.Slice) -> Pieces:
    """Lower-case the texts of a slice and split them into pieces and words."""
    data = _LOWER[part.data]
    inside = ~_OUTSIDE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[part.offsets] = True
    near = np.concatenate([[False], inside, [False]])
    starts = np.flatnonzero(inside & (~near[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (~near[2:] | edge[1:])) + 1
    row = np.searchsorted(part.offsets, starts, "right") - 1
    # Rows and breaks both start a new piece, so their running number tells pieces apart.
    piece = np.cumsum(_BREAK[data])[starts] + row if len(starts) else starts
    hashes = textscan.span_hash(textscan.prefix_hash(data), starts, ends)
    lengths = ends - starts + 1
    begins = np.cumsum(lengths) - lengths
    spaced = np.full(lengths.sum(), 0x20, np.uint8)
    kept = np.repeat(starts - begins, lengths) + np.arange(len(spaced))
    word = np.ones(len(spaced), bool)
    word[begins + lengths - 1] = False
    spaced[word] = data[kept[word]]
    return Pieces(spaced, begins, begins + lengths - 1, row, piece, hashes)


class Phrases(NamedTuple):
    """Occurrences of phrases of one length: their first words, and their fingerprints."""

    first: np.ndarray
    keys: np.ndarray


def phrases(found: Pieces, seeds: np.ndarray, longest: int) -> list[Phrases]:
    """All phrases of 1 to ``longest`` words; ``seeds`` tell the languages of the rows apart."""
    first = np.arange(len(found.starts))
    keys = textscan.mix(found.hashes ^ seeds[found.row])
    # Without the lowest byte fingerprints take less room on their way to be counted.
    result = [Phrases(first, keys & _SHORT)]
    for size in range(2, longest + 1):
        whole = first + size - 1 < len(found.starts)
        whole[whole] = found.piece[first[whole]] == found.piece[first[whole] + size - 1]
        first = first[whole]
        keys = textscan.mix(keys[whole] * np.uint64(3) + found.hashes[first + size - 1])
        result.append(Phrases(first, keys & _SHORT))
    return result


def _seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _texts_at(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings data[start:end]."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    bytes_at = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[bytes_at]))


def frequent_phrases(docs: DataFrame, least: int, id_column: str = "doc_id",
                     text_column: str = "text", lang_column: str = "lang",
                     longest: int = LONGEST) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (words) and exact count ``f`` of phrases found ``least`` times.

    A row of size 0 holds the number of all words of its language. Phrases never cross punctuation,
    line breaks or texts. A null text is empty, a null language reads as ``und``.
    """
    texts = docs.select(F.col(id_column).alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                        F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"))

    def read(block: pa.Table, langs: pa.DictionaryArray):
        """Words and phrases of a block, slice by slice: together they take far more room than its text."""
        seeds = np.array([_seed(x) for x in langs.dictionary.to_pylist()], np.uint64)
        seeds = seeds[langs.indices.to_numpy()]
        for part in textscan.slices(block["text"].combine_chunks(), SLICE_BYTES):
            found = pieces(part)
            yield part.first, found, phrases(found, seeds[part.first:part.first + part.rows], longest)

    def ask(block: pa.Table):
        langs = block["lang"].combine_chunks().dictionary_encode()
        every = np.concatenate([np.empty(0, np.uint64), *(
            p.keys for _, _, sizes in read(block, langs) for p in sizes)])
        every.sort()
        first = np.flatnonzero(np.concatenate([np.ones(len(every[:1]), bool), every[1:] != every[:-1]]))
        keys, counts = every[first], np.diff(first, append=len(every))
        return keys, counts, (keys, langs)

    def answer(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return (totals >= least).astype(np.int64)

    def finish(block: pa.Table, rest, answers: np.ndarray) -> pa.Table:
        keys, langs = rest
        keys, codes = keys[answers > 0], langs.indices.to_numpy()
        counted = []
        for first_row, found, sizes in read(block, langs):
            lang = codes[found.row + first_row]
            for size, some in enumerate(sizes, 1):
                at = np.minimum(np.searchsorted(keys, some.keys), max(len(keys) - 1, 0))
                first = some.first[keys[at] == some.keys] if len(keys) else some.first[:0]
                some = pa.table({
                    "lang": pa.array(lang[first].astype(np.int32)),
                    "phrase": _texts_at(found.data, found.starts[first],
                                        found.ends[first + size - 1])})
                some = some.group_by(["lang", "phrase"]).aggregate([([], "count_all")])
                counted.append(pa.table({
                    "lang": some["lang"], "phrase": some["phrase"],
                    "size": pa.array(np.full(len(some), size, np.int32)), "f": some["count_all"]}))
            words = np.bincount(lang, minlength=len(langs.dictionary))
            counted.append(pa.table({
                "lang": pa.array(np.arange(len(words), dtype=np.int32)),
                "phrase": pa.array([""] * len(words), pa.large_string()),
                "size": pa.array(np.zeros(len(words), np.int32)), "f": pa.array(words)}))
        whole = pa.concat_tables(counted).group_by(["lang", "phrase", "size"]).aggregate([("f", "sum")])
        return pa.table({"lang": langs.dictionary.take(whole["lang"].combine_chunks()).cast(pa.string()),
                         "phrase": whole["phrase"].cast(pa.string()), "size": whole["size"],
                         "f": whole["f_sum"].cast(pa.int64())})

    counted = tally.answered(texts, ask, answer, finish, "lang string, phrase string, size int, f long")
    return (counted.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f"))
            .where((F.col("f") >= least) | (F.col("size") == 0)))


def mine(docs: DataFrame, least: int = 30, top: int = 2000, cover: int = 80,
         id_column: str = "doc_id", text_column: str = "text",
         lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to 4 words per language, by how firmly their words hold together.

    A phrase of count ``a`` can be cut after each of its words but the last; ``l`` and ``r`` are the
    counts of both parts and floor(2000000 * a / (l + r)) rates the cut. The cut with the lowest
    rate counts, the first one of equals. A phrase goes if a longer one that holds it has at least
    ``cover`` percent of its count. Equal scores are ranked by count, then by phrase.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``. Repeated rows count again; no texts give no phrases.
    """
    counts = written(frequent_phrases(docs, least, id_column, text_column, lang_column), "phrase-counts")
    words = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    known = counts.where("size > 0")
    cuts = (known.where("size > 1")
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("head", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("tail", F.expr("substring(phrase, length(head) + 2)")))

    # Phrases in the order of their first words, then of their last words, each beside the counts.
    heads = known.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")).hint("merge")
    tails = known.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")).hint("merge")
    whole = F.lit(2_000_000).cast("decimal(19,0)") * F.col("f").cast("decimal(18,0)")
    parts = F.col("l").cast("decimal(18,0)") + F.col("r").cast("decimal(18,0)")
    rated = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
             .withColumns({"whole": whole, "parts": parts})
             .withColumn("score", F.expr("whole div parts")))
    best = rated.groupBy("lang", "phrase").agg(
        F.first("f").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # A phrase inside one that is longer by two words is also inside one longer by a single word.
    longer = (cuts.where("size > 2").select("lang", "f", F.explode(F.array(
        F.when(F.col("k") == F.col("size") - 1, F.col("head")),
        F.when(F.col("k") == 1, F.col("tail")))).alias("phrase"))
        .where("phrase IS NOT NULL").groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    kept = best.join(longer.hint("merge"), ["lang", "phrase"], "left").where(
        F.col("longer").isNull()
        | (F.lit(100).cast("decimal(19,0)") * F.col("longer") < F.lit(cover).cast("decimal(19,0)") * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
        F.col("cut.score").cast("long").alias("score"))
