"""How the tokens of two vocabularies line up in the same texts.

Both vocabularies spell the same bytes, so each token is a byte range. The ends of the shorter list
of tokens are searched in the longer one by galloping: from the place of a nearby end, the step
doubles until it passes the wanted one, and halving finds it from there. Ends that both lists have
cut a text into groups; the difference between the places of two neighbouring ends is the range of
tokens that overlap the token between them.

Each pair of overlapping tokens is a link. Links are counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

from tripcast.llm import chunked, tally, textscan

#: Every so many ends are looked up first; the ends between them gallop from there.
ANCHOR_STEP = 4


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of ``short``, the first place in ``long`` with at least that value.

    Both ascend, and ``long`` reaches the last value of ``short``.
    """
    anchors = np.searchsorted(long, short[::ANCHOR_STEP])
    low = np.repeat(anchors, ANCHOR_STEP)[:len(short)]
    high, step = low.copy(), 1
    rest = np.flatnonzero(long[high] < short)
    while len(rest):
        low[rest] = high[rest] + 1
        high[rest] = np.minimum(high[rest] + step, len(long) - 1)
        rest = rest[long[high[rest]] < short[rest]]
        step *= 2
    rest = np.flatnonzero(low < high)
    while len(rest):
        middle = (low[rest] + high[rest]) >> 1
        below = long[middle] < short[rest]
        low[rest[below]] = middle[below] + 1
        high[rest[~below]] = middle[~below]
        rest = rest[low[rest] < high[rest]]
    return low


class Alignment(NamedTuple):
    """Links between two token lists, and for each list the number of groups that end before a token."""

    left: np.ndarray
    right: np.ndarray
    left_group: np.ndarray
    right_group: np.ndarray


def align(left_ends: np.ndarray, right_ends: np.ndarray) -> Alignment:
    """Align two lists of tokens, given by the byte where each ends; both reach the same last byte."""
    if len(left_ends) > len(right_ends):
        right, left, right_group, left_group = align(right_ends, left_ends)
        return Alignment(left, right, left_group, right_group)
    if not len(left_ends):
        return Alignment(*[np.empty(0, np.int64)] * 4)
    last = gallop(left_ends, right_ends)
    common = right_ends[last] == left_ends
    first = np.concatenate([[0], last[:-1] + common[:-1]])
    counts = last - first + 1
    before = np.cumsum(counts) - counts
    left = np.repeat(np.arange(len(left_ends)), counts)
    right = np.arange(len(left)) + np.repeat(first - before, counts)
    left_group = np.cumsum(common) - common
    closes = np.zeros(len(right_ends), np.int64)
    closes[last[common]] = 1
    return Alignment(left, right, left_group, np.cumsum(closes) - closes)


class Side(NamedTuple):
    """Tokens of the rows of a slice in one vocabulary: ids, the row of each, and where it ends."""

    ids: np.ndarray
    row: np.ndarray
    ends: np.ndarray


def _side(encoder: chunked.Encoder, tokens: chunked.Tokens, kept: np.ndarray) -> Side:
    row = np.repeat(np.arange(len(kept)), np.diff(tokens.bounds))
    inside = kept[row]
    ids = tokens.ids[inside]
    return Side(ids, row[inside], np.cumsum(encoder.library.sizes[ids]))


def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number for a pair of ids; pairs with the same right id agree in the upper 32 bits."""
    right = right.astype(np.uint64)
    spread = right * np.uint64(2654435761) & np.uint64(0xFFFFFFFF)
    return spread << np.uint64(32) | right << np.uint64(16) | left.astype(np.uint64)


def _totals(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Twice the count of each pair, plus one if no pair with the same right id has a higher one."""
    right = keys >> np.uint64(16)
    first = np.concatenate([[True], right[1:] != right[:-1]])
    highest = np.maximum.reduceat(totals, np.flatnonzero(first))[np.cumsum(first) - 1]
    return totals * 2 + (totals == highest)


@lru_cache(maxsize=1)
def _spelling() -> pa.Array:
    """Every id below 65,536 in decimal with each of the signs that can follow it."""
    ids = [str(i) for i in range(1 << 16)]
    return pa.array([i + sign for sign in (",", "|", ";", "") for i in ids], pa.large_string())


def _spell(left: Side, right: Side, aligned: Alignment, rows: int, table: pa.Array) -> list[bytes]:
    """Groups of each row as text: ids of both sides, ``a1,a2|b1;a3|b2,b3``."""
    def last(group: np.ndarray) -> np.ndarray:
        return np.append(group[1:] != group[:-1], True)[:len(group)]

    groups = int(aligned.left_group[-1]) + 1 if len(left.ids) else 0
    lefts = np.cumsum(np.bincount(aligned.left_group, minlength=groups))
    rights = np.cumsum(np.bincount(aligned.right_group, minlength=groups))
    codes = np.empty(len(left.ids) + len(right.ids), np.int64)
    codes[np.arange(len(left.ids)) + np.append(0, rights)[aligned.left_group]] = (
        left.ids + (last(aligned.left_group).astype(np.int64) << 16))
    sign = np.where(last(right.row), 3, 2 * last(aligned.right_group)) << 16
    codes[np.arange(len(right.ids)) + lefts[aligned.right_group]] = right.ids + sign
    text = table.take(pa.array(codes))
    offsets = np.frombuffer(text.buffers()[1], np.int64)[:len(text) + 1]
    data = memoryview(text.buffers()[2] or b"")
    ends = np.cumsum(np.bincount(left.row, minlength=rows) + np.bincount(right.row, minlength=rows))
    edges = offsets[np.append(0, ends)].tolist()
    return [data[a:b] for a, b in zip(edges[:-1], edges[1:])]


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str,
                 id_column: str = "doc_id", text_column: str = "text",
                 with_groups: bool = True) -> DataFrame:
    """Align the tokens of every text in a byte-level (A) and a SentencePiece vocabulary (B).

    Both read a space and the text, in which names of special tokens are text like any other. Texts
    that are null or empty, or that a vocabulary does not spell byte by byte, have no tokens.

    Returns ``id_column``; ``n_a`` and ``n_b`` tokens; ``n_groups`` between common ends; ``n_links``;
    ``n_best``, the links whose pair of ids is linked most often of all pairs with that B id;
    ``count_sum``, the corpus-wide counts of all links' pairs added up; ``groups`` as text
    (``a1,a2|b1;a3|b2,b3``, null without ``with_groups``) and its ``groups_sha256``, which is empty
    without tokens. Vocabularies have at most 65,536 tokens. Repeated rows keep a row each.
    """
    names = [chunked.ship(docs, path) for path in (byte_vocabulary, piece_vocabulary)]
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def ask(block: pa.Table):
        encoders = (chunked.encoder(chunked.ByteLibrary, SparkFiles.get(names[0]), True),
                    chunked.encoder(chunked.PieceLibrary, SparkFiles.get(names[1])))
        column = block["text"].combine_chunks().cast(pa.large_string())
        spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), column,
                                             pa.scalar(" ", pa.large_string()))
        read, pairs = [], []
        for part in textscan.slices(spaced):
            coded = [encoder.encode(part) for encoder in encoders]
            kept = coded[0][1] & coded[1][1] & (np.diff(part.offsets) > 1)
            left, right = (_side(e, tokens, kept) for e, (tokens, _) in zip(encoders, coded))
            aligned = align(left.ends, right.ends)
            pair = (right.ids[aligned.right].astype(np.uint32) << np.uint32(16)
                    | left.ids[aligned.left].astype(np.uint32))
            read.append((part.rows, left, right, aligned, pair))
            pairs.append(np.unique(pair, return_counts=True))
        some = np.concatenate([p for p, _ in pairs] or [np.empty(0, np.uint32)])
        some, place = np.unique(some, return_inverse=True)
        counts = np.bincount(place, np.concatenate([c for _, c in pairs] or [[]]),
                             minlength=len(some)).astype(np.int64)
        keys = _key(some & np.uint32(0xFFFF), some >> np.uint32(16))
        order = np.argsort(keys)
        return keys[order], counts[order], (some, order, read)

    def finish(block: pa.Table, rest, answers: np.ndarray) -> pa.Table:
        some, order, read = rest
        values = np.empty(len(some), np.int64)
        values[order] = answers
        table, parts = _spelling(), []
        for rows, left, right, aligned, pair in read:
            value = values[np.searchsorted(some, pair)]
            row = left.row[aligned.left]
            edges = np.searchsorted(row, np.arange(rows + 1))
            per_row = lambda x: np.diff(np.append(0, np.cumsum(x))[edges])
            spelled = _spell(left, right, aligned, rows, table)
            closes = np.append(aligned.left_group[1:] != aligned.left_group[:-1], True)[:len(left.row)]
            parts.append(pa.table({
                "n_a": np.bincount(left.row, minlength=rows),
                "n_b": np.bincount(right.row, minlength=rows),
                "n_groups": np.bincount(left.row[closes], minlength=rows),
                "n_links": np.diff(edges), "n_best": per_row(value & 1),
                "count_sum": per_row(value >> 1),
                "groups": pa.array([str(s, "ascii") for s in spelled] if with_groups
                                   else [None] * rows, pa.string()),
                "groups_sha256": pa.array([hashlib.sha256(s).hexdigest() if len(s) else ""
                                           for s in spelled], pa.string())}))
        whole = pa.concat_tables(parts)
        return whole.add_column(0, "id", block["id"])

    kind = texts.schema["id"].dataType.simpleString()
    numbers = ", ".join(f"{c} long" for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))
    found = tally.answered(texts, ask, _totals, finish,
                           f"id {kind}, {numbers}, groups string, groups_sha256 string")
    return found.withColumnRenamed("id", id_column)
