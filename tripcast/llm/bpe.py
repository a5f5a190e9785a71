"""Byte-pair encoding of whole texts with a public word-level vocabulary, and its decoding.

The vocabulary file is JSON of the ``tokenizers`` format: lower-cased NFC text is split into words,
words into UTF-8 bytes written as characters, and a word's last symbol carries the end-of-word mark.

Merging keeps a segment tree over each word's adjacent pairs. A leaf holds the pair's merge rank and
position, a node the smaller of its children, so the root is the leftmost pair of lowest rank. One
merge changes three leaves and the nodes above them. Words of like length share NumPy arrays, so one
step merges a pair in every word that still has one. In long words, such as gene sequences, a step
merges all pairs that share the root's rank, which the tree finds without a look at other leaves.
"""

from __future__ import annotations

import ctypes
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, types as T

KEPT_WORDS = 400_000
BATCH_TEXT = 2 << 20
#: Words of more bytes merge all pairs of one rank in a step.
LONG_WORD = 64
_NONE = np.int64(1 << 62)


def byte_symbols() -> list[str]:
    """One printable character for each byte, by the rule of byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes texts by a vocabulary file, remembering the words it has met."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner = np.array([vocabulary[s] for s in symbols], np.int64)
        self.last = np.array([vocabulary[s + suffix] for s in symbols], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        # Pairs of one rank can merge together if no merge uses a symbol that it or a later one makes.
        made = {symbol: rank for rank, symbol in enumerate(self.merged.tolist())}
        self.in_order = all(max(made.get(vocabulary[a], -1), made.get(vocabulary[b], -1)) < rank
                            for rank, (a, b) in enumerate(pairs))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        splitter = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                        if p["type"] == "Split")
        self.splitter = regex.compile(splitter.replace(r"\s", r"\p{White_Space}"))
        self.forget()

    def forget(self) -> None:
        self.codes = {token: code for code, token in enumerate(self.special)}
        self.flat = np.array([*self.special.values()], np.int32)
        self.starts = np.arange(len(self.special) + 1)

    def split(self, text: str) -> list[str]:
        """The words of a text; special tokens stand for themselves."""
        if self.special_pattern and "<" in text and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return [*chain.from_iterable([p] if p in self.special else self.words(p)
                                         for p in parts)]
        return self.words(text)

    def words(self, text: str) -> list[str]:
        # Lower-casing goes character by character, without the rule for a final sigma.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.splitter.findall(text)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, or _NONE."""
        keys = left << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0),
                        self.ranks[at], _NONE)

    @staticmethod
    def lowest_pairs(tree: np.ndarray, rows: np.ndarray,
                     after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, place, rank) of the pairs that share their root's rank, without overlaps."""
        width = tree.shape[1] // 2
        rank = tree[rows, 1] // width
        node = np.ones(len(rows), np.int64)
        while node[0] < width:
            rows, rank, node = np.repeat(rows, 2), np.repeat(rank, 2), np.repeat(2 * node, 2)
            node[1::2] += 1
            low = tree[rows, node] < (rank + 1) * width
            rows, rank, node = rows[low], rank[low], node[low]
        here = node - width
        # In a run of one symbol each pair overlaps the next: every other one merges, from the left.
        place = np.arange(len(here))
        fresh = np.ones(len(here), bool)
        fresh[1:] = (rows[1:] != rows[:-1]) | (after[rows[:-1], here[:-1]] != here[1:])
        chosen = (place - np.maximum.accumulate(np.where(fresh, place, 0))) % 2 == 0
        return rows[chosen], here[chosen], rank[chosen]

    def merge(self, ids: np.ndarray) -> np.ndarray:
        """Apply all merges to rows of symbols, padded with -1 to a power of two; gaps become -1."""
        count, width = ids.shape
        after = np.tile(np.arange(1, width + 1), (count, 1))
        before = np.tile(np.arange(-1, width - 1), (count, 1))
        ids = np.concatenate([ids, np.full((count, 1), -1, np.int64)], axis=1)
        before = np.concatenate([before, np.zeros((count, 1), np.int64)], axis=1)
        tree = np.full((count, 2 * width), _NONE)
        rank = self.rank(ids[:, :-1], ids[:, 1:])
        tree[:, width:] = np.where(rank < _NONE, rank * width + np.arange(width), _NONE)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2],
                                                   tree[:, level + 1:2 * level:2])
            level //= 2
        together = self.in_order and width > LONG_WORD
        while True:
            rows = np.flatnonzero(tree[:, 1] < _NONE)
            if not len(rows):
                return ids[:, :-1]
            if together:
                rows, here, rank = self.lowest_pairs(tree, rows, after)
            else:
                rank, here = np.divmod(tree[rows, 1], width)
            gone = after[rows, here]
            beyond = after[rows, gone]
            ids[rows, here] = self.merged[rank]
            ids[rows, gone] = -1
            after[rows, here] = beyond
            before[rows, beyond] = here
            prior = before[rows, here]
            tree[rows, width + gone] = _NONE
            rank = self.rank(ids[rows, here], ids[rows, beyond])
            tree[rows, width + here] = np.where(rank < _NONE, rank * width + here, _NONE)
            # The first symbol has no pair before it; its own leaf is then written once more.
            first = prior < 0
            rank = np.where(first, rank, self.rank(ids[rows, prior], ids[rows, here]))
            prior = np.where(first, here, prior)
            tree[rows, width + prior] = np.where(rank < _NONE, rank * width + prior, _NONE)
            nodes = [width + here, width + gone, width + prior]
            while nodes[0][0] > 1:
                nodes = [node >> 1 for node in nodes]
                for node in nodes:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def learn(self, words: list[str]) -> None:
        """Encode new words and remember their ids."""
        data = [w.encode() for w in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        joined = np.frombuffer(b"".join(data), np.uint8)
        ends = np.cumsum(sizes)
        symbols = self.inner[joined]
        symbols[ends - 1] = self.last[joined[ends - 1]]
        classes = np.maximum(1, np.ceil(np.log2(np.maximum(sizes, 2)))).astype(int)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for bits in np.unique(classes):
            width = 1 << int(bits)
            among = np.flatnonzero(classes == bits)
            step = max(1, (1 << 18) // width)
            for part in (among[i:i + step] for i in range(0, len(among), step)):
                place = np.arange(width)
                at = (ends - sizes)[part, None] + place
                inside = place < sizes[part, None]
                ids = self.merge(np.where(inside, symbols[np.minimum(at, len(symbols) - 1)], -1))
                row, column = np.nonzero(ids >= 0)
                found.append((part[row], ids[row, column]))
        word = np.concatenate([w for w, _ in found])
        order = np.argsort(word, kind="stable")
        ids = np.concatenate([i for _, i in found])[order].astype(np.int32)
        lengths = np.bincount(word, minlength=len(words))
        base = len(self.codes)
        self.codes.update(zip(words, range(base, base + len(words))))
        self.flat = np.concatenate([self.flat, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each text; a null text reads as empty."""
        split = [self.split(text) if text else [] for text in texts]
        new = {*chain.from_iterable(split)}.difference(self.codes)
        if len(self.codes) + len(new) > KEPT_WORDS:
            self.forget()
            new = {*chain.from_iterable(split)}.difference(self.codes)
        if new:
            self.learn([*new])
        counts = np.fromiter(map(len, split), np.int64, len(split))
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(split)), np.int64,
                            counts.sum())
        lengths = (self.starts[1:] - self.starts[:-1])[codes]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.flat[np.repeat(self.starts[codes] - total[:-1], lengths) + np.arange(total[-1])]
        offsets = total[np.concatenate([[0], np.cumsum(counts)])]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def _text_slices(column: pa.Array) -> Iterator[pa.Array]:
    """Slices of a column of about BATCH_TEXT characters, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(column):
        limit = (sizes[first - 1] if first else 0) + BATCH_TEXT
        last = max(first + 1, int(np.searchsorted(sizes, limit, "right")))
        yield column.slice(first, last - first)
        first = last


def _ship(docs: DataFrame, vocabulary: str) -> str:
    """Send the vocabulary file to every executor; returns its name there."""
    docs.sparkSession.sparkContext.addFile(vocabulary)
    return os.path.basename(vocabulary)


def _encoding(name: str, kept: int, names: list[str]):
    """Replaces the text that follows ``kept`` other columns by its ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(SparkFiles.get(name))
        for batch in batches:
            first = 0
            for part in _text_slices(batch.column(kept)):
                ids = encoder.encode(part.to_pylist())
                others = [batch.column(i).slice(first, len(part)) for i in range(kept)]
                first += len(part)
                yield pa.RecordBatch.from_arrays([*others, ids], names=names)
    return run


def _decoding(name: str, at: int, names: list[str]):
    """Adds the text of the ids in column ``at``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            spec = json.load(file)
        words = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens: list = [None] * (max(words.values()) + 1)
        for token, place in words.items():
            tokens[place] = token
        table = pa.array(tokens, pa.string())
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                ids = part.column(at)
                counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                text = pc.binary_join(
                    pa.ListArray.from_arrays(offsets, table.take(ids.flatten())), " ")
                yield pa.RecordBatch.from_arrays([*part.columns, text], names=names)
    return run


def encode_texts(docs: DataFrame, vocabulary: str, text_column: str = "text",
                 output: str = "token_ids") -> DataFrame:
    """``docs`` with ``output`` (array of int) in place of ``text_column``.

    Null and empty texts get an empty array. All other columns stay as they are, and repeated rows
    keep a row each. The time grows with the length of the text, long words included.
    """
    kept = [c for c in docs.columns if c not in (text_column, output)]
    schema = T.StructType([*(docs.schema[c] for c in kept),
                           T.StructField(output, T.ArrayType(T.IntegerType()))])
    return docs.select(*kept, text_column).mapInArrow(
        _encoding(_ship(docs, vocabulary), len(kept), schema.names), schema)


def decode_ids(docs: DataFrame, vocabulary: str, ids_column: str = "token_ids",
               output: str = "decoded") -> DataFrame:
    """``docs`` with the text ``output`` added: the ids' tokens in order, joined by one space.

    The vocabulary has no decoder of its own, so byte symbols and end-of-word marks stay visible.
    A null array gives an empty text.
    """
    kept = [c for c in docs.columns if c != output]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(output, T.StringType())])
    return docs.select(*kept).mapInArrow(
        _decoding(_ship(docs, vocabulary), kept.index(ids_column), schema.names), schema)


def give_back_memory() -> None:
    """Hand freed memory to the system: workers outlive their tasks and wait for others."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def encode_and_decode(docs: DataFrame, vocabulary: str, text_column: str = "text",
                      ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with ``ids`` and ``decoded`` in place of ``text_column``, as the two steps give them.

    Both run in one Python worker per task, where two steps in a row would take two.
    """
    kept = [c for c in docs.columns if c not in (text_column, ids, decoded)]
    schema = T.StructType([
        *(docs.schema[c] for c in kept), T.StructField(ids, T.ArrayType(T.IntegerType())),
        T.StructField(decoded, T.StringType())])
    name = _ship(docs, vocabulary)
    encode = _encoding(name, len(kept), schema.names[:-1])
    decode = _decoding(name, len(kept), schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from decode(encode(batches))
        give_back_memory()

    return docs.select(*kept, text_column).mapInArrow(run, schema)
