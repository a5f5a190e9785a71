"""Encoding of whole texts with public tokenizer libraries, each distinct word only once.

A token of these vocabularies never goes on past the end of a word into white space. A text can thus
be cut where white space follows another character, and every piece has the same tokens wherever it
stands. Pieces are told apart by a hash of their bytes; only new ones go through the library.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripcast.llm import textscan
from tripcast.llm.bpe import byte_symbols

#: Distinct pieces and their ids that a worker keeps, at most; it then starts anew.
KEPT_PIECES = 500_000

JOINED_PIECES = 200
#: Stands for a space in the tokens of SentencePiece.
_MARK = "\u2581"
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


class Tokens(NamedTuple):
    """Ids of all tokens of a slice in text order, and each row's bounds among them."""

    ids: np.ndarray
    bounds: np.ndarray


class Coded(NamedTuple):
    """Ids of some pieces, how many each has, and whether their bytes spell the piece."""

    ids: np.ndarray
    counts: np.ndarray
    exact: np.ndarray


def _split(ids: list[int], sizes: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of joined pieces, and how many belong to each by the bytes that they stand for."""
    flat = np.asarray(ids, np.int32)
    ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
    return flat, np.diff(np.searchsorted(np.cumsum(sizes[flat]), ends) + 1, prepend=0)


class ByteLibrary:
    """Byte-level vocabulary of the ``tokenizers`` library; its tokens always spell the text.

    With ``plain_specials`` the names of special tokens in a text are text like any other. The
    vocabulary's rule for splitting text also parts letters from what follows them.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        import tokenizers

        # Spark already runs a task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = tokenizers.Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.library.encode_special_tokens = plain_specials
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.whole = [] if plain_specials else [name.encode() for name in special]
        tokens = {i: t.encode() for t, i in special.items()} | {
            i: bytes(map(byte_of.__getitem__, t))
            for t, i in spec["model"]["vocab"].items() if t not in special}
        self.token_bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.array([*map(len, self.token_bytes)], np.int64)

    def parts_letters(self, data: bytes) -> bool:
        """Whether a text can be cut after letters: not inside the name of a special token."""
        return not any(name in data for name in self.whole)

    def encode(self, pieces: list[bytes]) -> Coded:
        ids, counts = np.empty(0, np.int32), np.zeros(len(pieces), np.int64)
        follows = np.fromiter((_SPACE[p[0]] for p in pieces), bool, len(pieces))
        parts = [[], []]
        for piece, follow in zip(pieces, follows.tolist()):
            parts[follow].append(piece)
        if parts[1]:
            # The library takes many short texts in less time than a long one.
            joined = self.library.encode_batch_fast(
                [b"".join(parts[1][i:i + JOINED_PIECES]).decode()
                 for i in range(0, len(parts[1]), JOINED_PIECES)], add_special_tokens=False)
            ids, counts[follows] = _split([*chain.from_iterable(e.ids for e in joined)],
                                          self.sizes, parts[1])
        if not parts[0]:
            return Coded(ids, counts, np.ones(len(pieces), bool))
        # What starts a text has no white space in front that would part it from other pieces.
        first = [e.ids for e in self.library.encode_batch(
            [p.decode() for p in parts[0]], add_special_tokens=False)]
        counts[~follows] = [*map(len, first)]
        flat = np.empty(counts.sum(), np.int32)
        later = np.repeat(follows, counts)
        flat[later], flat[~later] = ids, [*chain.from_iterable(first)]
        return Coded(flat, counts, np.ones(len(pieces), bool))


class PieceLibrary:
    """SentencePiece vocabulary with byte fallback, for texts that start with a space.

    The library adds that space itself; here it is part of the text.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        tokens = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any(_MARK in t.lstrip(_MARK) for t in tokens):
            raise ValueError("a token goes on past white space, so texts cannot be cut there")
        self.token_bytes = [
            bytes([int(t[3:-1], 16)]) if self.library.is_byte(i) else t.replace(_MARK, " ").encode()
            for i, t in enumerate(tokens)]
        self.sizes = np.array([*map(len, self.token_bytes)], np.int64)
        self.lead = len(self.library.encode("a"))

    def parts_letters(self, data: bytes) -> bool:
        return False

    def _ids(self, piece: bytes) -> list[int]:
        # A letter in front takes the added space and never joins the white space that follows it.
        return self.library.encode("a" + piece.decode(), num_threads=1)[self.lead:]

    def _spells(self, ids: list[int], piece: bytes) -> bool:
        return b"".join(map(self.token_bytes.__getitem__, ids)) == piece

    def encode(self, pieces: list[bytes]) -> Coded:
        whole = b"".join(pieces)
        ids = self._ids(whole)
        if self._spells(ids, whole):
            return Coded(*_split(ids, self.sizes, pieces), np.ones(len(pieces), bool))
        if len(pieces) == 1:
            return Coded(np.asarray(ids, np.int32), np.array([len(ids)]), np.zeros(1, bool))
        # A piece that its tokens do not spell is found by halving.
        half = len(pieces) // 2
        return Coded(*map(np.concatenate, zip(self.encode(pieces[:half]), self.encode(pieces[half:]))))


def cuts(part: textscan.Slice, after_letters: bool = False) -> np.ndarray:
    """Starts of all pieces of a slice: rows, and white space after anything else.

    With ``after_letters`` also other signs and digits that follow a letter (within ASCII).
    """
    data = part.data
    if not len(data):
        return np.empty(0, np.int64)
    space = _SPACE[data]
    start = np.zeros(len(data), bool)
    start[1:] = space[1:] & (data[:-1] > 0x20)
    # White space outside ASCII ends in these bytes; a run that starts with it stays whole.
    if (data >= 0x80).any():
        padded = np.concatenate([np.zeros(3, np.uint8), data])
        third, second, last = padded[:-3], padded[1:-2], padded[2:-1]
        wide = ((second == 0xC2) & ((last == 0x85) | (last == 0xA0))
                | (third == 0xE2) & ((second == 0x80) | (second == 0x81))
                | (third == 0xE1) & (second == 0x9A) | (third == 0xE3) & (second == 0x80))
        start &= ~wide
    if after_letters:
        letter = _LETTER[data]
        start[1:] |= letter[:-1] & ~letter[1:] & (data[1:] < 0x80)
    start[part.offsets[:-1][part.offsets[:-1] < part.offsets[1:]]] = True
    return np.flatnonzero(start)


class Encoder:
    """Encodes slices with one of the libraries and remembers the pieces it has met."""

    def __init__(self, library: ByteLibrary | PieceLibrary):
        self.library = library
        self.forget()

    def forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.place = np.empty(0, np.int64)
        self.starts = np.zeros(1, np.int64)
        self.exact = np.empty(0, bool)
        self.flat = np.empty(0, np.int32)

    def learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        """Encode new pieces and remember them."""
        coded = self.library.encode(pieces)
        at = np.searchsorted(self.keys, keys)
        self.place = np.insert(self.place, at, np.arange(len(keys)) + len(self.keys))
        self.keys = np.insert(self.keys, at, keys)
        self.exact = np.concatenate([self.exact, coded.exact])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(coded.counts)])
        self.flat = np.concatenate([self.flat, coded.ids])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is known, and its place among the known ones."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, self.place[at]

    def encode(self, part: textscan.Slice) -> tuple[Tokens, np.ndarray]:
        """Tokens of every row, and whether they spell the row's bytes."""
        data = part.data.tobytes()
        starts = cuts(part, self.library.parts_letters(data))
        ends = np.append(starts[1:], len(part.data))[:len(starts)]
        hashes = textscan.span_hash(textscan.prefix_hash(part.data), starts, ends)
        keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        known, place = self.find(keys)
        if len(self.keys) + (~known).sum() > KEPT_PIECES:
            self.forget()
            known[:] = False
        if not known.all():
            new = first[~known]
            # New pieces get the places after those that are kept, in the order of their keys.
            place[~known] = len(self.keys) + np.arange(len(new))
            self.learn(keys[~known], [data[a:b] for a, b in zip(starts[new].tolist(),
                                                                 ends[new].tolist())])
        place = place[inverse]
        lengths = (self.starts[1:] - self.starts[:-1])[place]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.flat[np.repeat(self.starts[place] - total[:-1], lengths) + np.arange(total[-1])]
        rows = np.searchsorted(starts, part.offsets)
        wrong = np.concatenate([[0], np.cumsum(~self.exact[place])])[rows]
        return Tokens(ids, total[rows]), wrong[1:] == wrong[:-1]


def id_lists(tokens: Tokens) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(tokens.bounds, pa.int32()), pa.array(tokens.ids))


@lru_cache(maxsize=2)
def encoder(library: type, path: str, *settings) -> Encoder:
    """The encoder of a worker, kept with all it has learned for the tasks that follow."""
    return Encoder(library(path, *settings))


def ship(docs: DataFrame, path: str) -> str:
    """Send a vocabulary file to every executor; returns its name there."""
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)
