"""Language identification by a bidirectional gated recurrent network over UTF-8 bytes.

The network labels every byte of a text, reading windows of fixed length forwards and backwards, and
a document's language is the one of highest mean probability over all its bytes. It is trained in
NumPy by backpropagation through time on a bounded sample of documents with a known language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from tripcast.llm import textscan

HIDDEN = 8
WINDOW = 64
TRAINING_TEXTS = 2000
UNKNOWN = "und"
_PADDING = 256


class Network(NamedTuple):
    """Per direction: input table (byte -> 3 gates), recurrent weights; then the output layer."""

    languages: list[str]
    inputs: list[np.ndarray]
    recurrent: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


def _states(symbols: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray,
            keep: list | None = None) -> np.ndarray:
    """Hidden states (time, row, unit) over symbols (time, row); ``keep`` collects gate values."""
    size = recurrent.shape[0]
    state = np.zeros((symbols.shape[1], size), np.float32)
    states = np.empty((*symbols.shape, size), np.float32)
    for time, symbol in enumerate(symbols):
        given, carried = inputs[symbol], state @ recurrent
        gates = _sigmoid(given[:, :2 * size] + carried[:, :2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        fresh = np.tanh(given[:, 2 * size:] + reset * carried[:, 2 * size:])
        if keep is not None:
            keep.append((state, carried[:, 2 * size:], update, reset, fresh))
        state = state + update * (fresh - state)
        states[time] = state
    return states


def _probabilities(symbols: np.ndarray, net: Network) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities of each position, and the states they come from."""
    both = np.concatenate([_states(symbols, net.inputs[0], net.recurrent[0]),
                           _states(symbols[::-1], net.inputs[1], net.recurrent[1])[::-1]], axis=2)
    odds = np.exp(both @ net.output + net.bias)
    return odds / odds.sum(axis=2, keepdims=True), both


def _gradients(symbols: np.ndarray, labels: np.ndarray, net: Network) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
    size = net.recurrent[0].shape[0]
    kept: list[list] = [[], []]
    both = np.concatenate(
        [_states(symbols, net.inputs[0], net.recurrent[0], kept[0]),
         _states(symbols[::-1], net.inputs[1], net.recurrent[1], kept[1])[::-1]], axis=2)
    logits = both @ net.output + net.bias
    odds = np.exp(logits - logits.max(axis=2, keepdims=True))
    error = odds / odds.sum(axis=2, keepdims=True)
    error[:, np.arange(len(labels)), labels] -= 1
    error *= (symbols != _PADDING)[:, :, None] / np.float32(symbols.size)
    output = np.einsum("trh,trl->hl", both, error)
    pulls = error @ net.output.T
    result = []
    for side in range(2):
        order = symbols if side == 0 else symbols[::-1]
        pull = pulls[:, :, :size] if side == 0 else pulls[::-1, :, size:]
        inputs, recurrent = np.zeros_like(net.inputs[side]), np.zeros_like(net.recurrent[side])
        back = np.zeros_like(pull[0])
        for time in range(len(order) - 1, -1, -1):
            state, carried, update, reset, fresh = kept[side][time]
            back = back + pull[time]
            to_fresh = back * update * (1 - fresh * fresh)
            to_update = back * (fresh - state) * update * (1 - update)
            to_reset = to_fresh * carried * reset * (1 - reset)
            np.add.at(inputs, order[time], np.concatenate([to_update, to_reset, to_fresh], axis=1))
            to_carried = np.concatenate([to_update, to_reset, to_fresh * reset], axis=1)
            recurrent += state.T @ to_carried
            back = back * (1 - update) + to_carried @ net.recurrent[side].T
        result += [inputs, recurrent]
    return [*result, output, error.sum(axis=(0, 1))]


def train(texts: list[str], languages: list[str], steps: int = 400, rows: int = 192,
          rate: float = 0.02, seed: int = 5) -> Network:
    """Fit a network to windows drawn from the texts, each language equally often (Adam)."""
    random = np.random.default_rng(seed)
    names = sorted(set(languages))
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    by_name = [[d for d, name in zip(data, languages) if name == own] for own in names]
    draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    net = Network(names, [draw(257, 3 * HIDDEN) for _ in range(2)],
                  [draw(HIDDEN, 3 * HIDDEN) for _ in range(2)],
                  draw(2 * HIDDEN, len(names)), np.zeros(len(names), np.float32))
    weights = [net.inputs[0], net.recurrent[0], net.inputs[1], net.recurrent[1], net.output,
               net.bias]
    means = [np.zeros_like(w) for w in weights]
    squares = [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        labels = random.integers(len(names), size=rows)
        symbols = np.full((WINDOW, rows), _PADDING)
        for row, label in enumerate(labels):
            text = by_name[label][random.integers(len(by_name[label]))]
            start = random.integers(max(1, len(text) - WINDOW // 2))
            piece = text[start:start + WINDOW]
            symbols[:len(piece), row] = piece
        for weight, mean, square, slope in zip(weights, means, squares,
                                               _gradients(symbols, labels, net)):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            scale = rate * (1 - step / (steps + 1)) / (1 - 0.9 ** step)
            weight -= (scale * mean / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
                       ).astype(np.float32)
    return net


def label_slice(part: textscan.Slice, net: Network, rows: int = 4096) -> np.ndarray:
    """Mean language probabilities of each row of a slice, over all of its bytes."""
    sizes = np.diff(part.offsets)
    pieces = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(part.rows), pieces)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = part.offsets[owner] + place * WINDOW
    ends = part.offsets[owner + 1]
    total = np.zeros((part.rows, len(net.languages)))
    for first in range(0, len(owner), rows):
        at = starts[first:first + rows] + np.arange(WINDOW)[:, None]
        inside = at < ends[first:first + rows]
        symbols = np.where(inside, part.data[np.minimum(at, len(part.data) - 1)], _PADDING)
        found = np.einsum("trl,tr->rl", _probabilities(symbols, net)[0],
                          inside.astype(np.float32))
        mine = owner[first:first + rows]
        for column in range(total.shape[1]):
            total[:, column] += np.bincount(mine, found[:, column], minlength=part.rows)
    return total / np.maximum(sizes, 1)[:, None]


def fit(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text",
        language_column: str = "lang", sample: int = TRAINING_TEXTS) -> Network | None:
    """Train on at most ``sample`` documents that satisfy ``learn`` and have text and language.

    The sample is the ids of lowest hash, so it does not depend on row order. Returns None if no
    document qualifies.
    """
    usable = docs.where(learn & F.col(language_column).isNotNull() & (F.length(text_column) > 0))
    chosen = (usable.select(F.col(id_column).alias("__id")).orderBy(F.xxhash64("__id"))
              .limit(sample).distinct())
    rows = (usable.join(F.broadcast(chosen), usable[id_column] == chosen["__id"])
            .select("__id", usable[text_column].alias("__text"),
                    usable[language_column].alias("__lang")).collect())
    rows = sorted(rows, key=lambda r: (r["__id"], r["__lang"], r["__text"]))
    return train([r["__text"] for r in rows], [r["__lang"] for r in rows]) if rows else None


def identify(docs: DataFrame, net: Network | None, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """``id_column``, ``lang_pred`` and ``score`` (its mean probability) for each document.

    Null texts and texts without any letter are ``und`` with score 0, and so is every text if the
    network is None. Repeated rows keep a row each.
    """
    letters = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    chosen = docs.select(F.col(id_column), F.when(letters, F.col(text_column)).alias("__text"))
    schema = T.StructType([chosen.schema[0], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            names, scores = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
            for part in textscan.slices(batch.column(1)) if net else ():
                mean = label_slice(part, net)
                rows = slice(part.first, part.first + part.rows)
                names[rows] = np.array(net.languages, object)[mean.argmax(axis=1)]
                scores[rows] = np.minimum(mean.max(axis=1), 1)
            names[~known], scores[~known] = UNKNOWN, 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                names=schema.names)

    return chosen.mapInArrow(run, schema)
