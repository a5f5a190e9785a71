"""Corpus-wide totals for the keys of each text, without a table that a task or the driver holds.

Texts are dealt into blocks of bounded size. A block sends the distinct keys that it holds, with its
own counts, to shards by range of key. A shard adds up what all blocks sent and answers each of them
in the order of its keys. The block is then read a second time, now with an answer for each key.
Blocks and shards grow in number with the texts, not in size; a key that all texts hold costs its
shard one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tripcast.llm.bpe import give_back_memory

BLOCK_BYTES = 4 << 20


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each key; ascending keys have ascending shards."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _pack(keys: np.ndarray) -> bytes:
    """Keys as planes of bytes, highest first: the upper planes of ascending keys compress well."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8).T[::-1].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes[::-1].T).view("<u8").ravel()


def _tidy(step: Callable[..., pa.Table], *tables: pa.Table) -> pa.Table:
    """Result of a step, whose working memory then goes back to the system."""
    result = step(*tables)
    give_back_memory()
    return result


def answered(texts: DataFrame, ask: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, Any]],
             answer: Callable[[np.ndarray, np.ndarray], np.ndarray],
             finish: Callable[[pa.Table, Any, np.ndarray], pa.Table], schema: str,
             text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Process ``texts`` block by block with corpus-wide answers for the keys of each block.

    Rows are dealt by all their columns, so one of them should tell repeated texts apart. The order
    of a block's rows can differ between both readings.

    * ``ask(block)`` gives the block's distinct keys (uint64, ascending), their counts, and whatever
      ``finish`` needs besides; it runs on each reading and must give the same keys.
    * ``answer(keys, totals)`` gives one value for each distinct key of a shard. Keys that agree in
      their upper 32 bits always share a shard.
    * ``finish(block, rest, answers)`` returns rows of ``schema``; answers are in the order of keys.
    """
    size = texts.agg(F.sum(F.coalesce(F.octet_length(text_column), F.lit(0)) + 8)).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    dealt = texts.withColumn("block", F.pmod(F.xxhash64(*texts.columns), F.lit(blocks)).cast("int"))

    def send(block: pa.Table) -> pa.Table:
        keys, counts, _ = ask(block)
        edges = np.searchsorted(_shard(keys, blocks), np.arange(blocks + 1))
        some = np.flatnonzero(np.diff(edges))
        parts = [slice(edges[i], edges[i + 1]) for i in some]
        return pa.table({
            "shard": pa.array(some.astype(np.int32)),
            "block": pa.array(np.full(len(some), block["block"][0].as_py(), np.int32)),
            "keys": pa.array([_pack(keys[p]) for p in parts], pa.binary()),
            "counts": pa.array([_pack(counts[p]) for p in parts], pa.binary())})

    def reply(shard: pa.Table) -> pa.Table:
        sent = [_unpack(k.as_py()) for k in shard["keys"]]
        counts = np.concatenate([_unpack(c.as_py()) for c in shard["counts"]]).view(np.int64)
        keys = np.concatenate(sent)
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        values = answer(ordered[first], np.add.reduceat(counts[order], np.flatnonzero(first)))
        back = np.empty(len(keys), values.dtype)
        back[order] = values[np.cumsum(first) - 1]
        parts = np.split(back, np.cumsum([len(k) for k in sent])[:-1])
        return pa.table({
            "block": shard["block"], "shard": shard["shard"],
            "answers": pa.array([_pack(p.astype(np.int64)) for p in parts], pa.binary())})

    def close(block: pa.Table, replies: pa.Table) -> pa.Table:
        if not block.num_rows:
            raise ValueError("answers without a block: its texts changed between two reads")
        keys, _, rest = ask(block)
        parts = [_unpack(a.as_py()) for a in replies.sort_by("shard")["answers"]]
        answers = np.concatenate(parts).view(np.int64) if parts else np.empty(0, np.int64)
        if len(answers) != len(keys):
            raise ValueError("the texts of a block changed between two reads")
        return finish(block, rest, answers)

    sent = dealt.groupBy("block").applyInArrow(
        lambda block: _tidy(send, block), "shard int, block int, keys binary, counts binary")
    replies = sent.groupBy("shard").applyInArrow(
        lambda shard: _tidy(reply, shard), "block int, shard int, answers binary")
    return dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        lambda block, replies: _tidy(close, block, replies), schema)
