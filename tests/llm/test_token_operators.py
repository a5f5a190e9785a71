"""Collocations, token files and token alignment on made-up texts, against plain versions."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_text_operators import SCHEMA, odd_texts
from tripcast.llm import bpe, chunked, collocations, id_files, queries, textscan, token_alignment
from tripcast.session import work_dir

LANGS = ["en", "de", None]


def texts() -> list[tuple]:
    """Texts with many repeated phrases, breaks and upper case, besides the odd ones."""
    source = random.Random(4)
    words = ["a", "b", "Big", "big", "é", "new york", "c-d", " x"]
    made = [(100 + i, "".join(source.choice(words) + source.choice([" ", " ", " ", "\t", ", ", "\n", "."])
                              for _ in range(60))) for i in range(40)]
    return [(i, t, LANGS[n % 3]) for n, (i, t) in enumerate([r for r in odd_texts() if r[0] != 9] + made)]


def plain_collocations(rows, least, top, cover=80):
    counts, words = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, 5):
                counts[lang or "und"].update(
                    tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        known, ranked = {p: a for p, a in f.items() if a >= least and len(p) > 1}, []
        inside = {p[i:i + k] for p, a in known.items() for k in range(2, len(p))
                  for i in range(len(p) - k + 1) if 100 * a >= cover * f[p[i:i + k]]}
        for p, a in known.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return out


@pytest.mark.parametrize("least, top", [(3, 2000), (12, 5)])
def test_collocations_equal_plain_counts(spark, least, top):
    table = spark.createDataFrame(texts(), "doc_id long, text string, lang string").repartition(3)
    found = [tuple(r) for r in collocations.mine(table, least, top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()]
    expected = plain_collocations(texts(), least, top)
    assert sorted(found) == sorted(expected) and len(found) > 10
    assert collocations.mine(table.limit(0)).count() == 0


@pytest.mark.parametrize("most", [1, 2, 60, 50_257, 1 << 29, 1 << 63])
def test_packed_numbers_come_back(most):
    source = np.random.default_rng(1)
    for total in (0, 1, 119, 1024, 1025, 9000):
        values = source.integers(0, most, total, dtype=np.uint64)
        values[source.random(total) < 0.4] = 0
        packed = id_files.pack(values)
        assert (id_files.unpack(packed, total) == values).all()
        assert (len(packed.escapes) > 0) == bool(total and values.max() >> np.uint64(60))


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_hold_every_text_in_order(spark, monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    monkeypatch.setattr(id_files, "FILE_BYTES", 20_000)
    special = [(200, "<|endoftext|>hi <|endoftext|> x<|endoftext|>", "x", 1, "y"), (-5, "don't\n\n  we'll ", "x", 1, "y")]
    table = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in odd_texts()] + special, SCHEMA)
    folder = work_dir(spark, "test-token-files")
    id_files.write_ids(table.repartition(3), vocabulary("byte_bpe_50k.json"), folder)
    found = id_files.with_starts(id_files.read_ids(spark, folder), group=2).orderBy("start").collect()
    library = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rows = sorted(table.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start = 0
    for row, got in zip(rows, found, strict=True):
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert (got.document, got.start, got.n_tokens, got.ids) == (row.doc_id, start, len(ids), ids)
        assert got.crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len({r.file for r in found}) > 2
    empty = work_dir(spark, "test-token-files")
    id_files.write_ids(table.limit(0), vocabulary("byte_bpe_50k.json"), empty)
    assert id_files.with_starts(id_files.read_ids(spark, empty)).count() == 0


def plain_alignment(rows) -> dict:
    """Tokens of both libraries walked side by side."""
    import sentencepiece
    import tokenizers
    library = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    spelled = (chunked.ByteLibrary(vocabulary("byte_bpe_50k.json")).token_bytes,
               chunked.PieceLibrary(vocabulary("piece_bpe_32k.model")).token_bytes)
    links, groups, counts = {}, {}, collections.Counter()
    for key, text in rows:
        sides = library.encode(f" {text or ''}", add_special_tokens=False).ids, pieces.encode(text or "")
        links[key], groups[key] = [], []
        if not text or any(b"".join(map(s.__getitem__, ids)) != f" {text}".encode()
                           for s, ids in zip(spelled, sides)):
            continue
        ends = [np.cumsum([len(s[i]) for i in ids]) for s, ids in zip(spelled, sides)]
        at, group = [0, 0], ([sides[0][0]], [sides[1][0]])
        while at[0] < len(sides[0]):
            here = [int(e[i]) for e, i in zip(ends, at)]
            links[key].append((sides[0][at[0]], sides[1][at[1]]))
            if here[0] == here[1]:
                groups[key].append(group)
                group = ([], [])
            for side in (0, 1):
                if here[side] == min(here):
                    at[side] += 1
                    group[side].extend(sides[side][at[side]:at[side] + 1])
        counts.update(links[key])
    best = collections.Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    joined = lambda ids: ",".join(map(str, ids))
    return {k: (sum(len(a) for a, _ in groups[k]), sum(len(b) for _, b in groups[k]), len(groups[k]),
                len(found), sum(counts[x] == best[x[1]] for x in found), sum(counts[x] for x in found),
                ";".join(f"{joined(a)}|{joined(b)}" for a, b in groups[k])) for k, found in links.items()}


def test_alignment_equals_a_walk_over_both_lists(spark):
    pytest.importorskip("sentencepiece")
    # The mark that stands for a space in the second vocabulary cannot be told from a space.
    rows = [(n, t) for n, (_, t, _) in enumerate(texts())] + [(900, "x ▁ y"), (901, "<|endoftext|> <s>")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    align = lambda t: token_alignment.align_tokens(
        t, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    found = {r[0]: tuple(r)[1:] for r in align(table).collect()}
    expected = {k: (*v, hashlib.sha256(v[-1].encode()).hexdigest() if v[-1] else "")
                for k, v in plain_alignment(rows).items()}
    assert found == expected and found[900] == (0, 0, 0, 0, 0, 0, "", "")
    assert align(table.limit(0)).count() == 0


def test_one_step_encodes_and_decodes_like_two(spark):
    table = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in odd_texts()], SCHEMA)
    path = vocabulary(queries.VOCABULARY)
    two = bpe.decode_ids(bpe.encode_texts(table, path), path)
    one = bpe.encode_and_decode(table, path)
    assert one.columns == two.columns
    assert sorted(map(str, one.collect())) == sorted(map(str, two.collect()))
