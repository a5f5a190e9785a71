"""Memory that counting the phrases of a block of texts takes."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tripcast.llm import collocations, tally


def test_phrases_of_a_block_are_not_held_at_once(spark, monkeypatch):
    steps = {}
    monkeypatch.setattr(tally, "answered", lambda texts, ask, answer, finish, schema: steps.update(ask=ask) or
                        spark.createDataFrame([], schema))
    collocations.frequent_phrases(spark.createDataFrame([], "doc_id long, text string, lang string"), 2)
    # Made-up texts of random numbers, 4 MB in all.
    words = np.random.default_rng(1).integers(10_000, 99_999, (700, 1000)).astype(str)
    texts = [" ".join(row) for row in words]
    block = pa.table({"text": texts, "lang": ["en"] * len(texts)})
    tracemalloc.start()
    keys, counts, _ = steps["ask"](block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts.sum() == 700 * (1000 + 999 + 998 + 997) and (keys[1:] > keys[:-1]).all()
    assert peak < 30 * sum(map(len, texts)), peak / sum(map(len, texts))
