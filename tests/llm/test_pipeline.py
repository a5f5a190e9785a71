"""The corpus pipeline on a small made-up table, and the text jobs on the small tables."""

from __future__ import annotations

import hashlib
import zlib

import pytest

import corpus_pipeline
from tests.llm.test_text_operators import sentence
from tripcast.llm import queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables of made-up texts: copies, a shared passage, a benchmark item, and texts without words."""
    root = tmp_path_factory.mktemp("tables")
    passage, item = sentence(500, 90), sentence(501, 40)
    plain = sentence(1, 150)
    texts = [plain, plain, plain + " more", sentence(2, 80) + " " + passage, passage + " " + sentence(3, 80),
             sentence(4, 100) + " " + item, None, "", "few words", sentence(5, 20_000),
             sentence(6, 80).replace(" ", "## ")]
    # The last two columns have names that the stages use for their own.
    rows = [(i, t, "en", "web", len(t or ""), -i, "mine") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, n_words long, kept string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    return str(root), passage


def test_every_stage_takes_effect(spark, folder):
    root, passage = folder
    docs = queries.read(spark, root, "documents")
    columns, ids = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
        rows = {r.doc_id: r for r in docs.collect()}
        assert all((r.n_words, r.kept) == (-i, "mine") for i, r in rows.items())
        ids.append(set(rows))
    assert ids[0] == {0, 1, 2, 3, 4, 5, 9, 10}
    assert ids[1] == ids[2] == {0, 3, 4, 5, 9, 10}
    assert ids[3] == {0, 3, 4, 9, 10}
    assert all(passage not in r.text and r.n_chars == len(r.text) for r in rows.values())
    coded = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in coded} == ids[3]
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in coded)


def test_passages_of_fifty_words_are_removed(spark):
    # Made-up texts that share a passage of 51 short words, which has fewer than 400 bytes.
    passage = " ".join(f"w{i * 37 % 101:03d}" for i in range(51))
    own = [sentence(20, 80), sentence(21, 80), sentence(22, 80)]
    texts = [f"{own[0]} {passage}", f"{passage} {own[1]}", own[2]]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_chars long")
    found = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_text(spark, docs, "").collect()}
    assert 200 < len(passage) < 400
    assert [found[i].strip() for i in range(3)] == own


def test_pipeline_without_documents(spark, folder, tmp_path):
    root, _ = folder
    for name in ("documents", "benchmark", "labels"):
        queries.read(spark, root, name).where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_jobs_report_folds_limits_and_digests(spark, folder):
    root, _ = folder
    remainder = lambda i, folds: zlib.crc32(str(i).encode()) % folds
    scored = queries.text_likelihood(spark, root).collect()
    assert {r.doc_id: r.held_out for r in scored} == {i: remainder(i, 5) == 1 for i in range(11)}
    coded = {r.doc_id: r for r in queries.token_ids(spark, root).collect()}
    ids = {r.doc_id: r for r in corpus_pipeline.encode(
        spark, queries.read(spark, root, "documents"), root).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, row in coded.items():
        assert row.n_tokens == ids[i].n_tokens
        assert row.ids_sha256 == digest(" ".join(map(str, ids[i].token_ids)))
        assert row.decoded_sha256 == digest(ids[i].decoded)


def test_document_quality_job(spark, small_dir):
    rows = queries.document_quality(spark, small_dir).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(r.predicted == (r.score >= 0.3) for r in rows)
