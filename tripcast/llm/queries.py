"""Jobs over the text tables, each ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripcast.llm import (bpe, collocations, decontamination, id_files, language_id,
                          language_model, main_text, quality_model, quality_rules, repeated_spans,
                          shingle_join, token_alignment, warc)
from tripcast.llm.components import written
from tripcast.session import work_dir


#: File name of the word-level vocabulary in the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"
#: The byte-level vocabulary there.
BYTE_VOCABULARY = "byte_bpe_50k.json"
#: The SentencePiece vocabulary there.
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(folds: int, id_column: str = "doc_id") -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: five-word shingles, containment of 0.8 or more."""
    return decontamination.leaked_items(read(spark, tables_dir, "documents"),
                                        read(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document by a model trained on four of five folds of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    weights = quality_model.fit(docs, read(spark, tables_dir, "labels"), fold(5) != 0)
    scored = quality_model.score_quality(docs, weights)
    return scored.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text encoded to token ids and decoded again; digests of both."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256)
        .alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by a network trained on three of four folds."""
    docs = read(spark, tables_dir, "documents")
    found = language_id.identify(docs, language_id.fit(docs, fold(4) != 2))
    return found.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"),
                        "lang_pred", "score")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics of every document, and whether the learned rules keep it."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    rules = quality_rules.fit_rules(docs, read(spark, tables_dir, "labels"))
    return quality_rules.judge(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to compressed web archives and read back, without the payloads."""
    folder = work_dir(spark, "page-archives")
    warc.write_archives(read(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by three-word shingles with a similarity of 0.9 or more."""
    groups = shingle_join.link_documents(read(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that lie in a string of 400 bytes found in another place too."""
    return repeated_spans.repeated_bytes(read(spark, tables_dir, "documents"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every text under a model of four of five folds."""
    return language_model.score_texts(read(spark, tables_dir, "documents"), fold(5) != 1)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of two to four words that hold together most firmly, per language."""
    return collocations.mine(read(spark, tables_dir, "documents"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text's token ids written to packed files in order of documents, and read back."""
    folder = work_dir(spark, "token-ids")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    id_files.write_ids(read(spark, tables_dir, "documents"), vocabulary, folder)
    found = written(id_files.read_ids(spark, folder, with_ids=False).drop("ids"), "token-id-rows")
    return id_files.with_starts(found).select(
        F.col("document").alias("doc_id"), "start", "n_tokens", F.col("crc32").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every text."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(
        read(spark, tables_dir, "documents"), os.path.join(folder, BYTE_VOCABULARY),
        os.path.join(folder, PIECE_VOCABULARY), with_groups=False).drop("groups")
