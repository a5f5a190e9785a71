"""Turn raw documents into token ids for training, in five stages.

Each stage takes the documents that the one before it kept. Its result is written as Parquet to the
shared work folder and read again, so a stage that fails can start from files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripcast.llm import bpe, decontamination, quality_rules, repeated_spans, shingle_join
from tripcast.llm.components import written
from tripcast.llm.queries import VOCABULARY, read


#: Passages of more than 50 words have at least about so many bytes.
PASSAGE_BYTES = 200


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the base rules and the rules learned from labels keep.

    Null, empty and very short texts go. Columns named like a statistic keep their own values.
    """
    rules = quality_rules.fit_rules(docs, read(spark, tables_dir, "labels"))
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return quality_rules.judge(whole, rules).where("kept").select("document.*")


def merge_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingles with a similarity of 0.8 or more.

    Repeated rows are copies of each other, so one of them stays.
    """
    return shingle_join.one_per_group(docs)


def remove_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages of 200 bytes or more that stand in another place too.

    A text that consists of such strings alone stays as an empty one.
    """
    return repeated_spans.without_repeated_spans(docs, length=PASSAGE_BYTES).withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; without items, all of them."""
    return decontamination.without_leaks(docs, read(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, their number, and the text that they decode to; empty texts have none."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    coded = bpe.encode_and_decode(docs, vocabulary)
    return coded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", merge_near_copies),
    ("repeated text", remove_repeated_text),
    ("benchmark leaks", remove_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
