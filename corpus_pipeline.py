"""A corpus from raw documents to tokens, stage by stage.

Abusive documents go first, then near copies and documents that hold benchmark items;
personal data is masked, and the texts that are left become token ids. Each stage takes
all that the one before it kept and hands on whole documents; the last returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.llm.benchmark_leaks import drop_leaks
from paylake.llm.byte_pairs import encode_texts, read_vocabulary, vocabulary_path
from paylake.llm.near_copies import drop_near_copies
from paylake.llm.personal_data import mask_personal_data
from paylake.llm.tables import read_table, written
from paylake.llm.toxicity import drop_toxic, train_toxicity


def without_abuse(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked."""
    return mask_personal_data(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, read_vocabulary(vocabulary_path()))


STAGES = [
    ("toxicity", without_abuse),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
