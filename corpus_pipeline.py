"""From raw documents to the tokens of a training mix, stage by stage.

Each stage works on all that the one before it kept. ``run`` writes the result of
each as Parquet and reads it again, so a lost executor never costs more than the stage
at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift.llm import decontaminate, mixing, near_duplicates, quality_rules, token_store
from jobsift.llm.queries import table, tokenizer_file
from jobsift.llm.stored import stored
from jobsift.session import new_run, work_root


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_good(docs, table(spark, tables_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, table(spark, tables_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources by weight; documents taken twice appear twice."""
    return mixing.mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the mix as a token store and return where each document's tokens lie."""
    path = new_run(f"{work_root(spark)}/corpus-tokens")
    token_store.write_tokens(docs, path, tokenizer_file(), keep_words=False)
    return token_store.document_tokens(spark, path)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark leaks", clean_documents),
    ("source mix", mixed_documents),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the result of the last."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
