"""The operators applied to whole tables: (spark, tables folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import (chat, decontaminate, extract, language_model, middle, mixing,
                         near_duplicates, quality_model, quality_rules, sharding, token_store)
from jobsift.ship import ship_code
from jobsift.llm.stored import stored
from jobsift.session import new_run, work_root


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_code(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the tokens of all documents as a token store and read back where each lies."""
    path = new_run(f"{work_root(spark)}/token-store")
    token_store.write_tokens(table(spark, tables_dir, "documents"), path, tokenizer_file())
    return token_store.document_tokens(spark, path)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix of all sources by weight takes."""
    return mixing.mix_report(table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread all documents over 40 shards of near equal bytes, copies together."""
    placed = sharding.shard_documents(table(spark, tables_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, write them, and digest what the written text says."""
    ship_code(conversations.sparkSession)
    return chat.read_turns(stored(chat.format_turns(conversations), "chat"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract.extract(table(spark, tables_dir, "pages"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and how far they are covered."""
    return decontaminate.find_leaks(table(spark, tables_dir, "documents"),
                                    table(spark, tables_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    return quality_rules.quality_report(table(spark, tables_dir, "documents"),
                                        table(spark, tables_dir, "labels"))


def _remainder(parts: int) -> Column:
    """A fold number from the doc_id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is good; a third of the ids is held out of training."""
    docs, held_out = table(spark, tables_dir, "documents"), _remainder(3) == 1
    model = quality_model.fit(docs, table(spark, tables_dir, "labels"), ~held_out)
    return quality_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.duplicate_classes(table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each text is; a seventh of the ids is held out of training."""
    held_out = _remainder(7) == 2
    scored = language_model.score_texts(table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut every text for filling in its middle, and digest the result and what it gives back."""
    made = middle.fill_in_middle(table(spark, tables_dir, "documents").select("doc_id", "text"))
    text = middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(text, 256).alias("restored_sha256"))
