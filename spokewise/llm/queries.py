"""The corpus operators applied to the tables of a folder, one function per job.

Each function reads ``<folder>/<table>.parquet`` whole and returns the operator's full result.
Tokenizer files come from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import (
    decontamination, exact_dedup, extraction, labelled, lexical_search, packing, quality, sharding, simhash, token_counts,
    token_files, toxicity,
)
from spokewise.llm.rows import ROW_KEY
from spokewise.settings import shared_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new folder that all executors can reach, for files a job writes and reads back."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as bit-packed token files, and the index read back from them."""
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), path)
    return token_files.read_token_index(spark, path)


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the row that stays among those of equal text."""
    return exact_dedup.deduplicate(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model fitted on two thirds of the labelled ones."""
    documents = table(spark, folder, "documents")
    held_out = labelled.id_fold(3) == 1
    model = toxicity.fit_on_labels(documents, table(spark, folder, "labels"), held_out)
    return scored(documents, held_out, toxicity.toxicity(model, F.col("text")), toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model fitted on four fifths of the labelled ones."""
    documents = table(spark, folder, "documents")
    held_out = labelled.id_fold(5) == 0
    weights = quality.fit_on_labels(documents, table(spark, folder, "labels"), held_out)
    return scored(documents, held_out, quality.quality(weights, F.col("text")), quality.THRESHOLD)


def scored(documents: DataFrame, held_out: Column, score: Column, threshold: float) -> DataFrame:
    rows = documents.select(F.col("doc_id").cast("bigint"), held_out.alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain benchmark items, with those items."""
    return decontamination.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop(ROW_KEY)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.main_text(table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 24 shards of equal row counts, with its size and checksum.

    A shard's row count is all that counts, so no shard exists only for a later, larger number of them.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    sizes = table(spark, folder, "documents").select(
        F.col("doc_id").cast("bigint"), (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.assign_shards(sizes, 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
