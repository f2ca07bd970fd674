"""From raw documents to packed training sequences, in five stages.

Toxic documents go first, then exact and near copies, then documents that hold benchmark items;
what is left is packed. Every stage works on all that the one before it kept, and all but the last
return the columns of the documents table. Results between stages are written as Parquet, so a lost
executor never sends the pipeline back to its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import decontamination, exact_dedup, labelled, packing, simhash, toxicity
from spokewise.llm.queries import fresh_path, table, tokenizer
from spokewise.llm.rows import ROW_KEY, keep_rows, row_key


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject; empty ones stay."""
    model = toxicity.fit_on_labels(docs, table(spark, sf_dir, "labels"), labelled.id_fold(3) == 1)
    return docs.where(toxicity.toxicity(model, F.col("text")) < toxicity.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return keep_rows(docs, exact_dedup.deduplicate(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_rows(docs, simhash.near_duplicates(docs).where("kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    leaks = decontamination.leaks(docs, table(spark, sf_dir, "benchmark")).select(ROW_KEY).distinct()
    return docs.withColumn(ROW_KEY, row_key()).join(leaks, ROW_KEY, "leftanti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
