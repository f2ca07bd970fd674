"""Training rows for classifiers: labelled documents outside the held-out fold."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A classifier is fitted on about this many texts of each class at most, none of them longer than
# this, so that the training rows always fit into the fitting process.
TEXTS_PER_CLASS = 3_000
TEXT_LENGTH = 8_000


def in_sample(key: Column, wanted: int, total: int) -> Column:
    """Whether a row belongs to a sample of about ``wanted`` of ``total`` rows, decided by a hash of ``key``."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 40)) < int((1 << 40) * min(1.0, wanted / max(total, 1)))


def id_fold(folds: int) -> Column:
    """Fold of a document by the CRC-32 of its id in decimal digits; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def training_texts(documents: DataFrame, labels: DataFrame, label: str, held_out: Column, per_class: int = TEXTS_PER_CLASS) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of about ``per_class`` documents of each class that aren't held out.

    Which ones is decided by a hash of the id, so the choice is the same on every run. Null and
    contradictory labels are left out, as are documents without text.
    """
    agreed = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out)
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other")
    )
    sizes = {row["label"]: row["count"] for row in agreed.groupBy("label").count().collect()}
    wanted = [(F.col("label") == value) & in_sample(F.col("doc_id"), per_class, size) for value, size in sizes.items()]
    if not wanted:
        return [], []
    sample = agreed.where(reduce(or_, wanted)).select("doc_id", "label")
    texts = documents.select(F.col("doc_id").cast("bigint"), "text").where(F.length("text").between(1, TEXT_LENGTH))
    # The sample holds about two classes of bounded size, so it can be sent to every task.
    rows = texts.join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"]).select("text", "label").collect()
    return [row["text"] for row in rows], [row["label"] for row in rows]
