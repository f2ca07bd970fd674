"""Identity of table rows, for operators whose decisions are applied to whole rows later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = "_row_key"


def row_key() -> Column:
    """Digest of a document's id and text. Rows that agree in both are copies of one row."""
    return F.md5(F.concat_ws("|", F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), F.coalesce("text", F.lit(""))))


def keep_rows(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose key is in ``chosen``, each once, with their columns unchanged.

    Copies of a row are reduced before the one shuffle of texts, so a row repeated very often
    doesn't gather in one task.
    """
    keyed = documents.withColumn(ROW_KEY, row_key()).dropDuplicates([ROW_KEY])
    return keyed.join(chosen.select(ROW_KEY), ROW_KEY, "leftsemi").select(*documents.columns)
