"""Exact deduplication through a minimal perfect hash over the digests already seen.

The digests seen earlier (those of a history table, or the ones that repeat within the table
itself) are dealt into small buckets. Each bucket has as many slots as digests, and a seed under
which every digest hashes to a slot of its own: a minimal perfect hash. A slot holds the full
digest and says which row stays. A document looks up the one slot its digest hashes to and is a
repeat only if the digest stored there is equal to its own; all other documents are grouped
among themselves.

A bucket is one row of a table, so an index of any size is built and searched by ordinary joins.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spokewise.llm.rows import ROW_KEY, row_key
from spokewise.settings import shared_dir

DIGESTS_PER_BUCKET = 3
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a text in which each run of ASCII white space counts as one space; null is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ").cast("binary"), 256)


def digest_rows(documents: DataFrame) -> DataFrame:
    """One small stored row per document: its id, row key, digest and a number that tells copies apart."""
    shared_dir(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("bigint"), row_key().alias(ROW_KEY), text_digest().alias("text_sha256"))
    return rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()


def winners(rows: DataFrame) -> DataFrame:
    """Per distinct digest the row that stays (smallest id, null last) and the number of its copies."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    return rows.groupBy("text_sha256").agg(first.alias("winner"), F.count(F.lit(1)).alias("group_size"))


@F.pandas_udf(LongType())
def _perfect_seed(digests: pd.Series) -> pd.Series:
    """Per bucket, the first seed that sends its digests to different slots."""

    def seed_of(bucket: list[str]) -> int:
        size, hashes = len(bucket), [xxhash.xxh64_intdigest(digest, 42) for digest in bucket]
        seed = 0
        while True:
            salt = seed.to_bytes(8, "little")
            if len({_signed(xxhash.xxh64_intdigest(salt, h)) % size for h in hashes}) == size:
                return seed
            seed += 1

    return digests.map(seed_of)


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def build_index(distinct: DataFrame) -> DataFrame:
    """The hash over ``distinct`` (from :func:`winners`): one row per bucket with its seed and slots."""
    distinct = distinct.checkpoint()
    buckets = max(1, distinct.count() // DIGESTS_PER_BUCKET)
    members = F.collect_list(F.struct("text_sha256", "winner", "group_size"))
    dealt = distinct.groupBy(_bucket(buckets).alias("bucket")).agg(members.alias("members"))
    seeded = dealt.withColumn("seed", _perfect_seed("members.text_sha256"))
    in_order = F.array_sort(F.transform("members", lambda m: F.struct(_slot(m["text_sha256"], F.size("members")).alias("slot"), m.alias("entry"))))
    return seeded.select("bucket", "seed", in_order["entry"].alias("slots"), F.lit(buckets).alias("buckets"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("text_sha256"), F.lit(buckets))


def _slot(digest: Column, size: Column) -> Column:
    return F.pmod(F.xxhash64(digest, "seed"), size)


def look_up(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` with ``winner`` and ``group_size`` of their digest's slot, null where it isn't in the index."""
    first = index.select("buckets").head()
    buckets = first["buckets"] if first else 1
    found = rows.withColumn("bucket", _bucket(buckets)).join(index.drop("buckets"), "bucket", "left")
    entry = F.get("slots", _slot(F.col("text_sha256"), F.size("slots")))
    hit = F.when(entry["text_sha256"] == F.col("text_sha256"), entry)
    return found.withColumn("hit", hit).select(*rows.columns, "hit.winner", "hit.group_size")


def deduplicate(documents: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and its row key.

    Of equal texts the row with the smallest id stays (null ids come last; of identical rows
    one stays). With a ``history`` table, documents whose text it holds already are all dropped:
    ``keep_id`` is then the historical row's id and ``group_size`` its number of copies there.
    """
    rows = digest_rows(documents)
    repeats = None
    if history is not None:
        known = look_up(rows, build_index(winners(digest_rows(history)))).checkpoint()
        repeats = known.where("winner IS NOT NULL").withColumn("kept", F.lit(False))
        rows = known.where("winner IS NULL").select(*rows.columns)
    known = look_up(rows, build_index(winners(rows).where("group_size > 1")))
    # A digest outside the index occurs once, so its row is a group of its own.
    known = known.withColumn("kept", F.col("winner").isNull() | (F.col("winner.row") == F.col("row")))
    if repeats is not None:
        known = known.unionByName(repeats)
    return known.select(
        "doc_id",
        F.when(F.col("winner").isNull(), F.col("doc_id")).otherwise(F.col("winner.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        "kept",
        "text_sha256",
        ROW_KEY,
    )
