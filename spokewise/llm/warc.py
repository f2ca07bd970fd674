"""WARC archives of web pages, and an audit that finds where two copies of them differ.

Records are hashed into trees: a leaf per record, above it the hashes of ordered offset ranges,
each level covering wider ranges, up to one root per archive. Copies of an archive with equal roots
are equal. Where roots differ only the branches that differ are followed, so the audit compares
little more than the damaged records themselves.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.settings import shared_dir

# Archives hold about this much, so that a task can read one whole.
ARCHIVE_BYTES = 32 << 20
RECORD_END = "\r\n\r\n"
# The lowest ranges cover this many bytes, each further level FAN_OUT times as many.
RANGE_BYTES = 64 << 10
FAN_OUT = 16
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
_LENGTH = re.compile(rb"(?im)^Content-Length: *(\d+)\r$")
_URI = re.compile(rb"(?im)^WARC-Target-URI: *([^\r\n]*)\r$")


def records(pages: DataFrame) -> DataFrame:
    """Each page as a WARC record, dealt over archives of bounded size.

    ``archive`` and ``place`` fix where a record is stored. Null pages become empty records.
    """
    html = F.coalesce("html", F.lit(""))
    size = pages.agg(F.sum(F.octet_length(html) + 300)).head()[0] or 0
    archives = int(size // ARCHIVE_BYTES) + 1
    digest = F.md5(F.concat_ws("|", F.col("page_id").cast("string"), "url", html))
    # A line break inside a header value would end the header.
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:md5:"), digest,
        F.lit(">\r\nWARC-Target-URI: "), url,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"), F.lit("\r\n\r\n"),
    )
    # A page that is repeated very often lies in many input partitions, and so goes to many archives.
    archive = F.pmod(F.xxhash64(digest, "page_id", F.spark_partition_id()), F.lit(archives)).cast("int")
    return pages.select(archive.alias("archive"), F.struct("page_id", digest.alias("digest")).alias("place"), F.concat(header, html).alias("record"))


def write_archives(stored: DataFrame, path: str) -> None:
    """Store records under ``path``, one gzip file per archive. Spark's line separator ends each record."""
    ordered = stored.repartition("archive").sortWithinPartitions("archive", "place")
    ordered.select("archive", "record").write.partitionBy("archive").options(lineSep=RECORD_END, compression="gzip").text(path)


def parse(data: bytes) -> Iterator[tuple[int, int, str | None]]:
    """(offset, length, target URI) of each record; bytes without a readable header have no URI."""
    at, end = 0, len(RECORD_END)
    while at < len(data):
        header = _HEADER.match(data, at)
        length = header and _LENGTH.search(header[0])
        stop = header.end() + int(length[1]) if length else -1
        found = header and _URI.search(header[0])
        uri = found[1].decode("utf-8", "replace") if found else "" if header else None
        if length and data[stop : stop + end] == RECORD_END.encode():
            yield at, stop + end - at, uri
            at = stop + end
        else:  # damaged: go on at the next record
            found = data.find(b"\r\n\r\nWARC/1.", at)
            after = found + end if found >= 0 else len(data)
            yield at, after - at, uri
            at = after


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Number and compressed content of each stored archive; no rows if there are no archives."""
    files = spark.read.format("binaryFile").load(path)
    if "archive" not in files.columns:
        files = files.where("false").withColumn("archive", F.lit(0))
    return files.select(F.col("archive").cast("int"), "content")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored record: ``archive``, ``offset``, ``length``, ``uri`` and ``sha256``.

    Offsets count from the start of the uncompressed archive.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, data in zip(batch["archive"], map(gzip.decompress, batch["content"]), strict=True):
                rows = [(archive, at, length, uri, hashlib.sha256(data[at : at + length]).hexdigest()) for at, length, uri in parse(data)]
                yield pd.DataFrame(rows, columns=["archive", "offset", "length", "uri", "sha256"])

    shared_dir(spark)
    return archive_files(spark, path).mapInPandas(read, "archive int, offset bigint, length bigint, uri string, sha256 string").checkpoint()


def _range(level: int) -> Column:
    return F.floor(F.col("offset") / (RANGE_BYTES * FAN_OUT**level)).alias("range")


def hash_tree(stored: DataFrame, levels: int) -> list[DataFrame]:
    """Levels from the lowest ranges to the roots: ``archive``, ``offset`` of the range, ``sha256``."""
    tree, below = [], stored
    for level in range(levels):
        children = F.array_sort(F.collect_list(F.struct("offset", "sha256")))
        text = F.to_json(children)
        below = below.groupBy("archive", _range(level)).agg(F.sha2(text, 256).alias("sha256"))
        # A short row per range; stored, so that no level is hashed again for those above it.
        below = below.select("archive", (F.col("range") * RANGE_BYTES * FAN_OUT**level).alias("offset"), "sha256").checkpoint()
        tree.append(below)
    return tree


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records (from :func:`read_archives`) that two copies don't share.

    ``state`` is ``changed``, ``missing`` (from the second copy) or ``added`` (to it). Offsets are
    those of the first copy, for added records of the second. A record that only moved within its
    archive is shared. Equal copies, empty ones included, give no rows.
    """
    longest = first.select("offset").union(second.select("offset")).agg(F.max("offset")).head()[0] or 0
    levels = 1
    while RANGE_BYTES * FAN_OUT ** (levels - 1) <= longest:
        levels += 1
    trees = [hash_tree(copy, levels) for copy in (first, second)]
    suspects = None
    for level in range(levels - 1, -1, -1):
        ours, theirs = (_within(tree[level], suspects, level + 1) for tree in trees)
        suspects = _differing(ours, theirs).select("archive", _range(level)).distinct().checkpoint()
    record = F.struct("offset", "length", "uri", "sha256")
    ours, theirs = (_within(copy, suspects, 0).select("archive", record.alias("record")) for copy in (first, second))
    none = F.lit(None).cast(ours.schema["record"].dataType)
    rows = ours.select("archive", F.col("record").alias("ours"), none.alias("theirs")).union(theirs.select("archive", none, "record"))
    # Lost or added bytes move all later records, so equal ones are matched wherever they are.
    rows = _match(rows, "sha256").where("ours IS NULL OR theirs IS NULL")
    rows = _match(_match(rows, "uri"), "offset")
    state = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    columns = [F.coalesce(f"ours.{name}", f"theirs.{name}").alias(name) for name in ("offset", "length", "uri")]
    sums = [F.col("ours.sha256").alias("first_sha256"), F.col("theirs.sha256").alias("second_sha256")]
    return rows.select("archive", *columns, state.alias("state"), *sums)


def _match(rows: DataFrame, name: str) -> DataFrame:
    """Join records without a counterpart to the other copy's that agree in ``name``, in order of offset."""
    single = F.col("ours").isNull() | F.col("theirs").isNull()
    rows = rows.select("*", single.alias("single"), F.coalesce("ours", "theirs").alias("record")).withColumn("value", F.col(f"record.{name}"))
    same = Window.partitionBy("archive", "single", "value", F.col("ours").isNull()).orderBy("record.offset")
    numbered = rows.withColumn("number", F.row_number().over(same))
    return numbered.groupBy("archive", "single", "value", "number").agg(F.max("ours").alias("ours"), F.max("theirs").alias("theirs")).drop("single", "value", "number")


def _within(nodes: DataFrame, suspects: DataFrame | None, level: int) -> DataFrame:
    """The nodes below ranges in which the copies differ."""
    return nodes if suspects is None else nodes.withColumn("range", _range(level)).join(suspects, ["archive", "range"], "leftsemi")


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    joined = ours.alias("ours").join(theirs.alias("theirs"), ["archive", "offset"], "full")
    return joined.where(~F.col("ours.sha256").eqNullSafe(F.col("theirs.sha256")))
