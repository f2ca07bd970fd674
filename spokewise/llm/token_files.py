"""Bit-packed token files: each id takes the fewest bits that hold the whole vocabulary.

A file is a series of segments, each followed by one line feed. All numbers are little-endian:

====================  =====================================================================
``magic``             8 bytes, ``TOKBITS1``
``header``            6 x uint64: bits per id, writing task, ids that this task wrote before
                      the segment, documents, ids, blocks
``doc_ids``           documents x int64 (the smallest int64 stands for a null)
``starts``            (documents + 1) x uint64: first id of each document in the segment
``block_offsets``     (blocks + 1) x uint64: first byte of each block in the payload
``payload``           blocks of 4096 ids, each packed most significant bit first and padded
                      to a whole byte
====================  =====================================================================

A reader can therefore unpack any range of ids by touching only the blocks that hold it.
Spark's text writer stores the segments, so files appear only when their task commits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.encoding import ID_TYPE, text_encoder
from spokewise.settings import shared_dir

MAGIC = b"TOKBITS1"
BLOCK_IDS = 4096
SEGMENT_IDS = 1 << 20
SEGMENTS_PER_FILE = 32
NULL_DOC = np.iinfo(np.int64).min


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` as one run of ``bits``-wide numbers."""
    width = -(-bits // 8)
    low = ids.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 4 - width :]
    if bits == 8 * width:
        return low.tobytes()
    return np.packbits(np.unpackbits(low, axis=1)[:, 8 * width - bits :]).tobytes()


def unpack_bits(packed: np.ndarray, bits: int, count: int) -> np.ndarray:
    """The first ``count`` numbers of a run written by :func:`pack_bits`."""
    width = -(-bits // 8)
    wide = np.zeros((count, 4), np.uint8)
    if bits == 8 * width:
        wide[:, 4 - width :] = packed[: count * width].reshape(count, width)
    else:
        spread = np.zeros((count, 8 * width), np.uint8)
        spread[:, 8 * width - bits :] = np.unpackbits(packed, count=count * bits).reshape(count, bits)
        wide[:, 4 - width :] = np.packbits(spread, axis=1)
    return wide.view(">u4").ravel().astype(ID_TYPE)


def build_segment(doc_ids: list[int | None], texts: list[bytes], bits: int, task: int, before: int) -> bytes:
    """A segment of documents given as ids in little-endian unsigned 32-bit bytes."""
    ids = np.frombuffer(b"".join(texts), ID_TYPE)
    starts = np.cumsum([0, *(len(text) // 4 for text in texts)], dtype="<u8")
    blocks = [pack_bits(ids[i : i + BLOCK_IDS], bits) for i in range(0, len(ids), BLOCK_IDS)]
    offsets = np.cumsum([0, *map(len, blocks)], dtype="<u8")
    header = np.array([bits, task, before, len(texts), len(ids), len(blocks)], "<u8")
    names = np.array([NULL_DOC if pd.isna(doc) else doc for doc in doc_ids], "<i8")
    return b"".join([MAGIC, header.tobytes(), names.tobytes(), starts.tobytes(), offsets.tobytes(), *blocks])


class Segment:
    """Random access to the segment that begins at byte ``at`` of ``data``."""

    def __init__(self, data: bytes, at: int = 0):
        if data[at : at + len(MAGIC)] != MAGIC:
            raise ValueError(f"no token segment at byte {at}")
        self.data, at = data, at + len(MAGIC)
        self.bits, self.task, self.before, documents, self.n_ids, blocks = map(int, np.frombuffer(data, "<u8", 6, at))
        self.doc_ids = np.frombuffer(data, "<i8", documents, at := at + 48)
        self.starts = np.frombuffer(data, "<u8", documents + 1, at := at + 8 * documents).astype(np.int64)
        self.offsets = np.frombuffer(data, "<u8", blocks + 1, at := at + 8 * (documents + 1)).astype(np.int64)
        self.payload = at + 8 * (blocks + 1)
        self.end = self.payload + int(self.offsets[-1])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the segment, from the blocks that hold them."""
        blocks = range(start // BLOCK_IDS, -(-stop // BLOCK_IDS))
        parts = [
            unpack_bits(
                np.frombuffer(self.data, np.uint8, int(self.offsets[b + 1] - self.offsets[b]), self.payload + int(self.offsets[b])),
                self.bits,
                min(BLOCK_IDS, self.n_ids - b * BLOCK_IDS),
            )
            for b in blocks
        ]
        skip = start - blocks.start * BLOCK_IDS
        return np.concatenate([np.empty(0, ID_TYPE), *parts])[skip : skip + stop - start]


def segments(data: bytes) -> Iterator[Segment]:
    """All segments of a file's bytes."""
    at = 0
    while at < len(data):
        segment = Segment(data, at)
        yield segment
        at = segment.end + 1


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Encode every whole text and store the ids under ``path``, in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a null or empty text is the end id alone. Null ids come
    first. Rows that share an id are ordered by a hash of their text, so that many of them can
    still be spread over tasks.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], ID_TYPE).tobytes()
        bits = max(encoder.vocabulary - 1, end_id, 1).bit_length()
        task, before, held, names, texts = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                names.append(doc_id)
                texts.append(encoder.ids(text) + end)
                held += len(texts[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield pd.DataFrame({"segment": [build_segment(names, texts, bits, task, before)]})
                    before, held, names, texts = before + held, 0, [], []
        if texts:
            yield pd.DataFrame({"segment": [build_segment(names, texts, bits, task, before)]})

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text").asc()]
    ordered = documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    packed = ordered.mapInPandas(encode, "segment binary")
    packed.select(F.col("segment").cast("string")).write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: where its ids start in the whole corpus, their number and checksum.

    The checksum is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                for segment in segments(data):
                    ids = segment.ids(0, segment.n_ids).tobytes()
                    starts = segment.starts
                    yield pd.DataFrame({
                        "task": segment.task,
                        "doc_id": pd.Series(segment.doc_ids, dtype="Int64").mask(segment.doc_ids == NULL_DOC),
                        "start": segment.before + starts[:-1],
                        "n_tokens": np.diff(starts),
                        "ids_crc32": [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts[:-1], starts[1:], strict=True)],
                    })

    shared_dir(spark)
    files = spark.read.format("binaryFile").load(path).select("content")
    stored = files.mapInPandas(unpack, "task bigint, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint").checkpoint()
    # One row per writing task: the ids that all earlier tasks wrote.
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = stored.groupBy("task").agg(F.sum("n_tokens").alias("ids"))
    offsets = tasks.select("task", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("earlier"))
    return stored.join(F.broadcast(offsets), "task").select("doc_id", (F.col("earlier") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
