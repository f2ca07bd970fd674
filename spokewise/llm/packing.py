"""Best-fit packing of documents into training sequences of a fixed token capacity.

Documents are cut only where they exceed the capacity. All pieces are range-sorted by length,
longest first, and numbered without gaps. The sweep then runs length by length: the pieces of
one length go, in rank order, to the sequences with the smallest gap that still holds them;
those gaps shrink, and the sweep repeats until the length is used up, opening new sequences
when no gap is left. Pieces of equal length and sequences of equal gap are interchangeable, so
the sweep handles whole runs of them and needs only the number of pieces per length (at most
``capacity`` numbers, whatever the corpus size). Every task then looks up its own pieces' places
by rank.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.encoding import ID_TYPE, text_encoder
from spokewise.operators.keys import with_gap_free_key
from spokewise.settings import shared_dir

CAPACITY = 2048
_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: full ones after a first, shorter one."""
    first = n_ids % capacity or min(n_ids, capacity)
    return [(0, first), *((start, capacity) for start in range(first, n_ids, capacity))] if n_ids else []


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """One row per piece of each document's token ids, each document ending with ``end_id``.

    A null or empty text is a document of the end id alone. Repeated rows are separate
    documents, and a null ``doc_id`` is kept.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], ID_TYPE).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.ids(text) + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(pieces, _PIECES)


def sweep(pieces_of_length: Mapping[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Places for all pieces, as runs over the pieces ranked by falling length.

    From rank ``rank[i]`` on, pieces go to consecutive sequences from ``sequence[i]`` on, each
    at ``offset[i]``.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> runs of (first sequence, count)
    open_gaps = 0  # bit g is set while a sequence has gap g
    rank = sequences = 0
    runs = []
    for length in sorted(pieces_of_length, reverse=True):
        left = pieces_of_length[length]
        while left:
            fitting = open_gaps >> length
            if fitting:
                gap = length + (fitting & -fitting).bit_length() - 1
                first, count = gaps[gap].pop()
            else:  # open as many sequences as the rest of this length fills
                gap, first, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
            taken = min(left, count)
            runs.append((rank, first, capacity - gap))
            if taken < count:
                gaps[gap].append((first + taken, count - taken))
            gaps[gap - length].append((first, taken))
            for changed in (gap, gap - length):
                open_gaps = open_gaps | 1 << changed if gaps[changed] else open_gaps & ~(1 << changed)
            rank += taken
            left -= taken
    table = np.array(runs, dtype=np.int64).reshape(-1, 3)
    return {"rank": table[:, 0], "sequence": table[:, 1], "offset": table[:, 2]}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, filling sequences of ``capacity`` without gaps.

    ``length`` must lie between 1 and ``capacity``. An empty table stays empty.
    """
    shared_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()  # encoded once, though the range sort reads its input twice
    ranked = with_gap_free_key(pieces, [F.col("length").desc(), F.col("doc_id").asc(), F.col("piece").asc()], "piece_rank")
    lengths = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    if lengths and not 1 <= min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    runs = sweep(lengths, capacity)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(piece_rank: pd.Series) -> pd.DataFrame:
        rank = piece_rank.to_numpy() - 1
        run = np.searchsorted(runs["rank"], rank, side="right") - 1
        return pd.DataFrame({"sequence_id": runs["sequence"][run] + rank - runs["rank"][run], "offset": runs["offset"][run]})

    placed = ranked.withColumn("place", place("piece_rank"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Pack whole documents: one row per piece with its place in a sequence."""
    return pack(token_pieces(documents, tokenizer, capacity, end_id), capacity)
