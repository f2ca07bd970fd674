"""Ranked lexical search of many queries at once, by a dual-tree search.

Documents are reduced to the terms that some query has. A task arranges its documents, and the
queries, in two hierarchies whose nodes hold the greatest value of each term below them. The product
of two nodes is then at least the score of every pair below them. Where it stays under the weakest
score that still counts for the node's queries, the whole batch of pairs is skipped; otherwise both
nodes are opened. What is left is scored exactly, so the search returns the same rows as scoring
every pair.

Scores are whole numbers (BM25 with length normalisation 0.75, in integer arithmetic) and don't
depend on how Spark divides the work. Queries are handled in blocks of bounded size.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.settings import shared_dir

QUERIES_PER_BLOCK = 1_000
# Documents arranged in one hierarchy, and the sizes of its nodes and of those of the queries, from the top.
DOCUMENTS_PER_TREE = 1_024
DOCUMENT_NODES = (256, 64, 16)
QUERY_NODES = (64, 16, 4)
_SEPARATORS = [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
_FOLDED = bytes(0x20 if byte in _SEPARATORS else byte + 32 if 0x41 <= byte <= 0x5A else byte for byte in range(256))
_ENCODED = "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.encode().translate(_FOLDED).split() if text else []


def encode_documents(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Stored rows of ``doc_id``, number of terms, and the vocabulary's terms in the text with their counts."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            lengths, ends, found, counts = [], [0], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                known = Counter(map(number.get, words))
                known.pop(None, None)
                lengths.append(len(words))
                found.extend(known.keys())
                counts.extend(known.values())
                ends.append(len(found))
            offsets = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "counts"])

    shared_dir(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, _ENCODED).checkpoint()


@dataclass
class Queries:
    """Queries as rows of a matrix over the vocabulary: weight of each term times its repeats."""

    ids: np.ndarray
    weights: np.ndarray
    documents: int
    total_terms: int

    def __post_init__(self) -> None:
        # Neighbours share their weightiest terms, which keeps the maxima of their nodes low.
        order = np.lexsort((self.ids, self.weights.argmax(axis=1)))
        self.ids, self.weights = self.ids[order], self.weights[order]
        self.nodes = [_maxima(self.weights, size) for size in QUERY_NODES]


def _maxima(values: np.ndarray, size: int) -> np.ndarray:
    """Greatest value of each column in every ``size`` consecutive rows."""
    return np.maximum.reduceat(values, np.arange(0, len(values), size))


def weigh_queries(encoded: DataFrame, queries: list[tuple[int, list[bytes]]], vocabulary: dict[bytes, int]) -> Queries:
    """Term weights from the number of documents with each term, counted over all documents."""
    totals = encoded.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).head()
    having = np.zeros(len(vocabulary))
    # One row per term of the vocabulary, which the block size of the queries bounds.
    for term, documents in encoded.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        having[term] = documents
    weight = np.array([math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * n + 1))) for n in having])
    matrix = np.zeros((len(queries), len(vocabulary)))
    for row, (_, words) in zip(matrix, queries, strict=True):
        for word, repeats in Counter(words).items():
            row[vocabulary[word]] = repeats * weight[vocabulary[word]]
    return Queries(np.array([query for query, _ in queries], np.int64), matrix, *totals)


class TopDocuments:
    """Per query the best documents so far; of equal scores the smaller id is better."""

    def __init__(self, queries: int, size: int):
        self.scores = np.zeros((queries, size))
        self.ids = np.full((queries, size), np.iinfo(np.int64).max)

    def weakest(self, size: int) -> np.ndarray:
        """The lowest score that still counts in each node of ``size`` queries."""
        return np.minimum.reduceat(self.scores[:, -1], np.arange(0, len(self.scores), size))

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        useful = (scores > 0) & (scores >= self.scores[query, -1])
        if useful.any():
            scores = np.concatenate([self.scores[query], scores[useful]])
            ids = np.concatenate([self.ids[query], ids[useful]])
            best = np.lexsort((ids, -scores))[: self.scores.shape[1]]
            self.scores[query], self.ids[query] = scores[best], ids[best]


def search_tree(queries: Queries, ids: np.ndarray, values: np.ndarray, top: TopDocuments) -> None:
    """Add to ``top`` the documents whose term values are the rows of ``values``."""
    open_pairs = np.ones((1, 1), bool)
    above = (len(values), len(queries.ids))
    for documents_size, queries_size, query_nodes in zip(DOCUMENT_NODES, QUERY_NODES, queries.nodes, strict=True):
        nodes = _maxima(values, documents_size)
        rows = np.arange(len(nodes)) * documents_size // above[0]
        columns = np.arange(len(query_nodes)) * queries_size // above[1]
        open_pairs = open_pairs[rows][:, columns]
        documents_open, queries_open = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
        if not len(documents_open):
            return
        bounds = nodes[documents_open] @ query_nodes[queries_open].T
        # Equal scores count: the document's id may be the smaller one.
        reached = (bounds >= top.weakest(queries_size)[queries_open]) & (bounds > 0)
        open_pairs[np.ix_(documents_open, queries_open)] &= reached
        above = (documents_size, queries_size)
    for node in np.flatnonzero(open_pairs.any(axis=0)):
        members = np.arange(node * QUERY_NODES[-1], min((node + 1) * QUERY_NODES[-1], len(queries.ids)))
        leaves = np.flatnonzero(open_pairs[:, node])
        rows = (leaves[:, None] * DOCUMENT_NODES[-1] + np.arange(DOCUMENT_NODES[-1])).ravel()
        rows = rows[rows < len(values)]
        used = np.flatnonzero(queries.weights[members].any(axis=0))
        scores = values[np.ix_(rows, used)] @ queries.weights[np.ix_(members, used)].T
        for query, column in zip(members, scores.T, strict=True):
            top.add(query, column, ids[rows])


def term_values(queries: Queries, n_terms: np.ndarray, counts: np.ndarray, row: np.ndarray) -> np.ndarray:
    """What each term of a document adds to a score, per unit of weight."""
    length = 25 + (75 * n_terms * queries.documents) // queries.total_terms
    return (1_000_000_000 * counts) // (1000 * counts + 8 * length[row])


def find_best(queries: Queries, batches: Iterator[pa.RecordBatch], size: int) -> pa.RecordBatch:
    """The ``size`` best documents of one task for every query."""
    top = TopDocuments(len(queries.ids), size)
    for batch in batches:
        for at in range(0, len(batch), DOCUMENTS_PER_TREE):
            part = batch.slice(at, DOCUMENTS_PER_TREE)
            ids, n_terms = (part.column(name).to_numpy(zero_copy_only=False) for name in ("doc_id", "n_terms"))
            found = part.column("terms")
            term, counts = found.flatten().to_numpy(), part.column("counts").flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(part)), found.value_lengths().to_numpy())
            each = term_values(queries, n_terms, counts, row)
            # Documents with the same weightiest term become neighbours.
            heaviest = np.full(len(part), -1)
            order = np.argsort(each * queries.weights.max(axis=0)[term], kind="stable")
            heaviest[row[order]] = term[order]
            place = np.empty(len(part), int)
            place[np.argsort(heaviest, kind="stable")] = np.arange(len(part))
            values = np.zeros((len(part), queries.weights.shape[1]))
            values[place[row], term] = each
            ordered = np.empty_like(ids)
            ordered[place] = ids
            search_tree(queries, ordered, values, top)
    query, slot = np.nonzero(top.scores)
    columns = [queries.ids[query], top.ids[query, slot], top.scores[query, slot].astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["item_id", "doc_id", "score"])


def search(documents: DataFrame, queries: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` best documents for every query: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``. Only scores
    above 0 count, and equal ones are ordered by ``doc_id``. Null and empty texts match nothing;
    documents and queries without an id are left out of the results, though such documents count in
    the statistics. Repeated documents are ranked one by one; of queries with one id, one is used.
    """
    spark = documents.sparkSession
    path = f"{shared_dir(spark)}/lexical-search-{uuid.uuid4().hex[:12]}"
    columns = "item_id bigint, rank int, doc_id bigint, score bigint"
    spark.createDataFrame([], columns).write.parquet(path)
    asked = queries.where("item_id IS NOT NULL").groupBy(F.col("item_id").cast("bigint").alias("item_id")).agg(F.min("text").alias("text"))
    blocks = -(-asked.count() // QUERIES_PER_BLOCK)
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        held = [(row["item_id"], words) for row in rows if (words := terms(row["text"]))]
        if held:
            _search_block(documents, held, size).write.mode("append").parquet(path)
    return spark.read.schema(columns).parquet(path)


def _search_block(documents: DataFrame, held: list[tuple[int, list[bytes]]], size: int) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    for _, words in held:
        for word in words:
            vocabulary.setdefault(word, len(vocabulary))
    encoded = encode_documents(documents, vocabulary)
    weighed = documents.sparkSession.sparkContext.broadcast(weigh_queries(encoded, held, vocabulary))
    rows = encoded.where("doc_id IS NOT NULL AND size(terms) > 0")
    found = rows.mapInArrow(lambda batches: iter([find_best(weighed.value, batches, size)]), "item_id bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).select("item_id", "rank", "doc_id", "score")
