"""Sharding, hard negatives and ranked search against brute force on small made-up tables."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.llm import hard_negatives, lexical_search, sharding

DOCUMENTS = "doc_id bigint, text string"


# -- sharding ----------------------------------------------------------------------------------
@pytest.mark.parametrize("rows", [1, 2, 3, 25, 1000])
def test_the_permutation_holds_every_row_once_and_can_be_inverted(rows):
    order = sharding.permuted(np.arange(rows), rows, seed=4)
    assert sorted(order) == list(range(rows))
    for number in range(min(rows, 40)):
        shard, slot = int(order[number] % 7), int(order[number] // 7)
        assert sharding.row_at(shard, slot, rows, 7, seed=4) == number
    with pytest.raises(IndexError):
        sharding.row_at(0, rows, rows, 7)


def placed(spark, rows, shards, **options):
    documents = spark.createDataFrame(rows, DOCUMENTS + ", shard string")
    return sharding.assign_shards(documents.repartition(3), shards, **options).collect()


def test_shards_are_even_gap_free_and_reproducible(spark):
    rows = [(i, f"text {i % 5}", "old") for i in range(101)] + [(None, None, None), (None, "", "x"), (7, "text 2", "old")]
    found = placed(spark, rows, 8)
    slots = {}
    for row in found:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert sorted(map(len, slots.values())) == [13] * 8
    assert all(sorted(held) == list(range(13)) for held in slots.values())
    assert sorted(row["row_number"] for row in found) == list(range(104))
    key = lambda row: (str(row["doc_id"]), str(row["text"]), row["shard"], row["slot"])
    assert sorted(map(key, found)) == sorted(map(key, placed(spark, rows[::-1], 8)))
    assert sorted(map(key, found)) != sorted(map(key, placed(spark, rows, 8, seed=1)))


def test_few_or_no_rows(spark):
    assert placed(spark, [], 8) == []
    assert {(row["slot"]) for row in placed(spark, [(1, "a", None), (2, "b", None)], 8)} == {0}


def test_written_shards_hold_the_table_in_slot_order(spark, scratch):
    documents = spark.range(50).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), F.col("id").cast("int")).alias("text"))
    sharding.write_shards(documents, scratch, 4)
    back = spark.read.parquet(scratch)
    assert sorted(row["doc_id"] for row in back.collect()) == list(range(50))
    for row in back.collect():
        assert sharding.row_at(row["shard"], row["slot"], 50, 4) == row["row_number"] == row["doc_id"]


# -- hard negatives ----------------------------------------------------------------------------
def brute_force_negatives(rows, anchors, positives=5, negatives=3):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, label, a in usable:
        if anchor % anchors:
            continue
        scores = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, other, v in usable if i != anchor)
        for minus, positive, _ in [s for s in scores if s[2] == label][:positives]:
            window = [s for s in scores if s[2] != label and 50 * -minus <= 100 * -s[0] <= 95 * -minus]
            found |= {(anchor, positive, rank, i, -minus, -s) for rank, (s, i, _) in enumerate(window[:negatives], 1)}
    return found


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "_ROWS", 64)
    random.seed(3)
    centres = [[random.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [float(np.float32(c + random.gauss(0, spread))) for c in centres[i % 4]], random.randrange(3)) for i in range(400)]
    rows += [(400 + i, rows[i][1], rows[i][2]) for i in range(60)]  # repeated vectors tie
    rows += [(1000, None, 1), (1005, [1.0, None, 1.0, 0, 0, 0], 1), (1010, [float("nan")] * 6, 1), (1015, [float("inf")] * 6, 2), (1020, rows[0][1], None), (1025, [0.0] * 6, 1)]
    rows = [(i, v and [None if x is None else float(x) for x in v], label) for i, v, label in rows]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").repartition(4)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len({tuple(row) for row in found}) > 50
    assert {tuple(row) for row in found} == brute_force_negatives(rows, 5)


def test_far_rows_are_not_scored_again():
    """Anchors close to their parents leave most rows outside the windows."""
    random = np.random.default_rng(1)
    anchors = np.round(random.normal(0, 1, (30, 8)) + 1000)
    points = np.concatenate([np.round(random.normal(0, 1, (5, 8)) + 1000), np.round(random.normal(0, 5, (200, 8)))])
    tree = hard_negatives.spanning_tree(np.arange(30), np.zeros(30), anchors)
    scored = list(hard_negatives.scored_in_windows(tree, points, lambda _, low, high: high >= 1_000_000))
    assert sum(len(rows) for _, rows, _ in scored[1:]) == 29 * 5
    for anchor, rows, scores in scored:
        assert (scores == points[rows] @ tree.points[anchor]).all()


def test_no_anchor_or_label_to_compare_gives_no_rows(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    for rows in ([], [(1, [1.0], 1)], [(5, [1.0], 1), (6, [1.0], 1)], [(5, [], 1), (6, [1.0, 2.0], 2)]):
        assert hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") % 5 == 0).count() == 0


# -- ranked search -----------------------------------------------------------------------------
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force_search(documents, queries, size=10):
    def split(text):
        return _TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))

    held = [(i, split(text)) for i, text in documents]
    n, total = sum(bool(words) for _, words in held), sum(len(words) for _, words in held)
    having = Counter(word for _, words in held for word in set(words))
    found = set()
    for item, text in queries:
        scores = []
        for i, words in held:
            score = 0
            for term in split(text):
                if tf := words.count(term):
                    m = 25 + 75 * len(words) * n // total
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * having[term] + 1))) * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0 and i is not None:
                scores.append((-score, i))
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:size], 1)}
    return found


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_PER_BLOCK", 12)
    monkeypatch.setattr(lexical_search, "DOCUMENTS_PER_TREE", 100)
    random.seed(5)
    words = [f"w{i}" for i in range(60)] + ["Ünï", "ÜNÏ", "it's", "Wort-teil", "\x7f", "日本語"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: " ".join(random.choices(words, weights, k=n))
    documents = [(i, text(random.choice([1, 5, 30, 200]))) for i in range(300)]
    documents += [(300 + i, documents[i][1].upper()) for i in range(30)]
    documents += [(900, None), (901, ""), (902, " .,;"), (None, text(20)), (5, documents[5][1])]
    queries = [(i, text(random.choice([1, 4, 25]))) for i in range(30)] + [(98, None), (99, "unseen")]
    found = lexical_search.search(spark.createDataFrame(documents, DOCUMENTS).repartition(3), spark.createDataFrame(queries, "item_id bigint, text string"))
    assert {tuple(row) for row in found.collect()} == brute_force_search(documents, queries)


def test_search_without_documents_or_queries(spark):
    empty, one = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([(1, "a b")], DOCUMENTS)
    queries = one.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(empty, queries).count() == 0
    assert lexical_search.search(one, queries.limit(0)).count() == 0
    assert [tuple(row) for row in lexical_search.search(one, queries).collect()] == [(1, 1, 1, 2 * 287 * 555555)]
