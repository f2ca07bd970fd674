"""Nothing of an input is skipped: short and adjacent items, late letters, deep pages, empty tables."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.llm import decontamination, extraction, toxicity, warc

DOCUMENTS, ITEMS = "doc_id bigint, text string", "item_id bigint, text string"


def found(spark, texts, items):
    docs = spark.createDataFrame([*enumerate(texts)], DOCUMENTS).coalesce(2)
    rows = decontamination.leaks(docs, spark.createDataFrame([*enumerate(items)], ITEMS)).collect()
    assert len(rows) == len({(r.doc_id, r.item_id) for r in rows})
    return {(r.doc_id, r.item_id) for r in rows}


@pytest.fixture()
def prose():
    """Made-up prose of 1,200 words, a few of them very frequent."""
    random = np.random.default_rng(12)
    words = np.array(["".join(random.choice(list("abcdefghinorstuéñ"), random.integers(2, 9))) for _ in range(1200)])
    return lambda n: " ".join(words[random.zipf(1.25, n) % len(words)])


def test_adjacent_copies_of_a_short_document_are_all_found(spark, prose):
    for length in (8, 7, 3):
        item = " ".join(f"leak{i}" for i in range(length))
        assert found(spark, [item] * 5 + [prose(100) for _ in range(30)] + [item.replace("leak1", "other")], [item]) - {(35, 0)} == {(i, 0) for i in range(5)}


def test_short_items_need_the_exact_sequence(spark, prose):
    texts = ["One: two, THREE!", "one two", "three two one", "xone two three", *(prose(60) for _ in range(20))]
    assert found(spark, texts, ["one two three", "...", None]) == {(0, 0)}


def test_all_exact_copies_and_most_reworded_ones_are_found(spark, prose):
    random = np.random.default_rng(3)
    items = [prose(int(n)) for n in random.integers(16, 90, 40)]
    for replaced, least in ((0, 1.0), (0.3, 0.9)):
        texts = []
        for i in range(200):
            words = [prose(1) if random.random() < replaced else word for word in items[i % 40].split()]
            texts.append(f"{prose(random.integers(0, 200))} {' '.join(words)} {prose(random.integers(0, 200))}")
        hits = found(spark, texts + [prose(150) for _ in range(400)], items)
        planted = {(i, i % 40) for i in range(200)}
        assert len(hits & planted) >= least * 200
        assert len(hits - planted) <= 600 * 40 / 10_000  # unrelated prose rarely resembles an item


def test_words_are_split_as_letters_digits_and_underscores():
    texts = ["It's “quoted” — 3.5 «Ñandú» snake_case", "", None, "a" * 600_000 + " b", " \n", "日本語 テキスト。終"]
    numbers = decontamination.number_words(texts)
    assert [len(each) for each in numbers] == [7, 0, 0, 2, 0, 3]
    assert (numbers[0] == decontamination.number_words(["it s quoted 3 5 ñandú SNAKE_CASE"])[0]).all()
    assert len(np.unique(decontamination.number_words([" ".join(map(str, range(20_000)))])[0])) > 16_000


def test_letters_after_the_fortieth_count():
    clean = [f"plain words of number {i} in quiet prose" for i in range(60)]
    toxic = [f"some {'vilezug'} thing {i} said" for i in range(60)]
    scorer = toxicity.fit(clean + toxic, [0] * 60 + [1] * 60).scorer()
    run = "plainwords" * 8
    assert scorer.score(run + "vilezugvilezugvilezug") > scorer.score(run + "quietproseinwordsofpl")
    assert toxicity.words("é" * 100) == ["é" * 40, "é" * 40, "é" * 20]


def test_a_page_of_unclosed_tags_takes_little_memory():
    page = "".join(f"<div class='c{i} part'>text {i}" for i in range(40_000)) + "</b>" * 40_000
    tracemalloc.start()
    blocks = extraction.blocks_of(page)
    assert tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()
    assert len(blocks) == 40_000 and blocks[-1].text == "text 39999"


def test_an_empty_table_gives_an_empty_audit(spark, scratch):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    warc.write_archives(warc.records(pages), scratch)
    stored = warc.read_archives(spark, scratch)
    assert stored.count() == warc.audit(stored, stored).count() == 0


def test_copies_of_a_page_are_spread_over_archives(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 4000)
    pages = spark.range(0, 400, 1, 20).select(F.lit(7).cast("bigint").alias("page_id"), F.lit("http://x").alias("url"), F.lit("<p>same").alias("html"))
    sizes = [row["count"] for row in warc.records(pages).groupBy("archive").count().collect()]
    assert sum(sizes) == 400 and max(sizes) <= 120
