"""The corpus operators against brute force, exact round trips and made-up rows with odd values."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spokewise.llm import decontamination, exact_dedup, extraction, packing, quality, simhash, token_counts, token_files, toxicity, warc
from spokewise.llm.rows import keep_rows

VOCABULARIES = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, WORD_LEVEL, PIECES = (f"{VOCABULARIES}/{name}" for name in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"))
BIRDS = "Every autumn the old geese leave the northern lakes and fly along the coast until they reach the warm bays of the south"
# Made-up rows: nulls, repeated rows and ids, white space of all kinds, special tokens, a long text.
TEXTS = [
    (1, BIRDS), (2, BIRDS.replace(" ", "\t\n")), (2, BIRDS.replace(" ", "\t\n")), (3, None), (4, ""), (None, "no id"), (None, None),
    (5, " two  spaces and\n \nbreaks "), (6, "x<|endoftext|>y ▁ \x1c ü 日本"), (7, "word " * 5000), (7, "same id"), (8, BIRDS + " again"), (9, "   "),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(doc_id, text, "row", 1.5) for doc_id, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string, length double").repartition(3).checkpoint()


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def key(values):
    return sorted(tuple((v is None, v) for v in row) for row in values)


def ids(path, text, end):
    return np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_packing_fills_sequences_without_gaps(docs, none):
    rows = packing.pack_documents(docs, BYTE_LEVEL, capacity=64).collect()
    whole = {}
    for row in rows:
        whole.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in whole.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(len(ids(BYTE_LEVEL, text, 0)) for _, text in TEXTS)
    assert sum(row.length for row in rows) == total and len(whole) == -(-total // 64)
    assert packing.pack_documents(none, BYTE_LEVEL).count() == 0


def test_sweep_is_best_fit_decreasing():
    random = np.random.default_rng(0)
    for _ in range(30):
        lengths = sorted(random.integers(1, 21, 60).tolist(), reverse=True)
        gaps = []
        for length in lengths:
            fitting = [gap for gap in gaps if gap >= length]
            if fitting:
                gaps.remove(min(fitting))
            gaps.append((min(fitting) if fitting else 20) - length)
        runs = packing.sweep({n: lengths.count(n) for n in set(lengths)}, 20)
        ranks = np.arange(len(lengths))
        run = np.searchsorted(runs["rank"], ranks, side="right") - 1
        sequence = runs["sequence"][run] + ranks - runs["rank"][run]
        assert np.bincount(sequence, lengths).max() <= 20 and sequence.max() + 1 <= len(gaps)


def test_token_files_round_trip(spark, docs, none, scratch):
    token_files.write_token_files(docs, WORD_LEVEL, f"{scratch}/some")
    rows = sorted(token_files.read_token_index(spark, f"{scratch}/some").collect(), key=lambda row: row.start)
    expected = [(doc_id, len(found := ids(WORD_LEVEL, text, 1)), zlib.crc32(found.tobytes())) for doc_id, text in TEXTS]
    assert key((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == key(expected)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert [r.doc_id for r in rows if r.doc_id] == sorted(r.doc_id for r in rows if r.doc_id)
    token_files.write_token_files(none, WORD_LEVEL, f"{scratch}/none")
    assert token_files.read_token_index(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_any_range_of_packed_ids_can_be_read(bits):
    numbers = np.random.default_rng(bits).integers(0, 1 << bits, 10_000).astype("<u4")
    segment = token_files.Segment(b"-" + token_files.build_segment([5, None], [numbers[:9000].tobytes(), numbers[9000:].tobytes()], bits, 0, 0), 1)
    for start, stop in ((0, 10_000), (4095, 4097), (9000, 10_000), (5, 5)):
        assert (segment.ids(start, stop) == numbers[start:stop]).all()


def test_token_counts_equal_the_library(docs, none):
    pieces = SentencePieceProcessor(model_file=PIECES)
    expected = [(doc_id, len((text or "").encode()), n := len(pieces.encode(text or "")), n > 100) for doc_id, text in TEXTS]
    assert key(map(tuple, token_counts.count_tokens(docs, PIECES, limit=100).collect())) == key(expected)
    assert token_counts.count_tokens(none, PIECES).count() == 0


def test_exact_duplicates(docs, none):
    digest = {text: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest() for _, text in TEXTS}
    groups = {}
    for doc_id, text in TEXTS:
        groups.setdefault(digest[text], []).append(doc_id)
    first = {sha: min((i for i in found if i is not None), default=None) for sha, found in groups.items()}
    expected = [(doc_id, first[digest[text]], len(groups[digest[text]]), digest[text]) for doc_id, text in TEXTS]
    result = exact_dedup.deduplicate(docs)
    rows = result.collect()
    assert key((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == key(expected)
    assert sum(r.kept for r in rows) == len(groups)
    kept = keep_rows(docs, result.where("kept"))
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.deduplicate(none).count() == 0


def test_texts_of_a_history_are_dropped(docs):
    rows = exact_dedup.deduplicate(docs, history=docs.where("doc_id = 1")).collect()
    assert {r.doc_id for r in rows if r.group_size == 1 and r.keep_id == 1} == {1, 2}
    assert not any(r.kept for r in rows if r.doc_id in (1, 2)) and len(rows) == len(TEXTS)


def test_near_duplicates_equal_all_pairs(spark, none):
    random = np.random.default_rng(1)
    words = ["w%d" % i for i in range(400)]
    texts = [" ".join(random.choice(words, 60)) for _ in range(60)]
    texts += [text + " End" for text in texts[:30]] + [texts[0], None, "", "One two"]
    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), max_bits=9).collect()

    def brute(text):
        found = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + 4]), 42) for i in range(max(1, len(found) - 3))] if found else []
        return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))

    prints = [brute(text) for text in texts]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 9) for i in range(len(texts))]
    assert key((r.doc_id, int(r.fingerprint, 16), r.component_id) for r in rows) == key(zip(range(len(texts)), prints, component, strict=True))
    assert sum(r.kept for r in rows) == len(set(component)) < len(texts)
    assert simhash.near_duplicates(none).count() == 0


def test_benchmark_leaks(spark, none):
    random = np.random.default_rng(2)
    words = ["term%d" % i for i in random.zipf(1.3, 3000) % 900]
    texts = [" ".join(random.choice(words, 150)) for _ in range(120)]
    items = [" ".join(random.choice(words, n)) for n in (20, 40, 130)]
    reworded = items[1].split()
    reworded[5] = reworded[20] = "other"
    texts[3] += " " + items[0] + " " + texts[4]
    texts[7] = texts[8] + " " + " ".join(reworded) + " " + texts[9]
    texts[11] = items[2]
    docs = spark.createDataFrame([*enumerate(texts), (500, None), (501, "")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short")], "item_id bigint, text string")
    rows = decontamination.leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(3, 0), (7, 1), (11, 2)}
    assert decontamination.leaks(none, benchmark).count() == decontamination.leaks(docs, benchmark.where("false")).count() == 0


def test_leaks_of_an_item_whose_copies_fill_a_third_of_the_rows(spark):
    random = np.random.default_rng(6)
    texts = [" ".join(random.choice(["term%d" % i for i in range(900)], 150)) for _ in range(120)]
    item = " ".join("item%d" % i for i in range(24))
    texts[5] += " " + item + " " + texts[6]
    docs = spark.createDataFrame([*enumerate(texts + [item] * 60)], "doc_id bigint, text string")
    rows = decontamination.leaks(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string")).collect()
    assert {r.doc_id for r in rows} == {5, *range(120, 180)}


def test_toxicity_of_unseen_forms():
    random = np.random.default_rng(3)
    plain = ["river", "stone", "cloud", "paper", "window", "garden", "letter", "summer", "bridge", "forest"]
    texts = [" ".join(random.choice(plain, 60)) for _ in range(200)]
    # A made-up insult in several forms; one form is kept out of the training texts.
    forms = ["glorpface", "glorpfaces", "glorpfaced", "glorpfacing"]
    toxic = []
    for text in texts[:80]:
        found = text.split()
        for at in random.integers(0, 60, 3):
            found[at] = str(random.choice(forms[:3]))
        toxic.append(" ".join(found))
    scorer = toxicity.fit(texts + toxic, [0] * len(texts) + [1] * len(toxic)).scorer()
    assert scorer.score(f"{texts[5]} {forms[3]} {texts[6]}") >= toxicity.THRESHOLD > scorer.score(texts[7])
    assert scorer.score(None) == scorer.score("") == 0
    assert toxicity.fit([], []).scorer().score("anything") < toxicity.THRESHOLD


def test_quality_tells_prose_from_stutter():
    random = np.random.default_rng(4)
    plain = ["word%d" % i for i in range(500)]
    good = [" ".join(random.choice(plain, 50)) + "." for _ in range(150)]
    bad = [" ".join(np.repeat(random.choice(plain, 8), 7)) for _ in range(100)]
    weights = quality.fit(good[:100] + bad[:70], [1] * 100 + [0] * 70)
    features = quality.NgramFeatures()
    assert all(quality.score_text(weights, features, text) >= quality.THRESHOLD for text in good[100:])
    assert all(quality.score_text(weights, features, text) < quality.THRESHOLD for text in bad[70:])
    assert 0 <= quality.score_text(weights, features, None) <= 1


def page(number):
    """A made-up page with an article between several kinds of surroundings."""
    body = "".join(f"<p>Paragraph {number} {i} tells of   birds &amp; lakes, and of all that lives there.</p>" for i in range(3 + number % 4))
    return (
        f"<html><head><title>t</title></head><body><nav><a href=/>Home</a><a href=/a>About</a></nav><div class='ad'>Buy {number} now</div>"
        f"<article><h1>Title {number}</h1>{body}</article><aside>Related pages</aside><footer>Contact us</footer><script>x('</p>')</script></body></html>"
    )


def test_page_text(spark):
    rows = [(i, f"u{i}", page(i)) for i in range(60)] + [(None, None, None), (99, "u", ""), (1, "u1", page(1))]
    texts = {r.page_id: r for r in extraction.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    expected = "\n\n".join(["Title 5", *(f"Paragraph 5 {i} tells of birds & lakes, and of all that lives there." for i in range(4))])
    assert texts[5].text == expected and texts[5].n_chars == len(expected)
    assert texts[None].text == texts[99].text == "" and len(texts) == 62


def test_head_without_end_tag():
    whole = extraction.blocks_of(page(5))
    assert whole and extraction.blocks_of(page(5).replace("</head>", "")) == whole
    for start in ("<p>", "<span>", ""):
        blocks = extraction.blocks_of(f"<html><head><meta charset=utf-8><title>t</title><noscript><img src=x>off</noscript>\n{start}Some text")
        assert [block.text for block in blocks] == ["Some text"]


def test_archive_audit(spark, scratch):
    pages = spark.createDataFrame([(i, f"http://x/{i}", page(i % 7) * (i % 5)) for i in range(300)] + [(None, None, None)], "page_id bigint, url string, html string")
    records = warc.records(pages)
    spoilt = records.selectExpr("archive", "place", "CASE WHEN place.page_id IN (7, 123) THEN replace(record, 'birds', 'words') ELSE record END AS record")
    copies = []
    for name, copy in (("a", records), ("b", spoilt), ("c", records.where("place.page_id IS NULL OR place.page_id <> 299"))):
        warc.write_archives(copy, f"{scratch}/{name}")
        copies.append(warc.read_archives(spark, f"{scratch}/{name}"))
    assert copies[0].count() == 301 and copies[0].where("uri IS NULL").count() == 0
    assert {(r.uri, r.state) for r in warc.audit(copies[0], copies[1]).collect()} == {("http://x/7", "changed"), ("http://x/123", "changed")}
    assert warc.audit(copies[0], copies[0]).count() == 0
    assert [(r.uri, r.state) for r in warc.audit(copies[0], copies[2]).collect()] == [("http://x/299", "missing")]
    assert [(r.uri, r.state) for r in warc.audit(copies[2], copies[0]).collect()] == [("http://x/299", "added")]


def test_archive_audit_after_lost_bytes(spark):
    # Made-up records; the second copy lost a byte of one and the whole of another.
    data = [f"WARC/1.1\r\nWARC-Target-URI: u{i}\r\nContent-Length: 5\r\n\r\npag{i:02}\r\n\r\n".encode() for i in range(40)]
    copies = []
    for parts in (data, [*data[:4], data[4].replace(b"pag", b"pa"), *data[5:20], *data[21:]]):
        whole = b"".join(parts)
        rows = [(0, at, length, uri, hashlib.sha256(whole[at : at + length]).hexdigest()) for at, length, uri in warc.parse(whole)]
        copies.append(spark.createDataFrame(rows, "archive int, offset bigint, length bigint, uri string, sha256 string"))
    assert {(r.uri, r.state) for r in warc.audit(*copies).collect()} == {("u4", "changed"), ("u20", "missing")}
