"""Benchmark decontamination by latent semantic retrieval.

Documents are cut into passages, and a randomised singular value decomposition of the TF-IDF
matrix of all passages gives every word a short latent vector. A benchmark item and every window
of a document are sums of such vectors; windows whose cosine with an item is high enough are
candidates, reworded copies included. A candidate counts as a leak if it has most of the item's
words in the same order (longest common subsequence) and also the words of its answer.

The decomposition never holds the matrix. Each task adds up what its passages contribute to the
product of the matrix with a few random vectors, tasks are summed as a tree, and only a table of
``TERMS`` x ``RANK`` numbers reaches the driver, whatever the size of the corpus. Benchmark items
are searched in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.rows import ROW_KEY, row_key
from spokewise.settings import shared_dir

TERMS = 1 << 15
RANK = 40
PASSAGE_WORDS = 32
# Windows start at every block of this many words. Items longer than ITEM_WORDS are cut up.
BLOCK_WORDS = 8
ITEM_WORDS = 56
# Shorter items would resemble ordinary prose; they are searched for by exact sequence.
SHORTEST_ITEM = 8
ITEMS_PER_BLOCK = 4_000
# Weight of a word that every passage has.
LEAST_WEIGHT = 0.05
# With fewer words in common, unrelated prose is taken for a copy; with more, reworded copies are lost.
MIN_COSINE = 0.5
MIN_COMMON = 0.58
MIN_ANSWER = 0.3
ANSWER_WORDS = 6
_WORKING_WORDS = 60_000
_LEAKS = f"doc_id bigint, {ROW_KEY} string, item_id bigint, similarity double"
_BYTES_AT_ONCE = 1 << 18
# Bytes of words: ASCII letters, digits, the underscore, and all of other scripts. General and
# Latin-1 punctuation and signs are removed first.
_WORD_BYTES = bytes(byte if chr(byte).isalnum() or byte == 0x5F or byte >= 0x80 else 0x20 for byte in range(256))
_SYMBOLS = re.compile(rb"\xc2[\x80-\xbf]|\xe2[\x80-\xaf][\x80-\xbf]|\xe3\x80[\x80-\x91]")
_BASE = np.uint32(0x9E3779B1)
_BYTE_VALUES = np.random.default_rng(3).integers(1, 1 << 32, 256, dtype=np.uint32)
_BYTE_VALUES[0x20] = 0


def _folded(text: str | None) -> bytes:
    """UTF-8 text in lower case with a space for every byte that belongs to no word."""
    if not text:
        return b""
    data = text.lower().encode()
    return (data if text.isascii() else _SYMBOLS.sub(b" ", data)).translate(_WORD_BYTES)


def number_words(texts: Sequence[str | None]) -> list[np.ndarray]:
    """The words of each text as 16-bit hashes, worked out for many texts at once.

    A word's hash is the sum of a random number per byte times a power of its place in the word.
    """
    data = [_folded(text) for text in texts]
    ends = np.cumsum([len(each) + 1 for each in data])
    joined = b" ".join(data) + b" "
    hashes, places, at = [np.zeros(0, np.uint16)], [np.zeros(0, np.int64)], 0
    while at < len(joined):
        stop = joined.find(b" ", min(at + _BYTES_AT_ONCE, len(joined) - 1)) + 1
        part = np.frombuffer(joined, np.uint8, stop - at, at)
        letter = part != 0x20
        starts = np.flatnonzero(letter & ~np.concatenate([[False], letter[:-1]]))
        if len(starts):
            spans = np.diff(starts, append=len(part))
            place = np.arange(starts[0], len(part)) - np.repeat(starts, spans)
            powers = np.cumprod(np.full(spans.max(), _BASE, np.uint32), dtype=np.uint32)
            value = np.add.reduceat(_BYTE_VALUES[part[starts[0] :]] * powers[place], starts - starts[0])
            hashes.append((value * _BASE >> np.uint32(16)).astype(np.uint16))
            places.append(starts + at)
        at = stop
    return np.split(np.concatenate(hashes), np.searchsorted(np.concatenate(places), ends[:-1])) if data else []


def encode_words(documents: DataFrame) -> DataFrame:
    """Stored rows of ``doc_id``, row key and all words of the text as 16-bit numbers."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [numbers.tobytes() for numbers in number_words(batch.pop("text"))]
            yield batch.astype({"doc_id": "Int64"}).assign(words=words)

    shared_dir(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("bigint"), row_key().alias(ROW_KEY), "text")
    return rows.mapInPandas(encode, f"doc_id bigint, {ROW_KEY} string, words binary").checkpoint()


def _sum_over(encoded: DataFrame, add: Callable[[np.ndarray, np.ndarray], None], shape: tuple, dtype: type) -> np.ndarray:
    """Sum over all tasks of an array to which ``add(total, passages)`` adds; a passage is a row of terms."""

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            for texts in working_sets([np.frombuffer(words, np.uint16) for words in batch["words"]]):
                add(total, blocks_of_terms(texts, PASSAGE_WORDS))
        yield pd.DataFrame({"total": [total.tobytes()]})

    parts = encoded.select("words").mapInPandas(task, "total binary").rdd.map(lambda row: np.frombuffer(row["total"], dtype))
    return parts.treeReduce(np.add, depth=3).reshape(shape)


def working_sets(texts: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Non-empty texts in groups of bounded total length (one long text may exceed it)."""
    held, size = [], 0
    for text in texts:
        if len(text):
            held.append(text)
            size += len(text)
        if size >= _WORKING_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def block_starts(lengths: list[int], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the blocks of joined texts, and for each block the number of its text's end block."""
    blocks = [-(-length // words) for length in lengths]
    first = np.cumsum([0, *lengths[:-1]])
    starts = np.concatenate([at + np.arange(n) * words for at, n in zip(first, blocks, strict=True)])
    return starts, np.repeat(np.cumsum(blocks), blocks)


def blocks_of_terms(texts: list[np.ndarray], words: int) -> np.ndarray:
    """Terms of the texts' blocks, a row each; the last block of a text is filled up with ``TERMS``."""
    lengths = [len(text) for text in texts]
    starts, _ = block_starts(lengths, words)
    end = np.repeat(np.cumsum(lengths), [-(-length // words) for length in lengths])
    place = starts[:, None] + np.arange(words)
    joined = np.concatenate(texts) % TERMS
    return np.where(place < end[:, None], joined[np.minimum(place, len(joined) - 1)].astype(np.int32), TERMS)


def block_sums(vectors: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Sum of the vectors of each block's terms; ``vectors`` ends with a zero row for the filling."""
    return np.einsum("bwd->bd", vectors.take(blocks, axis=0))


@dataclass
class LatentSpace:
    """``vectors``: latent vector per term and a last row of zeros; ``passages``: number of passages with each term."""

    vectors: np.ndarray
    passages: np.ndarray


def fit_latent_space(encoded: DataFrame, rank: int = RANK, seed: int = 11) -> LatentSpace | None:
    """Randomised SVD of the TF-IDF matrix of all passages; None if there is nothing to decompose."""

    def count(total: np.ndarray, passages: np.ndarray) -> None:
        terms = np.sort(passages, axis=1)
        first = np.diff(terms, axis=1, prepend=-1) > 0
        total[:TERMS] += np.bincount(terms[first], minlength=TERMS + 1)[:TERMS]
        total[TERMS] += len(passages)

    *passages, n = _sum_over(encoded, count, (TERMS + 1,), np.int64)
    passages = np.array(passages)
    # Even a word of every passage keeps some weight: copies of one document can make all words of an item common.
    weight = np.where(passages > 0, np.maximum(np.log((n + 1) / (passages + 1)), LEAST_WEIGHT), 0)
    weight = np.minimum(weight, np.log(max(n / 20, 2))).astype(np.float32)
    random = np.random.default_rng(seed).normal(size=(TERMS, rank)).astype(np.float32)
    weighted = weight[:, None] * random

    with_filling = np.append(weighted, np.zeros((1, rank), np.float32), axis=0)

    def project(total: np.ndarray, passages: np.ndarray) -> None:
        # Adds M'(M R) for the passages' rows M: each term collects the projections of its passages.
        terms = passages.ravel()
        for row, projected in zip(total, block_sums(with_filling, passages).T, strict=True):
            row += np.bincount(terms, np.repeat(projected, PASSAGE_WORDS), TERMS + 1)[:TERMS]

    sketch = _sum_over(encoded, project, (rank, TERMS), np.float32).T.astype(float) * weight[:, None]
    if not sketch.any():
        return None
    # Nystrom: right singular vectors and values of M from S = M'M R alone.
    shift = 1e-6 * np.linalg.norm(sketch)
    sketch += shift * random
    core = random.T.astype(float) @ sketch
    values, basis = np.linalg.eigh((core + core.T) / 2)
    useful = values > values[-1] * 1e-9
    vectors, singular, _ = np.linalg.svd(sketch @ (basis[:, useful] / np.sqrt(values[useful])), full_matrices=False)
    latent = np.append(weight[:, None] * vectors / singular, np.zeros((1, len(singular))), axis=0)
    return LatentSpace(latent.astype(np.float32), passages)


@dataclass
class Items:
    """Benchmark items cut into pieces: their ids, words, answers (a row each, padded with -1), places of their rarest words, and latent vectors."""

    ids: list[int]
    words: list[np.ndarray]
    answers: np.ndarray
    rarest: np.ndarray
    vectors: np.ndarray
    blocks: np.ndarray


def prepare_items(rows: list, space: LatentSpace) -> Items | None:
    """Pieces of at most ``ITEM_WORDS`` words. Without an answer column, rare words stand for the answer."""
    pieces = []
    answers = number_words([row["answer"] if "answer" in row else None for row in rows])
    for row, words, answer in zip(rows, number_words([row["text"] for row in rows]), answers, strict=True):
        if len(words) < SHORTEST_ITEM:
            continue
        for piece in np.array_split(words, -(-len(words) // ITEM_WORDS)):
            rare = np.argsort(space.passages[piece % TERMS], kind="stable")
            pieces.append((row["item_id"], piece, answer if len(answer) else piece[rare[:ANSWER_WORDS]], rare[0]))
    if not pieces:
        return None
    ids, words, answers, rarest = zip(*pieces, strict=True)
    vectors = np.stack([space.vectors[piece % TERMS].sum(axis=0) for piece in words])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    padded = np.full((len(answers), max(map(len, answers))), -1, np.int64)
    for place, answer in zip(padded, answers, strict=True):
        place[: len(answer)] = answer
    return Items(list(ids), list(words), padded, np.array(rarest), vectors, np.array([max(1, round(len(w) / BLOCK_WORDS)) for w in words]))


def common_subsequence(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of each row of ``left`` with that of ``right``."""
    best = np.zeros((len(left), left.shape[1] + 1), np.int16)
    for column in right.T:
        step = best[:, :-1] + (left == column[:, None])
        np.maximum(best[:, 1:], step, out=best[:, 1:])
        np.maximum.accumulate(best, axis=1, out=best)
    return best[:, -1]


def find_leaks(texts: list[np.ndarray], items: Items, space: LatentSpace) -> list[tuple[int, int, float]]:
    """(text, piece, share of the piece's words found in order) for every leak in non-empty texts."""
    lengths = [len(text) for text in texts]
    words = np.concatenate(texts)
    starts, end_block = block_starts(lengths, BLOCK_WORDS)
    text_of = np.repeat(np.arange(len(texts)), [-(-n // BLOCK_WORDS) for n in lengths])
    text_start = np.cumsum([0, *lengths])
    sums = block_sums(space.vectors, blocks_of_terms(texts, BLOCK_WORDS))
    upto = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums, axis=0, dtype=float)])
    word_places = WordPlaces(words, items)
    found = [(int(text_of_place), piece, 1.0) for piece, places in word_places.exact_copies(text_start)
             for text_of_place in np.searchsorted(text_start, places, side="right") - 1]
    for size in np.unique(items.blocks):
        members = np.flatnonzero(items.blocks == size)
        window = (upto[np.minimum(np.arange(len(starts)) + size, end_block)] - upto[:-1]).astype(np.float32)
        floor = MIN_COSINE * np.linalg.norm(window, axis=1) + 1e-9
        near = window @ items.vectors[members].T - floor[:, None]
        # Of all windows close to an item, few have its answer's words in reach.
        at, which = word_places.windows_with_answers(members, starts, size + 3)
        close = near[at, which]
        before, after = np.maximum(at - 1, 0), np.minimum(at + 1, len(starts) - 1)
        # Of neighbouring windows of one text only the closest needs a look.
        peak = (close >= 0) & ((at == before) | (text_of[at] != text_of[before]) | (close >= near[before, which]))
        peak &= (at == after) | (text_of[at] != text_of[after]) | (close > near[after, which])
        at, which = at[peak], which[peak]
        width = (size + 3) * BLOCK_WORDS
        begin = np.maximum(starts[at] - BLOCK_WORDS, text_start[text_of[at]])
        end = np.minimum(begin + width, text_start[text_of[at] + 1])
        answered = word_places.answered_between(members[which], begin, end) >= MIN_ANSWER
        at, which, begin, end = at[answered], which[answered], begin[answered], end[answered]
        order = np.argsort(which, kind="stable")
        for mine in np.split(order, np.flatnonzero(np.diff(which[order])) + 1) if len(order) else ():
            piece = int(members[which[mine[0]]])
            target = items.words[piece]
            place = begin[mine, None] + np.arange(width)
            seen = np.where(place < end[mine, None], words[np.minimum(place, len(words) - 1)].astype(np.int32), -1)
            share = common_subsequence(seen, np.broadcast_to(target, (len(seen), len(target)))) / len(target)
            good = share >= MIN_COMMON
            found += zip(text_of[at[mine[good]]].tolist(), [piece] * int(good.sum()), share[good].tolist(), strict=True)
    return found


class WordPlaces:
    """Where the answers' words and the items' rarest words occur in ``words``."""

    def __init__(self, words: np.ndarray, items: Items):
        self.words, self.items, self.span = words, items, len(words) + 1
        self.rarest = np.array([piece[at] for piece, at in zip(items.words, items.rarest, strict=True)], np.int64)
        sought = np.zeros(1 << 16, bool)
        sought[items.answers[items.answers >= 0]] = sought[self.rarest] = True
        places = np.flatnonzero(sought[words])
        # Sorted by word, then place; the last entry lies behind all that is looked up.
        self.keys = np.append(np.sort(words[places].astype(np.int64) * self.span + places), np.iinfo(np.int64).max)

    def windows_with_answers(self, members: np.ndarray, starts: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
        """(window, member) pairs with enough answer words, repeats included, within ``blocks`` blocks around the window."""
        answers = self.items.answers[members]
        member, column = np.nonzero(answers >= 0)
        word = answers[member, column]
        low, high = (np.searchsorted(self.keys, w * self.span) for w in (word, word + 1))
        count = high - low
        place = self.keys[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())] % self.span
        block = np.searchsorted(starts, place, side="right") - 1
        window = block[:, None] + np.arange(1 - blocks, 2)
        pair = window * len(members) + np.repeat(member, count)[:, None]
        found, times = np.unique(pair[(window >= 0) & (window < len(starts))], return_counts=True)
        at, which = np.divmod(found, len(members))
        enough = times >= MIN_ANSWER * (answers >= 0).sum(axis=1)[which]
        return at[enough], which[enough]

    def answered_between(self, pieces: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Share of each piece's answer words that occur from ``begin`` to before ``end``."""
        hits, wanted = np.zeros(len(pieces)), np.zeros(len(pieces))
        for column in self.items.answers.T:
            word = column[pieces]
            first = self.keys[np.searchsorted(self.keys, word * self.span + begin)]
            hits += (word >= 0) & (first < word * self.span + end)
            wanted += word >= 0
        return hits / np.maximum(wanted, 1)

    def exact_copies(self, text_start: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(piece, places) where all words of a piece stand in sequence; its latent vector doesn't matter."""
        low, high = (np.searchsorted(self.keys, word * self.span) for word in (self.rarest, self.rarest + 1))
        for piece in np.flatnonzero(high > low):
            target = self.items.words[piece]
            at = self.keys[low[piece] : high[piece]] % self.span - self.items.rarest[piece]
            at = at[at >= 0]
            at = at[at + len(target) <= text_start[np.searchsorted(text_start, at, side="right")]]
            for place, word in enumerate(target):
                if not len(at):
                    break
                at = at[self.words[at + place] == word]
            if len(at):
                yield int(piece), at


def exact_sequences(documents: DataFrame, items: list) -> DataFrame:
    """Documents that hold the words of very short items in exactly the same sequence."""
    sought: dict[bytes, list[int]] = {}
    for row in items:
        if phrase := b" ".join(_folded(row["text"]).split()):
            sought.setdefault(phrase, []).append(row["item_id"])
    lengths = sorted({phrase.count(b" ") + 1 for phrase in sought})

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(batch["doc_id"].astype("Int64"), batch[ROW_KEY], batch["text"], strict=True):
                words = _folded(text).split()
                held = {b" ".join(words[at : at + n]) for n in lengths for at in range(len(words) - n + 1)} & sought.keys()
                rows += [(doc_id, key, item, 1.0) for phrase in held for item in sought[phrase]]
            yield pd.DataFrame(rows, columns=["doc_id", ROW_KEY, "item_id", "similarity"]).astype({"doc_id": "Int64", "item_id": "Int64", "similarity": float})

    return documents.select(F.col("doc_id").cast("bigint"), row_key().alias(ROW_KEY), "text").mapInPandas(find, _LEAKS)


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain benchmark items: ``doc_id``, ``item_id``, ``similarity`` and the row key.

    One row per document row and item. Null texts and texts without words match nothing. Items under
    ``SHORTEST_ITEM`` words are found only where the same words stand in the same sequence.
    ``benchmark`` has ``item_id`` and ``text`` and may have ``answer``.
    """
    encoded = encode_words(documents)
    nothing = documents.sparkSession.createDataFrame([], _LEAKS)
    space = fit_latent_space(encoded) if not encoded.isEmpty() else None
    if space is None:
        return nothing
    columns = [F.col("item_id").cast("bigint"), "text", *(["answer"] if "answer" in benchmark.columns else [])]
    blocks = max(1, -(-benchmark.count() // ITEMS_PER_BLOCK))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    shared = documents.sparkSession.sparkContext.broadcast(space)

    def search(items: Items) -> DataFrame:
        held = documents.sparkSession.sparkContext.broadcast(items)

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                texts = [np.frombuffer(words, np.uint16) for words in batch["words"]]
                rows = iter(np.flatnonzero([len(text) > 0 for text in texts]).tolist())
                hits = []
                for group in working_sets(texts):
                    row = [next(rows) for _ in group]
                    hits += [(row[text], held.value.ids[piece], share) for text, piece, share in find_leaks(group, held.value, shared.value)]
                found = pd.DataFrame(hits, columns=["row", "item_id", "similarity"]).groupby(["row", "item_id"], as_index=False, dropna=False).max()
                keys = batch[["doc_id", ROW_KEY]].iloc[found["row"].astype(int)].reset_index(drop=True)
                yield keys.astype({"doc_id": "Int64"}).assign(item_id=found["item_id"].astype("Int64"), similarity=found["similarity"].astype(float))

        return encoded.mapInPandas(find, _LEAKS)

    results = []
    for number in range(blocks):
        rows = benchmark.where(block == number).select(*columns).collect()
        if items := prepare_items(rows, space):
            results.append(search(items))
        short = [row for row, words in zip(rows, number_words([row["text"] for row in rows]), strict=True) if 0 < len(words) < SHORTEST_ITEM]
        if short:
            results.append(exact_sequences(documents, short))
    return reduce(DataFrame.unionByName, results, nothing)
