"""Main text of web pages by a recurrent block labeller.

A page is read as the sequence of its text blocks. Each block is described by the tags and class
names on its path, by hashed word vectors and by a few measures such as its share of link text. A
bidirectional LSTM reads the whole sequence in both directions, so every block is judged with the
page around it in view, and the blocks it accepts make up the text.

There are no hand-made labels. The network learns from pages whose markup tells article from
surroundings (``article``, ``nav``, class names such as ``sidebar``). Further surroundings are
mixed in, and at random such markup is hidden from the network, so that it also learns to judge
by length, links, words and position.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.labelled import in_sample

PATH_SLOTS = 128
WORD_SLOTS = 32
MEASURES = 5
HIDDEN = 16
# The labeller is fitted on about this many pages at most, none of them longer than this.
TRAINING_PAGES = 400
TRAINING_LENGTH = 50_000

# Markup that encloses an article, and markup of what surrounds or interrupts one.
CONTENT = {"article", "main"}
SURROUNDINGS = {
    "nav", "header", "footer", "aside", "form", "menu", "sidebar", "ad", "ads", "advert", "banner", "cookie",
    "notice", "comment", "comments", "breadcrumb", "related", "share", "social", "promo", "newsletter",
}
TELLING = CONTENT | SURROUNDINGS
# Elements that never show text of their own, elements without an end tag, and those that end a block.
HIDDEN_TAGS = {"script", "style", "template", "noscript", "svg", "head", "title", "iframe", "object"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK_TAGS = {
    "address", "article", "aside", "blockquote", "body", "dd", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol", "option",
    "p", "pre", "section", "table", "td", "th", "tr", "ul",
}
# What a head may hold. Anything else ends it, for its end tag may be left out.
HEAD_TAGS = {"html", "head", "base", "link", "meta", "title", "noframes", "style", "noscript", "script", "template"}
_NAME = re.compile(r"[a-z]+")


@dataclass(frozen=True)
class Block:
    """A run of text without a block boundary; ``path`` names its ancestors from the outside in (see :func:`longer_path`)."""

    text: str
    path: tuple[str, ...]
    link_share: float


@lru_cache(maxsize=1 << 14)
def longer_path(path: tuple[str, ...], names: tuple[str, ...]) -> tuple[str, ...]:
    """``path`` with those of an element's names that tell the labeller something new.

    A path lists telling markup once each and other names once per input slot. It is thus of bounded
    length however deep a page nests, and elements that add nothing share the path of their parent.
    """
    taken = {zlib.crc32(name.encode()) % PATH_SLOTS for name in path if name not in TELLING}
    for name in names:
        slot = zlib.crc32(name.encode()) % PATH_SLOTS
        if name not in path if name in TELLING else slot not in taken:
            path += (name,)
            if name not in TELLING:
                taken.add(slot)
    return path


class Element(NamedTuple):
    """An open element: its tag, its path, and whether text in it is hidden or part of a link."""

    tag: str
    path: tuple[str, ...] = ()
    hidden: bool = False
    linked: bool = False


class BlockParser(HTMLParser):
    """Collects the blocks of a page; tolerates unclosed and stray tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Element("")]
        self.count: Counter[str] = Counter()  # open elements by tag
        self.parts: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.open[-1].path, min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def close_to(self, tag: str) -> None:
        if not self.count[tag]:
            return
        ended = None
        while ended != tag:
            ended = self.open.pop().tag
            self.count[ended] -= 1

    def in_head(self) -> bool:
        return self.open[-1].tag == "head"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in HEAD_TAGS and self.in_head():
            self.close_to("head")
        if tag in BLOCK_TAGS:
            self.flush()
            # A paragraph ends where the next block begins, and so does a list item or cell.
            for ended in {"p", tag} & {"p", "li", "option", "td", "th", "tr", "dt", "dd"}:
                if any(element.tag == ended for element in self.open[-4:]):
                    self.close_to(ended)
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID_TAGS:
            marks = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
            above = self.open[-1]
            path = longer_path(above.path, (tag, *_NAME.findall(marks.lower())))
            self.open.append(Element(tag, path, above.hidden or tag in HIDDEN_TAGS, above.linked or tag == "a"))
            self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        self.close_to(tag)

    def handle_data(self, data: str) -> None:
        if data.strip() and self.in_head():
            self.close_to("head")
        if not self.open[-1].hidden:
            self.parts.append(data)
            self.linked += len(data) if self.open[-1].linked else 0


def blocks_of(html: str | None) -> list[Block]:
    """Text blocks of a page in order; none for a null or empty page."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def markup_label(block: Block) -> float:
    """1 for article text, 0 for surroundings, NaN where the markup doesn't tell."""
    label = np.nan
    for name in block.path:
        if name in CONTENT:
            label = 1.0
        elif name in SURROUNDINGS and not (name == "header" and label == 1.0):
            return 0.0
    return label


def describe(blocks: Sequence[Block]) -> np.ndarray:
    """One input row per block."""
    rows = np.zeros((len(blocks), PATH_SLOTS + WORD_SLOTS + MEASURES), np.float32)
    for row, block in zip(rows, blocks, strict=True):
        for name in block.path:
            row[zlib.crc32(name.encode()) % PATH_SLOTS] = 1
        words = block.text.split(" ")
        slots = np.fromiter((zlib.crc32(word.encode()) for word in words), np.int64, len(words)) % WORD_SLOTS
        row[PATH_SLOTS : PATH_SLOTS + WORD_SLOTS] = np.bincount(slots, minlength=WORD_SLOTS) / len(words)
        ends = sum(block.text.count(mark) for mark in ".!?")
        row[-MEASURES:] = (np.log1p(len(words)) / 4, block.link_share, min(1, ends / len(words)), block.text[-1] in ".!?", 1)
    return rows


class BlockLabeller:
    """Bidirectional LSTM with one output per block, in numpy."""

    def __init__(self, seed: int = 2):
        random = np.random.default_rng(seed)
        inputs = PATH_SLOTS + WORD_SLOTS + MEASURES + HIDDEN
        self.gates = [random.normal(0, 0.1, (inputs, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
        for gates in self.gates:
            gates[-HIDDEN - 1, HIDDEN : 2 * HIDDEN] = 1  # remember at first
        self.out = random.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32)

    def _run(self, gates: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, list]:
        """States for ``inputs`` (steps x pages x features), and what the backward pass needs."""
        steps, pages, _ = inputs.shape
        driven = inputs @ gates[:-HIDDEN]
        state, cell = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32)
        states, trace = np.empty((steps, pages, HIDDEN), np.float32), []
        for step in range(steps):
            mixed = driven[step] + state @ gates[-HIDDEN:]
            sigmoid = 1 / (1 + np.exp(-np.clip(mixed[:, : 3 * HIDDEN], -30, 30)))
            enter, forget, leave = np.split(sigmoid, 3, axis=1)
            fresh = np.tanh(mixed[:, 3 * HIDDEN :])
            before, cell = cell, forget * cell + enter * fresh
            trace.append((state, before, enter, forget, leave, fresh, np.tanh(cell)))
            state = leave * np.tanh(cell)
            states[step] = state
        return states, trace

    @staticmethod
    def _backward_order(lengths: np.ndarray, steps: int) -> np.ndarray:
        """For each step and page the step that mirrors it within the page."""
        step = np.arange(steps)[:, None]
        return np.where(step < lengths, lengths - 1 - step, step)

    def _states(self, inputs: np.ndarray, lengths: np.ndarray) -> tuple:
        mirror, page = self._backward_order(lengths, len(inputs)), np.arange(inputs.shape[1])
        ahead, trace_ahead = self._run(self.gates[0], inputs)
        back, trace_back = self._run(self.gates[1], inputs[mirror, page])
        both = np.concatenate([ahead, back[mirror, page], np.ones((*ahead.shape[:2], 1), np.float32)], axis=2)
        return both, mirror, page, trace_ahead, trace_back

    def label(self, pages: Sequence[np.ndarray]) -> list[np.ndarray]:
        """For each page (rows from :func:`describe`) which blocks belong to the main text."""
        results: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if len(page)), key=lambda i: len(pages[i]))
        while order:
            group = [order.pop()]
            longest = len(pages[group[0]])
            while order and (len(group) + 1) * longest <= 8192:
                group.append(order.pop())
            inputs, lengths = pad([pages[i] for i in group])
            chosen = self._states(inputs, lengths)[0] @ self.out > 0
            for column, i in enumerate(group):
                results[i] = chosen[: len(pages[i]), column]
        return results

    def fit(self, pages: Sequence[np.ndarray], labels: Sequence[np.ndarray], passes: int = 6, rate: float = 0.01, seed: int = 4) -> BlockLabeller:
        """Fit by back-propagation through whole pages with Adam; blocks labelled NaN don't count."""
        random = np.random.default_rng(seed)
        parameters = [*self.gates, self.out]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        count = 0
        for _ in range(passes):
            for batch in np.array_split(random.permutation(len(pages)), max(1, len(pages) // 32)):
                inputs, lengths = pad([pages[i] for i in batch])
                truth = pad([labels[i][:, None] for i in batch], np.nan)[0][:, :, 0]
                both, mirror, page, trace_ahead, trace_back = self._states(inputs, lengths)
                known = ~np.isnan(truth)
                error = np.where(known, 1 / (1 + np.exp(-np.clip(both @ self.out, -30, 30))) - np.nan_to_num(truth), 0) / max(1, known.sum())
                on_states = error[:, :, None] * self.out[:-1]
                slopes = [
                    self._slopes(self.gates[0], inputs, trace_ahead, on_states[:, :, :HIDDEN]),
                    self._slopes(self.gates[1], inputs[mirror, page], trace_back, on_states[mirror, page][:, :, HIDDEN:]),
                    np.tensordot(error, both, 2),
                ]
                count += 1
                for parameter, slope, (first, second) in zip(parameters, slopes, moments, strict=True):
                    first += 0.1 * (slope - first)
                    second += 0.001 * (slope**2 - second)
                    parameter -= rate * (first / (1 - 0.9**count)) / (np.sqrt(second / (1 - 0.999**count)) + 1e-8)
        return self

    @staticmethod
    def _slopes(gates: np.ndarray, inputs: np.ndarray, trace: list, on_states: np.ndarray) -> np.ndarray:
        slope = np.zeros_like(gates)
        on_state = np.zeros_like(on_states[0])
        on_cell = np.zeros_like(on_states[0])
        for step in range(len(inputs) - 1, -1, -1):
            state, before, enter, forget, leave, fresh, shown = trace[step]
            on_state = on_state + on_states[step]
            on_cell = on_cell + on_state * leave * (1 - shown**2)
            on_mixed = np.concatenate(
                [
                    on_cell * fresh * enter * (1 - enter),
                    on_cell * before * forget * (1 - forget),
                    on_state * shown * leave * (1 - leave),
                    on_cell * enter * (1 - fresh**2),
                ],
                axis=1,
            )
            slope[:-HIDDEN] += inputs[step].T @ on_mixed
            slope[-HIDDEN:] += state.T @ on_mixed
            on_state, on_cell = on_mixed @ gates[-HIDDEN:].T, on_cell * forget
        return slope


def pad(pages: Sequence[np.ndarray], fill: float = 0) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side (steps x pages x features), and their lengths."""
    lengths = np.array([len(page) for page in pages])
    padded = np.full((lengths.max(), len(pages), pages[0].shape[1]), fill, np.float32)
    for column, page in enumerate(pages):
        padded[: len(page), column] = page
    return padded, lengths


def training_pages(pages: Sequence[list[Block]], seed: int = 8) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Inputs and labels: each page as it is, and once with foreign surroundings mixed in and markup hidden."""
    random = np.random.default_rng(seed)
    markup = sorted(SURROUNDINGS - {"header"})
    texts = [" ".join(block.text.split(" ")[:25]) for page in pages for block in page]
    for page in pages:
        labels = np.array([markup_label(block) for block in page])
        yield describe(page), labels
        mixed, truth = [], []
        for block, label in zip(page, labels, strict=True):
            if random.random() < 0.15:
                outer = ("html", "body") if random.random() < 0.5 else block.path[:3]
                mark = str(random.choice(markup))
                for _ in range(random.integers(1, 4)):
                    mixed.append(Block(str(random.choice(texts)), (*outer, "div", mark, "p"), float(random.random() < 0.3)))
                    truth.append(0.0)
            mixed.append(block)
            truth.append(label)
        if random.random() < 0.3:
            mixed = [replace(block, path=tuple(name for name in block.path if name not in TELLING)) for block in mixed]
        yield describe(mixed), np.array(truth)


def fit_labeller(pages: DataFrame) -> BlockLabeller:
    """Fit on a bounded sample of ``pages``, chosen by a hash of their ids and addresses."""
    usable = pages.where(F.length("html").between(1, TRAINING_LENGTH)).select("html", F.struct("page_id", "url").alias("key"))
    sample = usable.where(in_sample(F.col("key"), TRAINING_PAGES, pages.count())).select("html").collect()
    examples = [blocks for row in sample if (blocks := blocks_of(row["html"]))]
    labeller = BlockLabeller()
    return labeller.fit(*zip(*training_pages(examples), strict=True)) if examples else labeller


def extract(labeller: BlockLabeller, pages: Sequence[str | None]) -> list[str]:
    """Main text of each page: its blocks in page order, separated by an empty line."""
    blocks = [blocks_of(html) for html in pages]
    chosen = labeller.label([describe(page) for page in blocks])
    return ["\n\n".join(block.text for block, keep in zip(page, keeps, strict=True) if keep) for page, keeps in zip(blocks, chosen, strict=True)]


def main_text(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` (empty if there is none) and ``n_chars`` per page row."""
    labeller = labeller or fit_labeller(pages)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                texts = extract(labeller, part["html"])
                yield pd.DataFrame({"page_id": part["page_id"].astype("Int64").array, "url": part["url"].array, "text": texts, "n_chars": [len(text) for text in texts]})

    return pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInPandas(read, "page_id bigint, url string, text string, n_chars bigint")
