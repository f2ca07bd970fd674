"""Token counts of whole texts without shuffling a single word.

Words are looked up in two tiers. The lengths (in tokens) of frequent words are broadcast as one
compact table; a worker encodes any other word once and remembers its length. Both tiers sit in
one dictionary per worker, so counting a text is one lookup per word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from spokewise.llm.encoding import CACHED_LENGTH, CACHED_WORDS, text_encoder

# The frequent tier: its size, and the texts that it is read off. Only speed depends on these.
FREQUENT_WORDS = 20_000
SAMPLED_TEXTS = 2_000
SAMPLED_TEXT_LENGTH = 20_000

SPACE_MARK = "▁"
# The space before a word belongs to it, as do further spaces; the last run may have no word.
_WORDS = re.compile(r" ( *[^ ]+| *$)")


class WordLengths(dict):
    """Number of tokens per word; a word stands without its one leading space."""

    def __init__(self, model: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.pieces = SentencePieceProcessor(model_file=model)

    def __missing__(self, word: str) -> int:
        # A lone trailing space is one token, but an empty text has none.
        length = len(self.pieces.encode(word)) if word else 1
        if len(self) < CACHED_WORDS and len(word) <= CACHED_LENGTH:
            self[word] = length
        return length

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if SPACE_MARK in text:  # the library treats the mark as a space
            text = text.replace(SPACE_MARK, " ")
        plain = "  " not in text and text[0] != " " and text[-1] != " "
        return sum(map(self.__getitem__, text.split(" ") if plain else _WORDS.findall(" " + text)))


def splits_at_spaces(model: str) -> bool:
    """Whether the model has no piece with a space after another character, which counting by word needs."""
    pieces = SentencePieceProcessor(model_file=model)
    return not any(SPACE_MARK in pieces.id_to_piece(i).lstrip(SPACE_MARK) for i in range(pieces.get_piece_size()))


def frequent_lengths(documents: DataFrame, model: str) -> dict[str, int]:
    """Lengths of words that are frequent in a bounded sample of texts of ordinary length."""
    sample = documents.where(F.length("text") <= SAMPLED_TEXT_LENGTH).select("text").head(SAMPLED_TEXTS)
    words = Counter(word for row in sample for word in row["text"].split(" ") if len(word) <= CACHED_LENGTH)
    lengths = WordLengths(model, {})
    return {word: lengths[word] for word, _ in words.most_common(FREQUENT_WORDS)}


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per row.

    ``tokenizer`` is a sentencepiece ``.model`` or a tokenizers ``.json`` file. Null and empty
    texts have no tokens; repeated rows are counted separately.
    """
    by_word = tokenizer.endswith(".model") and splits_at_spaces(tokenizer)
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_lengths(documents, tokenizer) if by_word else {})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if by_word:
            of = WordLengths(tokenizer, frequent.value).count
        elif tokenizer.endswith(".model"):
            pieces = SentencePieceProcessor(model_file=tokenizer)

            def of(text: str | None) -> int:
                return len(pieces.encode(text or ""))

        else:
            encoder = text_encoder(tokenizer)

            def of(text: str | None) -> int:
                return len(encoder.ids(text)) // 4

        for batch in batches:
            n_tokens = pd.Series([of(text) for text in batch["text"]], dtype="int64")
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_bytes": batch["n_bytes"], "n_tokens": n_tokens, "over_limit": n_tokens > limit})

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    rows = documents.select(F.col("doc_id").cast("bigint"), "text", n_bytes)
    return rows.mapInPandas(count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
