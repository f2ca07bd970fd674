"""Exact token ids of whole texts, encoded once per distinct word.

A byte-pair tokenizer never merges across the boundaries its splitting rule draws, so a
text's ids are the joined ids of its words. A worker therefore keeps the ids of the words it
has met and calls the tokenizers library only for new ones. Texts in which a boundary
depends on more than one word (runs of white space, special tokens written out) go to the
library whole, so the ids always equal ``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache
from pathlib import Path
from string import ascii_letters, ascii_lowercase

import numpy as np
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
# A worker keeps at most this many words, and no word longer than this many characters.
CACHED_WORDS = 400_000
CACHED_LENGTH = 80

_MARKS = ".,;:!?|%$&*#()"
_TWO_SPACES = re.compile(r"\s\s")
# Python treats these four control characters as white space, the tokenizers do not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
# Byte-level tokenizers write visible Latin-1 characters for the bytes of the same number, and the
# characters from 256 on, in order, for all other bytes.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(sorted({*range(256)} - _VISIBLE))}
# Letters before this one are letters in every version of Unicode.
_LATIN_END = "\u0250"


def byte_letters(text: str) -> str:
    """``text`` in the byte alphabet of byte-level tokenizers."""
    return text.encode().decode("latin-1").translate(_BYTE_LETTERS)


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit bytes, computed when first asked for.

    The first words met stay: in running text those are the frequent ones. A word followed by
    punctuation is looked up as those two parts, since no tokenizer here merges across them.
    Rare words make up most of the work. Those of Latin letters alone skip the splitting rule, and
    lower-case ones of a to z the normaliser too, if the tokenizer is seen to leave them whole.
    """

    def __init__(self, tokenizer: Tokenizer, marks: WordIds | None = None, prefix: str = ""):
        super().__init__()
        self.normalizer, self.splitter, self.model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
        self.marks, self.prefix = marks if marks is not None else self, prefix
        self.byte_prefix = byte_letters(prefix)
        probe = f"{prefix}{ascii_letters}é"
        self.joins_letters = [piece for piece, _ in self.splitter.pre_tokenize_str(probe)] == [byte_letters(probe)]
        self.keeps_lower = self.joins_letters and self.normalized(ascii_lowercase) == ascii_lowercase

    def normalized(self, text: str) -> str:
        return self.normalizer.normalize_str(text) if self.normalizer else text

    def pieces(self, word: str) -> list[str]:
        """What the splitting rule makes of ``word``, in the byte alphabet."""
        text = self.normalized(self.prefix + word)
        letters = text[len(self.prefix) :]
        if self.joins_letters and letters.isalpha() and max(letters) < _LATIN_END:
            return [byte_letters(text)]
        return [piece for piece, _ in self.splitter.pre_tokenize_str(text)]

    def __missing__(self, word: str) -> bytes:
        if self.keeps_lower and word.isascii() and word.isalpha() and word.islower():
            found = [token.id for token in self.model.tokenize(self.byte_prefix + word)]
        else:
            letters = word.rstrip(_MARKS)
            if len(letters) < len(word) and letters.isalpha():
                return self[letters] + self.marks[word[len(letters) :]]
            found = [token.id for piece in self.pieces(word) for token in self.model.tokenize(piece)]
        ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) < CACHED_WORDS and len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids


def whole_ids(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=ID_TYPE).tobytes()


class TextEncoder:
    """Encodes texts with the tokenizer stored at ``path`` (a ``tokenizers`` JSON file)."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        self.special = [token["content"] for token in settings["added_tokens"]]
        splitter = settings["pre_tokenizer"] or {}
        kinds = [step["type"] for step in splitter.get("pretokenizers", [splitter]) if step]
        # White space belongs to the following word, or is dropped; anything else is encoded whole.
        self.keeps_space = kinds == ["ByteLevel"] and splitter["use_regex"] and not settings["normalizer"]
        self.drops_space = kinds == ["Split", "ByteLevel"] and splitter["pretokenizers"][0]["behavior"] == "Removed"
        self.first = WordIds(self.tokenizer)
        self.later = WordIds(self.tokenizer, self.first, " ")

    @property
    def vocabulary(self) -> int:
        return self.tokenizer.get_vocab_size(with_added_tokens=True)

    def ids(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; none for a null text."""
        if not text:
            return b""
        if any(token in text for token in self.special) or any(mark in text for mark in _SEPARATORS):
            return whole_ids(self.tokenizer, text)
        if self.drops_space:
            return b"".join(map(self.first.__getitem__, text.split()))
        if self.keeps_space and not _TWO_SPACES.search(text):
            first, *later = text.split(" ")
            return self.first[first] + b"".join(map(self.later.__getitem__, later))
        return whole_ids(self.tokenizer, text)


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process and tokenizer file."""
    return TextEncoder(path)
