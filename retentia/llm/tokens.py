"""Fast token ids for tokenizers that treat every word on its own.

Byte-pair encoding is slow, but a corpus repeats its words. Texts are split
into words exactly as the tokenizer does it; each word is encoded once per
task and looked up from then on."""

from __future__ import annotations

import os
import re
from itertools import batched

import numpy as np
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
#: Bytes that a task spends on remembered words; when they are used up, the memory starts anew.
REMEMBERED = 48_000_000
#: What a remembered word takes beside its letters and ids.
WORD_BYTES = 170

# The tokenizer's rule for words, white space apart, for the signs of regular texts.
_LETTERS, _DIGITS = "a-zªµºß-öø-ÿĀ-ɏЀ-ҁҊ-ӿ", "0-9²³¹¼½¾"
_WORD = re.compile(rf"[{_LETTERS}]+|[{_DIGITS}]|'s|'t|'re|'ve|'m|'ll|'d|[^\s{_LETTERS}{_DIGITS}]+")
# Latin and Cyrillic letters, ASCII and common punctuation: here lower-casing maps
# sign to sign and Unicode normalisation changes nothing. "<|" may begin a special token.
_REGULAR = re.compile(
    r"(?:[\t\n\r\x20-\x3B\x3D-\x7E\xA1-įı-ɏЀ-ҁҊ-ӿ‐-‧‰-⁞]++"
    r"|<(?!\|))*+")


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer's file as text; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes whole texts to the same ids as ``Tokenizer.encode`` without
    added special tokens, as little-endian 32-bit numbers.

    The names of special tokens inside a text become their ids, or with
    ``plain_text`` ordinary text."""

    def __init__(self, definition: str, plain_text: bool = False):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain_text
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, words: set[str]) -> None:
        for some in batched(words, 5_000):
            ids = self._ids(" ".join(some))
            start = 0
            for word, end in zip(some, (np.flatnonzero(self.ends_word[ids]) + 1).tolist(), strict=True):
                self.known[word] = ids[start:end].tobytes()
                self.size += WORD_BYTES + len(word) + 4 * (end - start)
                start = end

    def encode(self, text: str) -> bytes:
        if not _REGULAR.fullmatch(text):
            return self._ids(text).tobytes()
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        words = _WORD.findall(text.lower())
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            self._learn({w for w in words if w not in self.known})
            return b"".join(map(self.known.__getitem__, words))
