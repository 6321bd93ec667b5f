"""Token ids of whole texts by a public byte-level BPE vocabulary."""

from __future__ import annotations

import array
import functools
import os
import re
import string

from tokenizers import Tokenizer

WORD_LIMIT = 1_000_000
"""Words a process remembers before it starts afresh; bounds its memory, not the result."""

BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
SIGNS = string.punctuation.replace("'", "")
"""A token never spans a letter and one of these behind it."""
SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
"""Bytes that the vocabulary writes as the character of their number; the others follow from 256 on."""
BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in SHOWN)}


def is_latin(word: str) -> bool:
    """Whether a word is made of Latin letters alone, with or without accents."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0250")


class _SpacedWord(Exception):
    """A space of the text stands beside other white space, so it doesn't start a token for certain."""


class _Words(dict):
    """Ids of a word with the space before it, encoded when first met."""

    def __init__(self, encode, encode_letters):
        super().__init__()
        self.encode, self.encode_letters = encode, encode_letters
        self.line_end, self.signs = encode("\n"), {"": b""}

    def __missing__(self, word: str) -> bytes:
        if is_latin(word):
            return self.keep(word, self.encode_letters(" ", word))
        if not word or word[0].isspace() or word[-1].isspace():
            raise _SpacedWord
        if "\n" in word:
            first, *rest = word.split("\n")
            if all(rest) and not any(x[0].isspace() or x[-1].isspace() for x in (first, *rest)):
                return self[first] + b"".join(self.line_end + self.new("", x) for x in rest)
        return self.keep(word, self.new(" ", word))

    def keep(self, word: str, ids: bytes) -> bytes:
        if len(word) <= 64:
            if len(self) >= WORD_LIMIT:
                self.clear()
            self[word] = ids
        return ids

    def new(self, space: str, word: str) -> bytes:
        letters = word.rstrip(SIGNS)
        if letters == word or not letters[-1:].isalpha():
            return self.encode_letters(space, word) if is_latin(word) else self.encode(space + word)
        signs = word[len(letters) :]
        if len(signs) > 3:
            return self.encode(space + word)
        if signs not in self.signs:
            self.signs[signs] = self.encode(signs)
        return (self[letters] if space else self.new("", letters)) + self.signs[signs]


class TextEncoder:
    """Encodes texts to ids, held as little-endian unsigned 32-bit integers.

    The vocabulary's split pattern starts a new token at every single space or
    line end between two words, whatever stands around it.  So each word is
    encoded once with the space before it, and a text is the sequence of its
    words' ids.  A text with the string of a special token is encoded as a whole,
    and the string becomes that token.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.words = _Words(self._encode, self._encode_letters)

    def _encode(self, text: str) -> bytes:
        return array.array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_letters(self, space: str, letters: str) -> bytes:
        """Ids of Latin letters, which are one piece for the vocabulary's split pattern."""
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_NAMES)
        tokens = self.model.tokenize("\u0120" + letters if space else letters)
        return array.array("I", [token.id for token in tokens]).tobytes()

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(name in text for name in self.special):
            return self._encode(text)
        first, *rest = text.split(" ")
        if not first[-1:].isspace():
            try:
                return self._encode(first) + b"".join(map(self.words.__getitem__, rest))
            except _SpacedWord:
                pass
        first, *rest = BETWEEN_WORDS.split(text)
        return self._encode(first) + b"".join(self.words.get(x) or self._encode(" " + x) for x in rest)

    def forget(self) -> None:
        """Free the remembered words: an idle worker would keep them for as long as it lives."""
        self.words.clear()


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The process's encoder for a vocabulary file."""
    return TextEncoder(path)


def vocabulary(folder: str | None = None) -> str:
    """Path of the 50,257-id vocabulary in ``folder`` (default: ``TOKENIZER_DIR``).

    Every worker opens this path, so the file must be installed on all machines.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
