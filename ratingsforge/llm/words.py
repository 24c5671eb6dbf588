"""Split text into the words that a lower-casing word-end BPE vocabulary encodes.

Such a vocabulary encodes every word by itself, and no word crosses white
space. A text is therefore cut at white space into chunks, each chunk is looked
up in a table kept by the Python worker, and only chunks not seen before are
encoded. A full table takes no more entries, so its size is bounded; frequent
words are met early and so are in it.
"""

from __future__ import annotations

import unicodedata
from typing import Any

import regex

SPECIAL = regex.compile(r"<\|startoftext\|>|<\|endoftext\|>")
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# str.split() also cuts at these four separators, which the vocabulary encodes.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def chunks_of(text: str) -> list[str]:
    """The runs of ``text`` between white space."""
    if any(c in text for c in NOT_SPACE):
        return [c for c in SPACE.split(text) if c]
    return text.split()


def words_of(chunk: str) -> list[str]:
    """The normalised words of a chunk, in order."""
    if chunk.isascii():
        return WORD.findall(chunk.lower())
    composed = unicodedata.normalize("NFC", chunk)
    return WORD.findall("".join(map(str.lower, composed)))  # letter by letter: no final sigma


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in the vocabulary:
    the byte's own Latin-1 letter where that is printable, else the next free
    code point from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters, free = {b: chr(b) for b in own}, 256
    for b in range(256):
        if b not in letters:
            letters[b], free = chr(free), free + 1
    return [letters[b] for b in range(256)]


class Table(dict):
    """A dictionary that computes missing values, and keeps them until it is full."""

    limit = 500_000

    def value(self, key: str) -> Any:
        raise NotImplementedError

    def __missing__(self, key: str) -> Any:
        found = self.value(key)
        if len(self) < self.limit and len(key) <= 64:
            self[key] = found
        return found
