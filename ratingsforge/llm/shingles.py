"""Word shingles of texts as sets of 64-bit hashes, and their MinHash signatures.

A word is a run of characters other than blanks and the ASCII line and tab
characters, with A-Z in lower case. Texts are hashed as whole arrays, so a
text costs a few passes over its bytes and no loop over its words.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
SEED = 20240607


def _odd(n: int, stream: int) -> np.ndarray:
    """``n`` fixed random odd 64-bit numbers."""
    return np.random.default_rng([SEED, stream]).integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@functools.lru_cache(maxsize=4)
def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd base, modulo 2**64."""
    steps = np.full(n, _odd(1, 0)[0], dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def word_hashes(text: str) -> np.ndarray:
    """One hash per word, in order."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(LOWER), dtype=np.uint8)
    blank = BLANK[data]
    letters = data[~blank]
    if not len(letters):
        return np.empty(0, dtype=np.uint64)
    starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    ends = np.flatnonzero(~blank & np.concatenate((blank[1:], [True]))) + 1
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    longest = int(lengths.max())
    powers = _powers(1 << max(6, (longest - 1).bit_length()))
    return mix(np.add.reduceat((letters + np.uint64(1)) * powers[place], first) + lengths.astype(np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words; a text with
    fewer words has its whole sequence as one, a text without words has none."""
    hashes = word_hashes(text) if text else np.empty(0, dtype=np.uint64)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    found = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for k, factor in enumerate(_odd(width, 1)):
        found += hashes[k : k + len(found)] * factor
    return np.unique(mix(found))


def digest(shingles: np.ndarray) -> bytes:
    """128 bits that equal sets share and different sets do not."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Per coordinate, the smallest value that its own hash function gives a
    member of the set, marked with the coordinate: two signatures have as many
    numbers in common as they have equal coordinates."""
    factors = _odd(coordinates, 2)
    least = np.array([(shingles * f).min() for f in factors], dtype=np.uint64)
    return mix(least ^ mix(factors)).view(np.int64)

