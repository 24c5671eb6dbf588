"""Counting quotient filters over n-grams of word ids: compact, lossless counters.

Up to five 32-bit word ids are permuted, invertibly, into a 64-bit quotient and
a remainder. The quotient places an entry, and the full remainder is kept with it, so
no two n-grams are ever taken for each other and the ids can be read back. A filter is
sorted by quotient; filters merge by sorting their entries together and adding counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD = np.uint64(32)
LOW = np.uint64(0xFFFFFFFF)
FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)  # odd, so they can be undone
SHIFTS = (30, 27, 31)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; a one-to-one mapping."""
    for shift, factor in zip(SHIFTS, (*FACTORS, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x


def unmixed(x: np.ndarray) -> np.ndarray:
    """The numbers that ``mixed`` gives ``x`` for."""
    for shift, factor in zip(SHIFTS[::-1], (1, *FACTORS[::-1])):
        x = x * np.uint64(pow(factor, -1, 2**64))
        known = shift
        y = x
        while known < 64:
            y, known = x ^ (y >> np.uint64(shift)), known + shift
        x = y
    return x


def _spread(remainder: np.ndarray) -> np.ndarray:
    """One 64-bit number per remainder, by which quotients are shifted."""
    total = np.zeros(remainder.shape[1], np.uint64)
    for row in remainder:
        total = mixed(total + row.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    return total


def quotients(ids: np.ndarray) -> np.ndarray:
    """The quotients of n-grams, one per column of ``ids``: the first two ids, mixed
    and shifted by what the others (the remainder) give."""
    head = mixed((ids[0].astype(np.uint64) << WORD) | ids[1])
    return head ^ _spread(ids[2:]) if len(ids) > 2 else head


@dataclass
class Filter:
    """Entries in ascending order of ``quotient``, each n-gram once: ``remainder`` has
    a row per further word, ``count`` the occurrences."""

    quotient: np.ndarray
    remainder: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, quotient: np.ndarray, remainder: np.ndarray, count: np.ndarray | None = None) -> "Filter":
        """Count entries in any order, each as often as ``count`` says, else once."""
        if not len(quotient):
            return cls(quotient, remainder, np.zeros(0, np.int64))
        order = np.argsort(quotient, kind="stable")
        quotient, remainder = quotient[order], remainder[:, order]
        same = quotient[1:] == quotient[:-1]
        alike = same & (remainder[:, 1:] == remainder[:, :-1]).all(0)
        if (same != alike).any():  # different n-grams share a quotient: order them by remainder, too
            again = np.lexsort((*remainder, quotient))
            quotient, remainder, order = quotient[again], remainder[:, again], order[again]
            alike = (quotient[1:] == quotient[:-1]) & (remainder[:, 1:] == remainder[:, :-1]).all(0)
        first = np.flatnonzero(np.concatenate(([True], ~alike)))
        counts = np.diff(np.append(first, len(order))) if count is None else np.add.reduceat(count[order], first)
        return cls(quotient[first], remainder[:, first], counts.astype(np.int64))

    @classmethod
    def merged(cls, filters: list["Filter"]) -> "Filter":
        """One filter with the counts of all."""
        parts = [(f.quotient, f.remainder, f.count) for f in filters]
        quotient, remainder, count = zip(*parts)
        return cls.of(np.concatenate(quotient), np.concatenate(remainder, axis=1), np.concatenate(count))

    def ids(self) -> np.ndarray:
        """The n-grams, one per column."""
        head = self.quotient ^ _spread(self.remainder) if len(self.remainder) else self.quotient
        head = unmixed(head)
        return np.vstack([head >> WORD, head & LOW, self.remainder.astype(np.uint64)]).astype(np.uint32)

    def split(self, bits: int) -> list[tuple[int, "Filter"]]:
        """The filter's parts by the upper ``bits`` of their quotients."""
        if not bits:
            return [(0, self)] if len(self.quotient) else []
        part = (self.quotient >> np.uint64(64 - bits)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=1 << bits))
        return [
            (int(part[a]), Filter(self.quotient[a:b], self.remainder[:, a:b], self.count[a:b])) for a, b in zip(cuts, cuts[1:])
        ]

    def stored(self) -> bytes:
        """The filter as bytes: steps between quotients, remainders and counts, each by
        rows of equal bytes, which are mostly zero and compress well."""
        planes = [np.diff(self.quotient, prepend=np.uint64(0)), *self.remainder.astype("<u4"), self.count.astype("<u8")]
        return b"".join(np.ascontiguousarray(p).view(np.uint8).reshape(len(self.count), -1).T.tobytes() for p in planes)

    @classmethod
    def restored(cls, data: bytes, words: int) -> "Filter":
        """The filter of ``words``-grams that ``stored`` gave."""
        planes = np.frombuffer(data, np.uint8).reshape(8 + 4 * (words - 2) + 8, -1)
        read = lambda a, b, kind: np.ascontiguousarray(planes[a:b].T).view(kind).ravel()
        rest = [read(8 + 4 * i, 12 + 4 * i, "<u4") for i in range(words - 2)]
        remainder = np.array(rest, np.uint32).reshape(words - 2, planes.shape[1])
        return cls(np.cumsum(read(0, 8, "<u8"), dtype=np.uint64), remainder, read(len(planes) - 8, len(planes), "<i8"))
