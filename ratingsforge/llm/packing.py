"""Pack tokenized documents into training sequences of a fixed length.

Texts are tokenized and cut where the work is: Spark moves only a few numbers
per piece. The pieces are dealt out evenly by key, and each task fills its own
sequences by bin completion: the longest piece left opens a sequence, and a
branch-and-bound search over the lengths left picks what completes it.
"""

from __future__ import annotations

import functools
import itertools
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratingsforge.llm.words import Table, byte_letters, chunks_of, words_of

BLOCK_PIECES = 200_000  # packed at once, which bounds a task's memory
PIECE = "piece int, start long, length long, ids_crc32 long"


class WordIds(Table):
    """Token ids per normalised word, as little-endian 32-bit numbers."""

    def __init__(self, tokenizer: Tokenizer):
        self.model = tokenizer.model
        self.letters = byte_letters()

    def value(self, word: str) -> bytes:
        spelled = word if word.isascii() else "".join(self.letters[b] for b in word.encode())
        return np.array([t.id for t in self.model.tokenize(spelled)], dtype="<u4").tobytes()


class ChunkIds(Table):
    """Token ids per run of text between white space."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.words = WordIds(self.tokenizer)

    def value(self, chunk: str) -> bytes:
        # letters up to U+024F are the same in every Unicode version; for
        # others, and for special strings, the tokenizer cuts the words itself
        if "<|" in chunk or not (chunk.isascii() or max(chunk) < "ɐ") or not chunk.isprintable():
            return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join(map(self.words.__getitem__, words_of(chunk)))


@functools.cache
def _ids(tokenizer_file: str) -> ChunkIds:
    return ChunkIds(tokenizer_file)


def token_ids(text: str, tokenizer_file: str) -> bytes:
    """The ids that the tokenizer gives a text, without special tokens added,
    as little-endian 32-bit numbers."""
    return b"".join(map(_ids(tokenizer_file).__getitem__, chunks_of(text)))


def completion(lengths: list[int], counts: dict[int, int], room: int, nodes: int = 400) -> list[int]:
    """Lengths, largest first, that fill ``room`` best.

    ``lengths`` holds the distinct lengths left in ascending order, ``counts`` how many
    pieces have each. The search goes depth first and takes as many pieces of each length
    as fit, longest first, so the first incumbent is the best-fit filling. It steps back by one piece
    at a time, gives a branch up when nothing shorter is left to fill it, and ends at no waste
    or after ``nodes`` fillings; then the best one found holds.
    """
    best: list[tuple[int, int]] = []
    least, left, k = room + 1, room, len(lengths) - 1
    chosen: list[tuple[int, int]] = []  # (place in lengths, pieces)
    while True:
        while left >= lengths[0] and (k := min(k, bisect_right(lengths, left) - 1)) >= 0:
            pieces = min(counts[lengths[k]], left // lengths[k])
            chosen.append((k, pieces))
            left -= pieces * lengths[k]
            k -= 1
        if left < least:
            best, least = chosen.copy(), left
        nodes -= 1
        while chosen and chosen[-1][0] == 0:  # with fewer of the shortest, there is only more waste
            left += lengths[0] * chosen.pop()[1]
        if not least or not chosen or nodes <= 0:
            return undominated(lengths, counts, {lengths[i]: n for i, n in best}, least)
        k, pieces = chosen.pop()
        left += lengths[k]
        if pieces > 1:
            chosen.append((k, pieces - 1))
        k -= 1


def undominated(lengths: list[int], counts: dict[int, int], filling: dict[int, int], waste: int) -> list[int]:
    """The filling, largest piece first, with two pieces replaced by one as long as that is
    possible without more waste: short pieces are worth more to later sequences."""
    while True:
        pairs = ((x, y) for x in filling for y in filling if x > y or (x == y and filling[x] > 1))
        for x, y in pairs:
            at = bisect_right(lengths, x + y + waste) - 1
            while at >= 0 and lengths[at] >= x + y and counts[lengths[at]] == filling.get(lengths[at], 0):
                at -= 1
            if at >= 0 and lengths[at] >= x + y:
                waste -= lengths[at] - x - y
                for length, more in ((lengths[at], 1), (x, -1), (y, -1)):
                    filling[length] = filling.get(length, 0) + more
                filling = {length: n for length, n in filling.items() if n}
                break
        else:
            return [length for length in sorted(filling, reverse=True) for _ in range(filling[length])]


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece (lengths in 1..capacity)."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    waiting: dict[int, list[int]] = {}
    for i in order[::-1].tolist():
        waiting.setdefault(int(lengths[i]), []).append(i)
    counts = {n: len(x) for n, x in waiting.items()}
    left = sorted(counts)
    number = 0

    def take(length: int, at: int) -> None:
        i = waiting[length].pop()
        counts[length] -= 1
        if not counts[length]:
            left.remove(length)
        sequence[i], offset[i] = number, at

    while left:
        at = left[-1]
        take(at, 0)
        if left and left[0] <= capacity - at:
            for length in completion(left, counts, capacity - at):
                take(length, at)
                at += length
        number += 1
    return sequence, offset


def packed_sequences(
    spark: SparkSession, documents: DataFrame, tokenizer: str, capacity: int, end_id: int = 0,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Per piece of a document: the key, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` in the sequence.

    A document is its text's ids and then ``end_id``; a null text is empty, so
    every document has at least one piece. Only documents longer than
    ``capacity`` are cut, into full pieces and a last one that may be shorter.
    Repeated rows are packed as often as they occur; other columns are ignored.
    """
    spark.sparkContext.addFile(tokenizer)
    name = tokenizer.rstrip("/").rpartition("/")[2]
    end = np.array([end_id], dtype="<u4").tobytes()

    @F.pandas_udf(f"array<struct<{PIECE.replace(' ', ':').replace(',:', ',')}>>")
    def cut(texts: pd.Series) -> pd.Series:
        path, step = SparkFiles.get(name), 4 * capacity
        found = []
        for t in texts:
            ids = (token_ids(t, path) if t else b"") + end
            found.append([
                {"piece": k, "start": at // 4, "length": len(ids[at : at + step]) // 4, "ids_crc32": zlib.crc32(ids[at : at + step])}
                for k, at in enumerate(range(0, len(ids), step))
            ])
        return pd.Series(found)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size, first = [], 0, TaskContext.get().partitionId() << 40
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                waiting.append(batch)
                size += len(batch)
            if size >= BLOCK_PIECES or (batch is None and size):
                pieces = pd.concat(waiting, ignore_index=True)
                waiting, size = [], 0
                sequence, pieces["offset"] = pack(pieces["length"].to_numpy(), capacity)
                pieces["sequence_id"] = sequence + first
                first += int(sequence.max()) + 1
                yield pieces

    pieces = documents.select(F.col(key), F.inline(cut(F.col(text))))
    kind = documents.schema[key].dataType.simpleString()
    # in one mixed order, whatever order the shuffle delivers: a repeated task gives the same sequences
    mixed = pieces.repartition(key, "piece").sortWithinPartitions(F.xxhash64(key, "piece", "ids_crc32"), key, "piece", "ids_crc32")
    return (
        mixed
        .mapInPandas(fill, f"{key} {kind}, {PIECE}, offset long, sequence_id long")
        .select(key, "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    )
