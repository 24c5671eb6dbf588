"""Count the BPE tokens of texts without producing the tokens.

A word starts as one symbol per byte. Its adjacent pairs wait in a heap,
ordered by merge rank and then by place; symbols form a linked list. The lowest
pair is merged again and again until no pair has a rank, and the word's count is
its initial symbols minus the merges made.
"""

from __future__ import annotations

import functools
import json
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratingsforge.llm.words import SPECIAL, Table, byte_letters, chunks_of, words_of

SHIFT = 20  # symbols are numbered below 2**SHIFT
SYMBOL_MASK = (1 << SHIFT) - 1
GONE = SYMBOL_MASK  # no symbol has this number, so no pair with it has a merge
PLACE = 40  # places in a word are below 2**PLACE
PLACE_MASK = (1 << PLACE) - 1


class WordCounts(Table):
    """Tokens per normalised word."""

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        ids = model["vocab"]
        end = model["end_of_word_suffix"]
        self.inner = [ids[c] for c in byte_letters()]
        self.last = [ids[c + end] for c in byte_letters()]
        # (left, right) -> rank and merged symbol, each pair and value packed in one integer
        self.merges = {}
        for rank, pair in enumerate(model["merges"], 1):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left] << SHIFT | ids[right]] = rank << SHIFT | ids[left + right]

    def value(self, word: str) -> int:
        data = word.encode()
        n = len(data)
        symbols = [*map(self.inner.__getitem__, data[:-1]), self.last[data[-1]]]
        rank_of = self.merges.get
        # a heap entry packs the merge and, below it, the place of its left symbol
        heap = []
        left = symbols[0]
        for i in range(1, n):
            right = symbols[i]
            if merge := rank_of(left << SHIFT | right):
                heap.append(merge << PLACE | i - 1)
            left = right
        heapify(heap)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        count = n
        while heap:
            entry = heappop(heap)
            i, merge = entry & PLACE_MASK, entry >> PLACE
            j = after[i]
            # a pair that an earlier merge has changed no longer has this merge
            if j >= n or rank_of(symbols[i] << SHIFT | symbols[j]) != merge:
                continue
            symbols[i] = merged = merge & SYMBOL_MASK
            symbols[j] = GONE
            count -= 1
            after[i] = j = after[j]
            if j < n:
                before[j] = i
                if merge := rank_of(merged << SHIFT | symbols[j]):
                    heappush(heap, merge << PLACE | i)
            j = before[i]
            if j >= 0 and (merge := rank_of(symbols[j] << SHIFT | merged)):
                heappush(heap, merge << PLACE | j)
        return count


class ChunkCounts(Table):
    """Tokens per run of text between white space; a special string is one token."""

    def __init__(self, vocabulary_file: str):
        self.words = WordCounts(vocabulary_file)
        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}

    def spelled(self, part: str) -> list[str]:
        """The words of a part in the tokenizer's own version of Unicode, which may
        know other letters and other lower cases than Python's."""
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(part))
        return [bytes(map(self.byte_of.__getitem__, word)).decode() for word, _ in cut]

    def value(self, chunk: str) -> int:
        specials = len(SPECIAL.findall(chunk)) if "<|" in chunk else 0
        parts = SPECIAL.split(chunk) if specials else [chunk]
        # letters up to U+024F are the same in every version
        cut = words_of if chunk.isascii() or max(chunk) < "\u0250" else self.spelled
        return specials + sum(self.words[w] for part in parts for w in cut(part))


@functools.cache
def _counts(vocabulary_file: str) -> ChunkCounts:
    return ChunkCounts(vocabulary_file)


def count_tokens(text: str, vocabulary_file: str) -> int:
    return sum(map(_counts(vocabulary_file).__getitem__, chunks_of(text)))


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Tokens of each text (long; null and empty texts have 0).

    ``vocabulary`` is the path of a lower-casing BPE vocabulary with word ends,
    as the tokenizers library stores it. Spark hands the file to the executors.
    """
    spark.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rpartition("/")[2]

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        path = SparkFiles.get(name)
        return pd.Series([count_tokens(t, path) if t else 0 for t in texts], dtype="int64")

    return count(text)


def with_token_counts(
    spark: SparkSession, documents: DataFrame, vocabulary: str, limit: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: its key, ``n_bytes`` (UTF-8), ``n_tokens`` and whether that
    is more than ``limit`` (``over_limit``).

    Null texts count as empty. Repeated rows give repeated results, and other
    columns of ``documents`` are ignored.
    """
    rows = documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.select(
        key,
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count(spark, F.col("text"), vocabulary).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
