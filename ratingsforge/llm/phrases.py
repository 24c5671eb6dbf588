"""Mine phrases whose words occur together far more often than their parts suggest.

1. Texts become word codes, in chunks of one language each. A chunk keeps its own list
   of words; the lists are added up, and every frequent word gets a number.
2. Level by level, from two words to five, each chunk counts its runs of frequent words
   in a counting quotient filter. Filters are merged by range of quotients. A phrase is only
   as frequent as its rarest part, so a run is counted only if both runs one word shorter
   are frequent; where these are too many for a task's memory, all runs are counted.
3. Frequent phrases are joined to the counts of their parts and scored.
"""

from __future__ import annotations

import functools
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingsforge.llm.quotient_filters import Filter, quotients
from ratingsforge.plans.storage import shared_root

LONGEST = 5  # words
CHUNK_WORDS = 2_000_000
SLICE_WORDS = 500_000  # words of a chunk counted at once, which bounds a task's memory
RANGE_ENTRIES = 1_000_000  # entries that one task merges, about 25 MB before they are sorted
PRUNING_RUNS = 8_000_000  # frequent runs sent to every task, 64 MB at most

# Upper to lower case, blanks to a space, and what ends a piece to a full stop.
_LETTERS = bytearray(range(256))
_LETTERS[ord("A") : ord("Z") + 1] = b"abcdefghijklmnopqrstuvwxyz"
_LETTERS[ord("\t")] = ord(" ")
for _end in b".,;:!?\n\x0b\x0c\r":
    _LETTERS[_end] = ord(".")
LETTERS = bytes(_LETTERS)


def words_and_ends(text: str) -> list[bytes]:
    """The lower-cased words of a text, with ``.`` wherever a piece ends."""
    return text.encode("utf-8", "replace").translate(LETTERS).replace(b".", b" . ").split()


class _Chunk:
    """Codes of one language's words in the order of the texts; 0 ends a piece."""

    def __init__(self) -> None:
        self.known, self.codes, self.size = {b".": 0}, [], 0

    def add(self, text: str) -> None:
        known = self.known
        codes = [known.setdefault(w, len(known)) for w in words_and_ends(text)]
        self.codes.append(np.array([*codes, 0], np.uint32))
        self.size += len(codes) + 1

    def row(self, lang: str) -> pa.RecordBatch:
        codes = np.concatenate(self.codes)
        counts = np.bincount(codes, minlength=len(self.known))[1:]
        kind = "<u2" if len(self.known) <= 1 << 16 else "<u4"
        words = pa.array(list(self.known)[1:], pa.string())
        columns = {"chunk": [uuid.uuid4().hex], "lang": [lang], "codes": [codes.astype(kind).tobytes()]}
        lists = {"words": words, "counts": pa.array(counts)}
        columns |= {k: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for k, v in lists.items()}
        return pa.RecordBatch.from_pydict(columns)


def _chunks(texts: DataFrame) -> DataFrame:
    """The texts (lang, text) as coded chunks."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: dict[str, _Chunk] = {}
        for batch in batches:
            for lang, text in zip(*batch.columns):
                chunk = chunks.setdefault(lang.as_py(), _Chunk())
                chunk.add(text.as_py())
                if chunk.size >= CHUNK_WORDS:
                    yield chunks.pop(lang.as_py()).row(lang.as_py())
            while sum(c.size for c in chunks.values()) >= 2 * CHUNK_WORDS:
                lang = max(chunks, key=lambda x: chunks[x].size)
                yield chunks.pop(lang).row(lang)
        while chunks:
            lang, chunk = chunks.popitem()
            yield chunk.row(lang)

    return texts.mapInArrow(code, "chunk string, lang string, codes binary, words array<string>, counts array<long>")


def _numbered(words: DataFrame) -> DataFrame:
    """The words with an ``id`` each, from 1 without large gaps."""
    placed = words.withColumn("task", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    sizes = placed.groupBy("task").agg(F.count("*").alias("n"), F.min("at").alias("first")).orderBy("task").collect()
    starts, total = [], 1
    for r in sizes:
        starts.append((r["task"], total - r["first"]))
        total += r["n"]
    if total >= 2**32:
        raise ValueError("more than 2**32 frequent words; raise the least count")
    moved = words.sparkSession.createDataFrame(starts, "task int, start long")
    return placed.join(F.broadcast(moved), "task").select("lang", "word", "n", (F.col("at") + F.col("start")).alias("id"))


def _frequent_runs(chunks: DataFrame, words: int, least: int, bits: int, shorter: np.ndarray | None) -> DataFrame:
    """Runs of ``words`` frequent words with their count ``n``, from ``least`` on.

    ``shorter`` has the sorted quotients of the frequent runs one word shorter, or is None.
    """
    spark = chunks.sparkSession
    sent = spark.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for codes, wide, ids in zip(batch["codes"], batch["wide"], batch["ids"]):
                numbers = _numbers(np.frombuffer(codes, "<u4" if wide else "<u2"), np.asarray(ids, np.uint64))
                for at in range(0, len(numbers), SLICE_WORDS):
                    parts = _counted(numbers[at : at + SLICE_WORDS + words - 1], words, sent.value).split(bits)
                    yield pd.DataFrame([(part, entries.stored()) for part, entries in parts], columns=["part", "entries"])

    def merge(stored: pd.DataFrame) -> pd.DataFrame:
        total = Filter.merged([Filter.restored(data, words) for data in stored["entries"]])
        often = total.count >= least
        kept = Filter(total.quotient[often], total.remainder[:, often], total.count[often])
        runs = pd.Series(list(kept.ids().T.astype(np.int64)), dtype=object)
        return pd.DataFrame({"run": runs, "n": kept.count, "quotient": kept.quotient.view(np.int64)})

    filters = chunks.select("codes", "wide", "ids").mapInPandas(count, "part int, entries binary")
    return filters.groupBy("part").applyInPandas(merge, "run array<long>, n long, quotient long")


def _numbers(codes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The words' numbers in place of their codes; 0 for rare words and ends of pieces.
    A pair holds a code in its upper half and the number in its lower."""
    of = np.zeros(int(codes.max()) + 1, np.uint32)
    of[(pairs >> np.uint64(32)).astype(np.int64)] = pairs & np.uint64(0xFFFFFFFF)
    return of[codes]


def _counted(numbers: np.ndarray, words: int, shorter: np.ndarray | None) -> Filter:
    """The runs of ``words`` frequent words; only those made of ``shorter`` runs, if given."""
    starts = np.flatnonzero(_all(numbers > 0, words))
    if shorter is not None and len(starts):
        found = np.zeros(len(numbers), bool)
        known = np.flatnonzero(_all(numbers > 0, words - 1))
        found[known] = _among(quotients(_windows(numbers, known, words - 1)), shorter)
        starts = starts[found[starts] & found[starts + 1]]
    windows = _windows(numbers, starts, words)
    return Filter.of(quotients(windows), windows[2:])


def _all(flags: np.ndarray, words: int) -> np.ndarray:
    """Where ``words`` flags in a row are set."""
    runs = flags[: max(0, len(flags) - words + 1)].copy()
    for k in range(1, words):
        runs &= flags[k : k + len(runs)]
    return runs


def _windows(numbers: np.ndarray, starts: np.ndarray, words: int) -> np.ndarray:
    return np.stack([numbers[starts + k] for k in range(words)])


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is one of the sorted ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _scored(runs: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """Frequent runs of two or more words (``run``, ``a``) with their lowest-scoring cut."""
    parts = runs.select("run", F.col("a").alias("n")).union(words.select(F.array("id"), "n"))
    cuts = runs.select("run", "a", F.explode(F.sequence(F.lit(1), F.size("run") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.slice("run", F.lit(1), F.col("k"))).withColumn(
        "rest", F.slice("run", F.col("k") + 1, F.size("run") - F.col("k"))
    )
    left = parts.select(F.col("run").alias("first"), F.col("n").alias("l"))
    right = parts.select(F.col("run").alias("rest"), F.col("n").alias("r"))
    langs = words.select(F.array("id").alias("first_word"), "lang")
    counted = cuts.join(left, "first").join(right, "rest").withColumn("first_word", F.slice("run", 1, 1))
    counted = counted.join(langs, "first_word").join(totals, "lang")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    above = (exact("a") * 1000).cast("decimal(19,0)") * exact("total")
    score = F.call_function("div", above, exact("l") * exact("r"))
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return counted.groupBy("lang", "run", "a", "total").agg(lowest.alias("cut")).select(
        "lang", "run", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )


def _standing(runs: DataFrame) -> DataFrame:
    """The runs (``run``, ``a``) that don't occur only within one longer frequent run.

    If a run two words longer is as frequent, so is the one between them; runs
    one word longer are therefore enough.
    """
    longer = runs.where(F.size("run") > 2)
    shorter = F.array(F.slice("run", F.lit(1), F.size("run") - 1), F.slice("run", F.lit(2), F.size("run") - 1))
    covered = longer.select(F.explode(shorter).alias("run"), "a")
    return runs.join(covered.distinct(), ["run", "a"], "left_anti")


def collocations(
    spark: SparkSession, documents: DataFrame, least: int = 100, top: int = 2000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Each language's ``top`` phrases of two to five words by how much more often they
    occur (``a``) than their two parts (``l`` and ``r``) would by chance among its ``n``
    words: ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``,
    which is the whole part of 1000 a n / (l r) at the phrase's weakest cut.

    Words are runs without blanks, in lower case for A-Z; phrases don't reach over
    punctuation or lines. Phrases that occur less than ``least`` times, or only within one
    longer phrase, are left out. A null language counts as ``und``; null texts are
    empty. Repeated rows count as often as they occur; other columns are ignored.
    """
    root = f"{shared_root(spark)}/ratingsforge/phrases/{uuid.uuid4().hex}"
    texts = documents.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")
    )
    _chunks(texts).write.parquet(f"{root}/chunks")
    chunks = spark.read.parquet(f"{root}/chunks")
    listed = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w"))
    listed = listed.select("chunk", "lang", (F.col("at") + 1).alias("code"), F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    counted = listed.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = _numbered(counted.where(F.col("n") >= least)).checkpoint()
    size_of = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    totals = chunks.groupBy("lang").agg(F.sum(size_of).alias("total")).checkpoint()

    # every chunk with the numbers of its frequent words, each behind its code
    pairs = F.shiftleft(F.col("code").cast("long"), 32).bitwiseOR(F.col("id"))
    numbers = listed.join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("chunk").agg(F.collect_list(pairs).alias("ids"))
    coded = chunks.select("chunk", "codes", (F.size("words") >= 1 << 16).alias("wide"))
    coded.join(numbers, "chunk").select("codes", "wide", "ids").write.parquet(f"{root}/numbered")
    numbered = spark.read.schema("codes binary, wide boolean, ids array<long>").parquet(f"{root}/numbered")

    size = totals.agg(F.sum("total")).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, size) / RANGE_ENTRIES)))
    levels, shorter = [], None
    for length in range(2, LONGEST + 1):
        runs = _frequent_runs(numbered, length, least, bits, shorter).checkpoint()
        levels.append(runs.select("run", F.col("n").alias("a")))
        shorter = None
        if runs.count() <= PRUNING_RUNS:
            shorter = np.sort(runs.select("quotient").toPandas()["quotient"].to_numpy(np.int64).view(np.uint64))
    runs = functools.reduce(DataFrame.union, levels)
    scored = _scored(runs, words, totals).join(_standing(runs).select("run"), "run", "left_semi")

    spelled = scored.select("*", F.posexplode("run").alias("at", "id")).join(words.select("id", "word"), "id")
    named = spelled.groupBy("lang", "run", "a", "l", "r", "n", "score").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w.word), " ").alias("phrase")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
