"""Group documents whose word shingles overlap, by an inverted join on MinHash
coordinates.

1. Documents with the same shingle set form a class; one stands for all.
2. Every class is posted under each coordinate-value pair of its signature.
   Two similar classes agree on at least ``t`` of ``k`` coordinates, so they
   meet under one of the ``k - t + 1`` rarest pairs of each: only this prefix is
   posted, and long posting lists are skipped wherever rarer ones suffice.
3. Classes that meet are compared on their full signatures (collisions are
   counted), and those with ``t`` matches or more on their full shingle sets.
4. A long posting list is never paired out. Classes that meet in long lists form a
   cloud: mostly copies of one text. All are compared with the cloud's most central
   member, which links those that are near it. Only the others are compared with the
   whole cloud, block by block, and a block sends no more links than it has members.
5. Links are joined to components by repeated exchanges of smallest neighbours.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsforge.llm.shingles import digest, shingle_set, signature
from ratingsforge.plans.storage import shared_root

SHORT_LIST = 128  # lists up to this length are paired out
BLOCK_SHINGLES = 200_000  # of a cloud's members in one block, 1.6 MB
BROADCAST_CLASSES = 1_000_000  # keys and digests, about 60 MB; more are joined by shuffle
COLUMNS = 4096  # shingles that two blocks are compared on at once


def least_matches(coordinates: int, similarity: float, missed: float = 1e-4) -> int:
    """The most matching coordinates that may be asked for so that a pair of
    the given similarity falls short with a chance below ``missed``."""
    below = 0.0
    for t in range(coordinates + 1):
        below += math.comb(coordinates, t) * similarity**t * (1 - similarity) ** (coordinates - t)
        if below >= missed:
            return t
    return coordinates


def _signed(rows: DataFrame, words: int, coordinates: int) -> DataFrame:
    """Per document: set size, digest, signature, and one byte of each coordinate
    (``sketch``), which is enough to count matches."""

    @F.pandas_udf("n_shingles long, digest binary, signature array<long>, sketch array<tinyint>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            shingles = shingle_set(text, words)
            signed = signature(shingles, coordinates) if len(shingles) else np.empty(0, np.int64)
            found.append((len(shingles), digest(shingles), signed, signed.astype(np.int8)))
        return pd.DataFrame(found, columns=["n_shingles", "digest", "signature", "sketch"])

    return rows.select("id", sign("text").alias("s")).select("id", "s.*")


def _sets(rows: DataFrame, needed: DataFrame, words: int) -> DataFrame:
    """The full shingle sets (``node``, ``shingles``) of the classes ``needed``, from the
    text of their first document; a key may repeat with another text."""

    @F.pandas_udf("binary")
    def shingles(texts: pd.Series, digests: pd.Series) -> pd.Series:
        sets = (shingle_set(t, words) for t in texts)
        return pd.Series([x.tobytes() if digest(x) == of else None for x, of in zip(sets, digests)], dtype=object)

    once = shingles.asNondeterministic()  # else Spark computes the sets again for the filter
    needed = needed.checkpoint()
    needed = F.broadcast(needed) if needed.count() <= BROADCAST_CLASSES else needed
    texts = rows.join(needed, F.col("id").eqNullSafe(F.col("first")))
    return texts.select("node", once("text", "digest").alias("shingles")).where("shingles IS NOT NULL").dropDuplicates(["node"])


def _rarest(classes: DataFrame, matches: int) -> DataFrame:
    """Postings (key, id, weight, sketch) under each class's rarest pairs.

    A pair that only one class has needs no posting but takes its place in the
    prefix. ``weight`` is high for classes whose pairs are frequent.
    """
    posted = classes.select("id", F.explode("signature").alias("key"))
    shared = posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    own = posted.join(shared, "key").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("n", "key"))).alias("pairs"), F.sum(F.log("n")).alias("weight")
    )
    own = own.join(classes.select("id", "sketch"), "id")
    room = F.size("pairs") - (matches - 1)  # prefix length less the pairs of this class alone
    posted = own.where(room > 0).select(F.explode(F.slice("pairs", F.lit(1), room)).alias("pair"), "id", "weight", "sketch")
    return posted.select("pair.key", "id", "weight", "sketch")


def _central(lists: DataFrame) -> DataFrame:
    """The member ``b`` of greatest weight per list."""
    return lists.groupBy("key").agg(F.max(F.struct("weight", "id")).alias("hub")).select("key", F.col("hub.id").alias("b"))


def _agreeing(a: str, b: str) -> Column:
    """Coordinates on which two sketches agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))


def _paired(lists: DataFrame, matches: int) -> DataFrame:
    """Pairs (a, b) that meet in a list and agree on enough coordinates."""
    a = lists.select("key", F.col("id").alias("a"), F.col("sketch").alias("sa"))
    b = lists.select("key", F.col("id").alias("b"), F.col("sketch").alias("sb"))
    met = a.join(b, "key").where((F.col("a") < F.col("b")) & (_agreeing("sa", "sb") >= matches))
    return met.select("a", "b").distinct()


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""

    @F.pandas_udf("boolean")
    def similar(of_a: pd.Series, of_b: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(of_a, of_b):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(found, dtype=bool)

    of = lambda side: sets.select(F.col("node").alias(side), F.col("shingles").alias(f"of_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(similar("of_a", "of_b")).select("a", "b")


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many members each set of ``a`` shares with each of ``b``."""
    owner = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in (*a, *b)])
    values, column = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    of_a = owner < len(a)
    in_both = (np.bincount(column[of_a], minlength=len(values)) > 0) & (np.bincount(column[~of_a], minlength=len(values)) > 0)
    number = np.cumsum(in_both) - 1
    kept = in_both[column]
    owner, column = owner[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, int(in_both.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, (at, at + COLUMNS)))
        has = np.zeros((len(a) + len(b), COLUMNS), np.float32)
        has[owner[part], column[part] - at] = 1
        shared += has[: len(a)] @ has[len(a) :].T
    return shared.astype(np.int64)


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Of a table of links between rows and columns, enough to keep the same
    components, at most one per row and column."""
    parent, found = list(range(sum(linked.shape))), []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for i, j in zip(*(x.tolist() for x in np.nonzero(linked))):
        u, v = root(i), root(linked.shape[0] + j)
        if u != v:
            parent[u] = v
            found.append((i, j))
    return found


def _clouds(lists: DataFrame) -> DataFrame:
    """The classes in long lists with their ``cloud``: those that meet, directly or through
    others, share one. ``hub`` is the member of greatest weight."""
    star = lists.join(_central(lists), "key").where("id != b").select(F.col("id").alias("a"), "b").distinct()
    joined = components(star).select(F.explode(F.array("id", "component")).alias("id"), "component").distinct()
    members = joined.join(lists.groupBy("id").agg(F.max("weight").alias("weight")), "id").select("id", F.col("component").alias("cloud"), "weight")
    return members.join(members.groupBy("cloud").agg(F.max_by("id", F.struct("weight", "id")).alias("hub")), "cloud")


def _links_in_clouds(clouds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the members of each cloud, enough to join all that are similar."""
    to_hub = clouds.where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    near = _similar(to_hub, sets, percent).checkpoint()
    rows = clouds.select("cloud", "id", "hub").join(sets.withColumnRenamed("node", "id"), "id")
    rows = rows.join(near.select(F.col("a").alias("id"), F.lit(True).alias("near")), "id", "left")
    apart = F.col("near").isNull() & (F.col("id") != F.col("hub"))
    size = F.sum(F.octet_length("shingles") / 8)
    blocks = rows.groupBy("cloud").agg(
        F.ceil(size / BLOCK_SHINGLES).alias("n_all"), F.ceil(F.sum(F.when(apart, F.octet_length("shingles") / 8)) / BLOCK_SHINGLES).alias("n_apart")
    ).where("n_apart > 0")
    placed = rows.withColumn("apart", apart).join(blocks, "cloud")
    each = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    own = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.col(n))
    # every block of members that stand apart meets every block of the cloud
    asking = placed.where("apart").select("cloud", own("n_apart", 1).alias("i"), F.explode(each("n_all")).alias("j"), F.lit(True).alias("asks"), "id", "shingles")
    asked = placed.select("cloud", F.explode(each("n_apart")).alias("i"), own("n_all", 2).alias("j"), F.lit(False).alias("asks"), "id", "shingles")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")
        a, b = block[block["asks"]], block[~block["asks"]]
        if a.empty or b.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        x, y = ([np.frombuffer(s, np.uint64) for s in side["shingles"]] for side in (a, b))
        both = overlaps(x, y)
        either = np.array([len(s) for s in x])[:, None] + np.array([len(s) for s in y]) - both
        linked = (100 * both >= percent * either) & (a["id"].to_numpy()[:, None] != b["id"].to_numpy())
        links = spanning_links(linked)
        return pd.DataFrame({"a": a["id"].to_numpy()[[i for i, _ in links]], "b": b["id"].to_numpy()[[j for _, j in links]]}, dtype="int64")

    return near.union(asking.union(asked).groupBy("cloud", "i", "j").applyInPandas(compare, "a long, b long"))


def _links(rows: DataFrame, classes: DataFrame, words: int, percent: int, coordinates: int) -> DataFrame:
    """Links between classes, enough to join all that are similar."""
    matches = least_matches(coordinates, percent / 100)
    postings = _rarest(classes.select(F.col("node").alias("id"), "signature", "sketch"), matches).checkpoint()
    lengths = postings.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    sized = postings.join(lengths, "key").checkpoint()
    pairs = _paired(sized.where(F.col("n") <= SHORT_LIST), matches).checkpoint()
    long = sized.where(F.col("n") > SHORT_LIST)
    clouds = None if long.isEmpty() else _clouds(long.select("key", "id", "weight")).checkpoint()
    met = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    met = (met if clouds is None else met.union(clouds.select("id"))).distinct()
    sets = _sets(rows, classes.join(met, "node").select("first", "digest", "node"), words).checkpoint()
    found = _similar(pairs, sets, percent)
    return found if clouds is None else found.union(_links_in_clouds(clouds, sets, percent))


def components(links: DataFrame) -> DataFrame:
    """Every linked id and the smallest id that it reaches: (id, component).

    Each round ties every node's larger neighbours, then its smaller ones, to
    its smallest neighbour, until each component is a star around its smallest id.
    """
    tie = lambda a, b: F.struct(F.col(a).alias("u"), F.col(b).alias("v"))
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    state = None
    while True:
        both = edges.select(F.inline(F.array(tie("u", "v"), tie("v", "u"))))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        edges = larger.join(least, "u").select(F.inline(F.array(tie("v", "m"), tie("u", "m")))).where("u != v").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        state = now


def near_duplicates(
    spark: SparkSession, documents: DataFrame, percent: int = 85, words: int = 5, coordinates: int = 64,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Per document: its key, ``n_shingles`` (distinct runs of ``words`` words),
    ``component_id`` (the smallest key reachable over links, its own included) and
    ``kept`` (whether that is its own).

    Two documents are linked when their shingle sets overlap by ``percent`` per cent
    of their union or more. Null and empty texts have no shingles and no links. Rows that
    repeat a key are judged each by its own text; other columns are ignored.
    """
    shared_root(spark)  # checkpoints go there
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = _signed(rows, words, coordinates).checkpoint()
    filled = signed.where("n_shingles > 0")
    # equal sets have equal signatures, so any will do
    classes = filled.groupBy("digest").agg(F.min("id").alias("first"), F.first(F.struct("signature", "sketch")).alias("s"))
    classes = classes.select("digest", "first", "s.*", F.monotonically_increasing_id().alias("node")).checkpoint()
    linked = components(_links(rows, classes, words, percent, coordinates))
    named = classes.select("node", "digest", "first").join(linked.withColumnRenamed("id", "node"), "node", "left").select(
        "digest", "first", F.coalesce("component", "node").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    labels = named.join(smallest, "component").select("digest", F.col("smallest").alias("component"))
    return (
        filled.select("id", "n_shingles", "digest").join(labels, "digest").select("id", "n_shingles", "component")
        .union(signed.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component")))
        .select(F.col("id").alias(key), "n_shingles", F.col("component").alias("component_id"),
                F.col("id").eqNullSafe(F.col("component")).alias("kept"))
    )
