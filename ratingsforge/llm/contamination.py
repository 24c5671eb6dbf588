"""Find benchmark items in documents, also with other numbers, names and units.

Texts are turned into templates: numbers, capitalised names and units of measure
become typed placeholders. Windows of template words are hashed and joined
between documents and benchmark. A document that holds enough of an item's
windows is a candidate, and its slots are then checked: what stands for one value
of the item must be one value in the document, too. Words may be missing or added
between windows, so each slot is looked up where a found window covers it.

A text in capitals shows no names, so items are also posted with their names as
ordinary words. Items too short or too full of numbers for a template that says anything
are looked up word by word instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsforge.llm.columns import bind

WINDOW = 8  # words
LEAST_WORDS = 4  # of them that are no placeholders
SHORTEST_ITEM = 3  # words; fewer are no evidence
LEAST_COVERAGE = 0.5  # of an item's windows
LEAST_CONSISTENCY = 0.75
BROADCAST_WINDOWS = 1_000_000  # about 50 MB; a larger benchmark is joined by shuffle

NUMBER, NAME, UNIT = "#n", "#p", "#u"
UNITS = (
    "mm|cm|m|km|in|inches|feet|ft|yards|miles|mg|g|kg|tons|ounces|pounds|ml|l|liters|litres|gallons|"
    "seconds|minutes|hours|days|weeks|months|years|cents|dollars|euros|percent|degrees|watts|volts"
)


def plain_words(text: Column) -> Column:
    """The text's words with single blanks between them, without outer punctuation."""
    between = r"(?<=[\p{L}\p{N}])(?=[^\p{L}\p{N}]*?\s)[^\p{L}\p{N}]++"  # tried only where a word ends
    return F.trim(F.regexp_replace(text, rf"{between}|^[^\p{{L}}\p{{N}}]++|(?<=[\p{{L}}\p{{N}}])[^\p{{L}}\p{{N}}]++$", " "))


def template_words(words: Column, names: bool = True) -> Column:
    """The words, as ``plain_words`` gives them, as an array of template words."""
    number = F.regexp_replace(words, r"(?<=^|\x20)[^\x20\p{L}]*\p{N}[^\x20\p{L}]*(?=\x20|$)", NUMBER)
    named = F.regexp_replace(number, r"(?<=^|\x20)\p{Lu}\p{Ll}[^\x20]*", NAME) if names else number
    return F.split(F.regexp_replace(F.lower(named), rf"(?<={NUMBER}\x20)(?:{UNITS})(?=\x20|$)", UNIT), " ")


def window_hashes(template: Column, width: int = WINDOW) -> Column:
    """One hash per run of ``width`` words."""

    def windows(t: Column) -> Column:
        last = F.size(t) - width + 1
        hashes = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(t, i, F.lit(width))))
        return F.when(last >= 1, hashes).otherwise(F.array().cast("array<bigint>"))

    return bind(template, windows)


def literal_hashes(words: Column, width: int) -> Column:
    """One hash per run of ``width`` words as they stand, but for case."""
    return F.transform(window_hashes(F.split(F.lower(words), " "), width), lambda h: F.xxhash64(F.lit("literal"), h))


def _item_windows(items: DataFrame) -> tuple[DataFrame, list[int]]:
    """Rows (hash, item, place, n_windows) of windows with enough ordinary words, or of
    all literal windows of items that have none; and the widths of the literal ones."""
    both = items.select("item", template_words(F.col("words")).alias("t")).union(
        items.select("item", template_words(F.col("words"), names=False).alias("t"))
    )
    windows = both.select("item", "t", F.posexplode(window_hashes(F.col("t"))).alias("place", "hash"))
    ordinary = F.size(F.filter(F.slice("t", F.col("place") + 1, F.lit(WINDOW)), lambda w: ~w.startswith("#")))
    kept = windows.where(ordinary >= LEAST_WORDS).select("item", "place", "hash").distinct().checkpoint()
    others = items.join(kept, "item", "left_anti").withColumn("width", F.least(F.size(F.split("words", " ")), F.lit(WINDOW)))
    others = others.where(F.col("width") >= SHORTEST_ITEM).checkpoint()
    widths = sorted(r["width"] for r in others.select("width").distinct().collect())
    for width in widths:
        literal = others.where(F.col("width") == width).select("item", F.posexplode(literal_hashes(F.col("words"), width)).alias("place", "hash"))
        kept = kept.union(literal)
    sizes = kept.groupBy("item").agg(F.count_distinct("place").alias("n_windows"))
    return kept.join(sizes, "item"), widths


def _slots(template: Column, words: Column) -> Column:
    """The places of placeholders and what stands there, in lower case."""
    placed = F.zip_with(F.sequence(F.lit(0), F.size(template) - 1), template, lambda i, t: F.when(t.startswith("#"), i))
    return F.transform(
        F.filter(placed, lambda i: i.isNotNull()),
        lambda i: F.struct(i.alias("place"), F.lower(F.get(words, i)).alias("value")),
    )


def _run_over(slot: Column) -> Column:
    """The first of ``runs`` with a window over a slot, else null."""
    return F.get(F.filter("runs", lambda r: F.exists(r.places, lambda p: p.between(slot - WINDOW + 1, slot))), F.lit(0))


def contaminated_documents(
    spark: SparkSession, documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Per document and benchmark item that it holds: both keys, ``coverage``
    (share of the item's windows found), ``first_word`` (where the item would start in
    the document), ``slots`` (placeholders of the item) and ``consistency`` (share of
    those in found windows that agree with one replacement per value).

    Clean documents have no row. Null texts and items of one or two words match nothing.
    A window counts once, however often a document repeats it. Rows that repeat a key count as one document; other columns are ignored.
    """
    items = benchmark.select(
        F.col(item_key).alias("item"), plain_words(F.coalesce(F.col(item_text), F.lit(""))).alias("words")
    )
    windows, widths = _item_windows(items)
    windows = windows.checkpoint()
    if windows.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    rows = documents.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = plain_words(F.col("text"))
    posted = rows.select("id", F.posexplode(window_hashes(template_words(words))).alias("at", "hash"))
    for width in widths:
        posted = posted.union(rows.select("id", F.posexplode(literal_hashes(words, width)).alias("at", "hash")))
    candidates = (
        posted.join(windows, "hash")
        .groupBy("id", "item", "n_windows", (F.col("at") - F.col("place")).alias("start"))
        .agg(F.collect_set("place").alias("places"))
        .groupBy("id", "item", "n_windows")
        .agg(F.collect_list(F.struct(F.size("places").alias("found"), "start", "places")).alias("runs"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"))
        .select("id", "item", (F.col("found") / F.col("n_windows")).alias("coverage"),
                F.sort_array("runs", asc=False).alias("runs"))
        .where(F.col("coverage") >= LEAST_COVERAGE)
        .checkpoint()
    )
    # only texts of candidates move; where even their keys are many, all do
    keys = candidates.select("id").distinct()
    rows = rows.join(F.broadcast(keys) if candidates.count() <= BROADCAST_WINDOWS else keys, "id", "left_semi")
    of_items = items.select("item", _slots(template_words(F.col("words")), F.split("words", " ")).alias("slots"))
    checked = candidates.join(of_items, "item").join(rows, "id").withColumn("words", plain_words(F.col("text")))
    # (item value, document value) for every slot in a found window, by the longest run of windows that covers it
    filled = checked.select(
        "id", "item", "coverage", "runs", F.col("runs")[0]["start"].alias("start"), F.size("slots").alias("slots"),
        F.explode(F.array(F.struct(F.col("slots").alias("s"), F.split("words", " ").alias("w")))).alias("x"),
    ).withColumn(
        "pairs",
        F.filter(
            F.transform("x.s", lambda s: F.struct(
                s.value.alias("a"), F.lower(F.get(F.col("x.w"), s.place + _run_over(s.place)["start"])).alias("b")
            )),
            lambda p: p.b.isNotNull(),
        ),
    )
    extra = F.size(F.array_distinct("pairs")) - F.size(F.array_distinct(F.transform("pairs", lambda p: p.a)))
    consistency = F.when(F.size("pairs") == 0, 1.0).otherwise(1 - extra / F.size("pairs"))
    return (
        filled.select(F.col("id").alias(key), F.col("item").alias(item_key), "coverage", F.col("start").alias("first_word"),
                      "slots", consistency.alias("consistency"))
        .where(F.col("consistency") >= LEAST_CONSISTENCY)
        .distinct()
    )
