"""Find license phrases and notices in texts by diagonal voting.

Every pair of neighbouring words of a text is hashed and joined to the same
pairs of all templates. A template that stands in the text puts its hits on one
diagonal (place in the text less place in the template), so hits are counted
per diagonal. A phrase needs all its pairs on one diagonal; for a longer notice
the votes of neighbouring diagonals are merged, as a word may be missing or
added, and the merged votes are held against its length. Much of a notice is common
legal language, so the words that name its license must stand there in full.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NEIGHBOURS = 2  # words that may be missing from or added to a notice at one place
LEAST_SHARE = 0.6  # of a notice's word pairs


@dataclass(frozen=True)
class Template:
    """``core`` is the run of two or more of the words without which a text isn't this notice."""

    label: str
    words: str
    exact: bool
    core: str = ""


PHRASES = (
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
)
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy", False, "any person obtaining a copy"),
    Template("apache", "licensed under the apache license version 2 0", False, "apache license"),
    Template(
        "gpl", "under the terms of the gnu general public license as published by the free software foundation", False,
        "gnu general public license",
    ),
    Template(
        "bsd", "redistribution and use in source and binary forms with or without modification are permitted", False,
        "source and binary forms",
    ),
    Template("mpl", "subject to the terms of the mozilla public license", False, "mozilla public license"),
    Template("cc-by", "licensed under a creative commons attribution international license", False, "creative commons attribution"),
    Template(
        "lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", False,
        "gnu lesser general public license",
    ),
    Template(
        "agpl", "under the terms of the gnu affero general public license as published by the free software foundation", False,
        "gnu affero general public license",
    ),
    Template("epl", "made available under the terms of the eclipse public license", False, "eclipse public license"),
    Template(
        "isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", False,
        "with or without fee",
    ),
    Template("unlicense", "this is free and unencumbered software released into the public domain", False, "free and unencumbered software"),
    Template("cc0", "has waived all copyright and related or neighboring rights to this work", False, "copyright and related or neighboring rights"),
)
# License identifiers of source files, as words, and their labels.
IDENTIFIERS = {
    "mit": "mit", "apache 2 0": "apache", "gpl 2 0": "gpl", "gpl 3 0": "gpl", "lgpl 2 1": "lgpl", "lgpl 3 0": "lgpl", "agpl 3 0": "agpl",
    "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "mpl 2 0": "mpl", "isc": "isc", "unlicense": "unlicense", "epl 2 0": "epl",
    "cc0 1 0": "cc0", "cc by 4 0": "cc-by",
}
NOTICES += tuple(
    Template(label, f"spdx license identifier {name}", False, f"spdx license identifier {name}") for name, label in IDENTIFIERS.items()
)


def words_of(text: Column) -> Column:
    """Words: runs of letters and digits, A-Z in lower case."""
    return F.filter(F.split(F.translate(text, UPPER, LOWER), NOT_A_WORD), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """Hashes of neighbouring words, and a last element 0 in place of the pair that the last word lacks."""
    following = F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))
    return F.zip_with(words, following, lambda a, b: F.when(b.isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(a, b)))


def _core(template: Template) -> tuple[int, int]:
    """The place of the core's first pair in the template, and its number of pairs."""
    words, core = template.words.split(), template.core.split()
    starts = [i for i in range(len(words)) if words[i : i + len(core)] == core]
    return starts[0], max(0, len(core) - 1)


def _template_pairs(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """Rows (pair, template, place, label, exact, n_pairs, n_core, core); pair 0 marks the end of a text."""
    rows = spark.createDataFrame(
        [(i, t.label, t.exact, t.words.split(), *_core(t)) for i, t in enumerate(templates)],
        "template int, label string, exact boolean, words array<string>, first int, n_core int",
    )
    pairs = rows.select(
        F.posexplode(_pairs(F.col("words"))).alias("place", "pair"), "template", "label", "exact",
        (F.size("words") - 1).alias("n_pairs"), "n_core", "first",
    ).where("pair != 0").withColumn("core", F.expr("place >= first AND place < first + n_core")).drop("first")
    end = spark.range(1).select(
        F.lit(0).alias("place"), F.lit(0).cast("long").alias("pair"), F.lit(-1).alias("template"),
        F.lit(None).cast("string").alias("label"), F.lit(False).alias("exact"), F.lit(1).alias("n_pairs"),
        F.lit(0).alias("n_core"), F.lit(False).alias("core"),
    )
    return pairs.union(end)


def license_labels(
    spark: SparkSession, documents: DataFrame, phrases: tuple[Template, ...] = PHRASES,
    notices: tuple[Template, ...] = NOTICES, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Per document: its key, ``n_words``, ``n_base`` (places where a phrase
    stands), ``first_word`` and ``last_word`` (the smallest and largest of their
    starts, else null), ``base_labels`` (of phrases), ``labels`` (of phrases and
    notices; both distinct, sorted, comma-joined) and ``score`` (the best share of
    a template that was found, 0 if none reached its threshold).

    Null and empty texts have no words and no labels. Repeated rows give repeated
    results; other columns are ignored. Only the templates are broadcast: a few
    hundred rows, whatever the input.
    """
    # the row number keeps repeated rows apart; a text's pairs all come from one task
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(key), words_of(F.coalesce(F.col(text), F.lit(""))).alias("words")
    )
    # a text without words has the end marker at place -1
    marks = F.when(F.size("words") == 0, F.array(F.lit(0).cast("long"))).otherwise(_pairs(F.col("words")))
    found = rows.select("row", key, (F.size("words") == 0).alias("blank"), F.posexplode(marks).alias("at", "pair"))
    hits = found.join(F.broadcast(_template_pairs(spark, phrases + notices)), "pair")
    votes = (
        hits.repartition("row")
        .groupBy("row", key, "blank", "template", "label", "exact", "n_pairs", "n_core", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.count("*").alias("votes"), F.count_if("core").alias("core"))
    )
    near = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(-NEIGHBOURS, NEIGHBOURS)
    merged = F.least(F.sum("votes").over(near) / F.col("n_pairs"), F.lit(1.0))
    share = F.when(F.col("exact"), F.col("votes") / F.col("n_pairs")).otherwise(merged)
    named = F.max("core").over(near) == F.col("n_core")
    judged = votes.withColumn("share", share).withColumn("named", named).select(
        "row", key, "blank", "template", "label", "diagonal", "share",
        (F.col("exact") & (F.col("share") == 1)).alias("base"),
        ((F.col("template") >= 0) & F.col("named") & (F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_SHARE))).alias("good"),
    )

    def joined(condition: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")

    start = F.when(F.col("base"), F.col("diagonal").cast("long"))
    return judged.groupBy("row", key).agg(
        F.max(F.when(F.col("template") < 0, F.when(F.col("blank"), 0).otherwise(F.col("diagonal") + 1))).cast("long").alias("n_words"),
        F.count_if("base").alias("n_base"),
        F.min(start).alias("first_word"),
        F.max(start).alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(F.col("good")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("good"), F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row")
