"""Find personal data in texts, and replace it.

A regular expression proposes spans of each kind. A checksum or range rule
confirms them: Luhn for cards, mod 97 for bank accounts, parts up to 255 for
network addresses. Words such as "phone" shortly before a span raise its score,
and kinds that are weak by themselves count only with such a word. A word before a
list of spans holds for all of them. Everything runs inside Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingsforge.llm.columns import bind

LEAST_SCORE = 0.5
CONTEXT_CHARS = 48


def digits_of(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the Luhn sum of a digit string is a multiple of ten."""
    n = F.length(digits)

    def value(i: Column) -> Column:  # i counts from the right, from 0
        digit = F.substring(digits, n - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise((digit * 2) % 10 + F.floor(digit / 5).cast("int"))

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda s, i: s + value(i)) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether a bank account number (IBAN) leaves 1 modulo 97: its first four
    characters go last and letters count as 10 to 35."""
    compact = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4))

    def step(rest: Column, character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), step) == 1


def _digit_count_between(low: int, high: int) -> Callable[[Column], Column]:
    return lambda span: F.length(digits_of(span)).between(low, high)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` is matched leftmost and without overlaps. Repetitions are
    possessive and start only where a run starts or the last match ended, so that
    long runs cost linear time and no stack. ``hint`` is a cheap test that every
    text with a match passes.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    hint: Callable[[Column], Column]
    context_score: float = 0.3


_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

BASE_KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda span: F.lit(True), 0.7, "e-?mail|contact|write|address", lambda text: text.contains("@"),
    ),
    Kind(
        "ip",
        r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda span: span.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), 0.6, r"\bip\b|host|server|address",
        lambda text: text.rlike(r"[0-9]\.[0-9]"),
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        lambda span: bind(digits_of(span), lambda d: F.when(F.length(d) <= 19, passes_luhn(d)).otherwise(False)),
        0.7, "card|visa|credit|payment|account", lambda text: text.rlike("[0-9][ -]?[0-9][ -]?[0-9]"),
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _digit_count_between(9, 15), 0.6, r"\b(?:phone|telephone|tel|call|mobile|fax)\b", lambda text: text.contains("+"),
    ),
)
MORE_KINDS = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
        passes_mod_97, 0.7, "iban|account|bank|konto|compte", lambda text: text.rlike("[A-Z][A-Z][0-9][0-9]"),
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+)-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        lambda span: F.lit(True), 0.3, r"\b(?:phone|telephone|tel|call|mobile|fax)\b", lambda text: text.rlike("[0-9]{3}[ .-][0-9]{4}"),
    ),
)


def _scores(kind: Kind, pieces: Column) -> Column:
    """The score of the match after each piece of a text split at its matches.

    The context is the text before the match without earlier matches and the marks
    between them, so that long lists stay in reach of the word before them.
    """
    start = F.struct(F.lit("").alias("near"), F.expr("cast(array() as array<double>)").alias("scores"))

    def step(state: Column, piece: Column) -> Column:
        longer = F.right(F.concat_ws(" ", state.near, piece), F.lit(CONTEXT_CHARS))

        def scored(near: Column) -> Column:
            more = F.when(F.lower(near).rlike(kind.context), F.lit(kind.context_score)).otherwise(F.lit(0.0))
            return F.struct(near.alias("near"), F.concat(state.scores, F.array(F.lit(kind.score) + more)).alias("scores"))

        return bind(F.when(piece.rlike(r"[\p{L}\p{N}]"), longer).otherwise(state.near), scored)

    return F.aggregate(pieces, start, step, lambda s: s.scores)


def _matched(kind: Kind, text: Column, matches: Column) -> Column:
    """The text in pieces: array<struct<before, span, score>>; the last piece has no span."""
    return bind(
        F.split(text, kind.pattern, -1),
        lambda before: F.arrays_zip(before.alias("before"), matches.alias("span"), _scores(kind, before).alias("score")),
    )


def _accepted(kind: Kind, span: Column, score: Column) -> Column:
    return kind.valid(span) & (score >= LEAST_SCORE)


def spans(kind: Kind, text: Column) -> Column:
    """The accepted spans of one kind in a text: array<struct<kind, start, end,
    score>>, in order, in code points, ``end`` exclusive."""
    none = F.expr("cast(array() as array<struct<kind:string,start:bigint,end:bigint,score:double>>)")

    def place(matches: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("found"))

        def step(state: Column, piece: Column) -> Column:
            begin = state.at + F.length(piece["before"])
            end = begin + F.length(F.coalesce(piece["span"], F.lit("")))
            score = piece["score"]
            found = F.struct(F.lit(kind.name).alias("kind"), begin.alias("start"), end.alias("end"), score.alias("score"))
            keep = piece["span"].isNotNull() & _accepted(kind, piece["span"], score)
            return F.struct(
                end.cast("long").alias("at"), F.when(keep, F.concat(state.found, F.array(found))).otherwise(state.found).alias("found")
            )

        return F.when(F.size(matches) == 0, none).otherwise(F.aggregate(_matched(kind, text, matches), start, step, lambda s: s.found))

    proposed = bind(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), place)
    return F.when(kind.hint(text), proposed).otherwise(none)


def _without(kind: Kind, text: Column) -> Column:
    """The text with the accepted spans of one kind replaced by its name in brackets."""

    def marked(piece: Column) -> Column:
        accepted = piece["span"].isNotNull() & _accepted(kind, piece["span"], piece["score"])
        mark = F.when(accepted, F.lit(f"[{kind.name.upper()}]")).otherwise(piece["span"])
        return F.concat(piece["before"], F.coalesce(mark, F.lit("")))

    def rebuilt(matches: Column) -> Column:
        pieces = F.transform(_matched(kind, text, matches), marked)
        return F.when(F.size(matches) == 0, text).otherwise(F.array_join(pieces, ""))

    found = bind(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), rebuilt)
    return F.when(kind.hint(text), found).otherwise(text)


def _step(kind: Kind) -> Callable[[Column], Column]:
    return lambda text: _without(kind, text)


def redacted(text: Column, kinds: tuple[Kind, ...] = BASE_KINDS + MORE_KINDS) -> Column:
    """The text without personal data, one kind after the other; null stays null."""
    for kind in kinds:
        text = bind(text, _step(kind))
    return text


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its key, counts of the four base kinds, ``base_sha256`` (of
    the base spans as ``kind:start:end``, by kind and place), ``spans`` (all spans
    in that form) and ``max_score``.

    Null and empty texts have no spans. Repeated rows give repeated results;
    other columns are ignored.
    """
    rows = documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = rows.select(F.col(key), F.struct(*(spans(k, F.col("text")).alias(k.name) for k in BASE_KINDS + MORE_KINDS)).alias("found"))
    # one row in, one row out: keeps Spark from repeating the search for every column below
    found = found.select(F.col(key), F.explode(F.array("found")).alias("found"))
    base = F.concat(*(F.col(f"found.{k.name}") for k in BASE_KINDS))
    every = F.concat(*(F.col(f"found.{k.name}") for k in BASE_KINDS + MORE_KINDS))
    return found.select(
        F.col(key),
        *(F.size(f"found.{k.name}").cast("long").alias(f"n_{k.name}") for k in BASE_KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(every).alias("spans"),
        F.array_max(F.transform(every, lambda s: s.score)).alias("max_score"),
    )


def without_personal_data(documents: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """``documents`` with personal data replaced in ``text`` and ``length`` (its
    code points, where there is such a column) brought up to date."""
    cleaned = documents.withColumn(text, redacted(F.col(text)))
    return cleaned.withColumn(length, F.length(text).cast("long")) if length in documents.columns else cleaned
