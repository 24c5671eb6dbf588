"""Parsing of raw sheet cells into numbers.

A raw cell is ``struct<num: double, txt: string>``: a NULL struct is a blank
cell, otherwise ``num`` holds a number as typed (possibly NaN) or ``txt`` holds
text such as ``' 45.2 % '``, ``'0.452'``, ``'-'``, ``'n<16'`` or ``'1,234'``.

All parsers are native Spark expressions (no Python UDF): a regular
expression decides whether text is a plain decimal before it is cast, because
``try_cast`` alone would accept forms such as ``'1d'`` or ``'nan'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional fraction, no exponent.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# White space of any kind: ASCII, no-break, typographic spaces, line and next-line separators.
_SPACE = r"\s\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE_OR_PERCENT = rf"[{_SPACE}%]"
_EDGE_SPACE = rf"^[{_SPACE}]+|[{_SPACE}]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(num: Column | str) -> Column:
    """A typed number with NaN turned into NULL."""
    return F.nanvl(_col(num), F.lit(None).cast("double"))


def decimal_from_text(txt: Column | str) -> Column:
    """Text that is exactly a plain decimal as a double, else NULL."""
    t = _col(txt)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def number_from_text(txt: Column | str) -> Column:
    """Text trimmed of white space, as a plain decimal; ``'45%'`` is NULL."""
    return decimal_from_text(F.regexp_replace(_col(txt), _EDGE_SPACE, ""))


def unscaled_percent_from_text(txt: Column | str) -> Column:
    """Text without white space and ``%`` as a plain decimal, not yet scaled;
    NULL exactly when :func:`percent_from_text` is."""
    return decimal_from_text(F.regexp_replace(_col(txt), _SPACE_OR_PERCENT, ""))


def percent_from_text(txt: Column | str) -> Column:
    """Text without white space and ``%``; a value <= 1 is a fraction, x100."""
    v = unscaled_percent_from_text(txt)
    return F.when(v <= 1, v * 100).otherwise(v)


def parse_percent(cell: Column | str) -> Column:
    """Percent cell: numbers as typed (0.45 stays 0.45), text per ``percent_from_text``.

    The value is written once, as the first condition of the outer ``when``,
    so Spark evaluates it (and its regular expressions) once per cell and
    reuses it in the branches.
    """
    c = _col(cell)
    num = c.getField("num")
    value = F.when(num.isNotNull(), finite(num)).otherwise(unscaled_percent_from_text(c.getField("txt")))
    return F.when(num.isNull() & (value <= 1), value * 100).otherwise(value)


def parse_number(cell: Column | str) -> Column:
    """Number cell: numbers as typed, text only when it is a plain decimal."""
    c = _col(cell)
    num = c.getField("num")
    return F.when(num.isNotNull(), finite(num)).otherwise(number_from_text(c.getField("txt")))


def parse_score(cell: Column | str) -> Column:
    """History composite score: a typed number <= 1 is a fraction (x100);
    text is read as a plain number without scaling."""
    c = _col(cell)
    num = finite(c.getField("num"))
    typed = F.when(num <= 1, num * 100).otherwise(num)
    return F.when(c.getField("num").isNotNull(), typed).otherwise(number_from_text(c.getField("txt")))


def truncate_count(x: Column | str) -> Column:
    """A parsed count truncated toward zero to bigint (NULL when out of range)."""
    return _col(x).try_cast("bigint")


def small_n_flag(n: Column | str, min_n: int = 20) -> Column:
    """1 when a student count is missing or below ``min_n``, else 0."""
    c = _col(n)
    return (c.isNull() | (c < min_n)).cast("int")


def round_half_away(x: Column | str, digits: int = 1) -> Column:
    """Round to ``digits`` decimals, halves away from zero (12.25 -> 12.3).

    Written as ``floor(|x| * 10^d + 0.5) / 10^d`` with the sign restored, so
    the result does not depend on an engine's own rounding of ties.
    """
    c = _col(x)
    p = float(10**digits)
    up = F.floor(c * p + 0.5) / p
    down = -F.floor(-c * p + 0.5) / p
    return F.when(c < 0, down).otherwise(up)


def mean_rounded(x: Column | str, digits: int = 1) -> Column:
    """Aggregate: NULL-skipping mean rounded half away from zero.

    The mean is taken in decimal arithmetic, so a mean that lies exactly on
    a half (60.05) rounds the same way whatever order the values are summed
    in; a floating-point mean could land on either side of the half. Only where
    a value is too large for that is the mean taken in floating point.
    """
    c = _col(x)
    exact = c.try_cast("decimal(38,12)")
    rounded = F.round(F.avg(exact), digits).cast("double")
    return F.when(F.count(exact) == F.count(c), rounded).otherwise(F.avg(c))


def share_to_percent(share: Column | str, digits: int = 1) -> Column:
    """A 0-1 share as a percent rounded half away from zero."""
    return round_half_away(_col(share) * 100, digits)


def pad_code(code: Column | str, width: int) -> Column:
    """Left-pad a code with zeros to ``width``; longer codes are kept whole."""
    c = _col(code)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)
