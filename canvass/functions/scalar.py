"""Scalar Column expressions shared by the operators.

All of them are compositions of built-in Spark functions, so they stay on the
JVM and inside generated code; none of them needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from canvass.codebook import MISSING_VALUES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column, tokens: Sequence[str] = MISSING_VALUES) -> Column:
    """Null a value that is exactly one of ``tokens`` (exact, case-sensitive)."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def first_word(c: str | Column) -> Column:
    """First run of non-white-space characters; null for null input."""
    c = _col(c)
    word = F.regexp_extract(c, r"(\S+)", 1)
    return F.when(c.isNull(), None).otherwise(word)


def relabel(c: str | Column, mapping: Mapping | Column) -> Column:
    """Lookup in a dictionary or a map column; null when the key is missing or null."""
    if isinstance(mapping, Column):
        return F.try_element_at(mapping, _col(c))
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def level_position(c: str | Column, levels: Sequence[str] | Column) -> Column:
    """Position of the value in a list (from 1) or in a map level -> position; null when not listed or null."""
    if isinstance(levels, Column):
        return F.try_element_at(levels, _col(c))
    if not levels:
        return F.lit(None).cast("int")
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), _col(c)).cast("int")
    return F.when(pos > 0, pos)


def round_half_even(x: str | Column, dp: int) -> Column:
    """Round a double to ``dp`` decimals, halves to even (NumPy's ``round``)."""
    scale = float(10**dp)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def percent(n: str | Column, total: str | Column, dp: int | None = None) -> Column:
    """``n / total * 100`` in doubles, optionally rounded half to even; null on 0."""
    p = F.try_divide(_col(n).cast("double"), _col(total).cast("double")) * F.lit(100.0)
    return p if dp is None else round_half_even(p, dp)


def format_value(x: str | Column, dp: int, suffix: str = "") -> Column:
    """Fixed-decimal text with thousands separators, correctly rounded half to even."""
    return F.concat(F.format_number(_col(x), dp), F.lit(suffix))


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def utc_month(ts: str | Column) -> Column:
    """'yyyy-MM' of an instant in UTC."""
    d = utc_date(ts)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))
