"""Text forms of values, and numbers read from text, as exchanged with people and files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A whole number, optionally written with a zero fraction (2026 or 2026.0).
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"
# A plain decimal number (12, -0.5, .25, 3.).
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(text: Column | str) -> Column:
    """Integer value of a whole-number text, NULL for anything else or out of range."""
    t = _col(text)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("double").try_cast("int"))


def decimal_number(text: Column | str) -> Column:
    """Double value of a plain decimal text, NULL for anything else."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def value_text(c: Column | str, data_type: T.DataType) -> Column:
    """A typed value as a reviewer reads it: integers without a point, doubles in their
    shortest round-trip form with at least one fractional digit, text unchanged."""
    c = _col(c)
    if isinstance(data_type, T.DoubleType):
        return double_text(c)
    return c.cast("string")


def double_text(c: Column | str) -> Column:
    """Shortest round-trip decimal text of a double, never in exponent form (1.0E7 reads
    10000000.0, 1.0E-4 reads 0.0001)."""
    c = _col(c)
    plain = c.cast("string")
    digits = F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), "0+$", "")
    expanded = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
    return F.when(plain.contains("E") & expanded.isNotNull(), expanded).otherwise(plain)


def typed_from_text(text: Column | str, data_type: T.DataType) -> Column:
    """Read a trimmed text as the given capture type; NULL when it does not fit.

    Integer columns accept ``41`` or ``41.0``; doubles accept any finite decimal form. Texts
    with a type suffix, such as ``20d``, are no numbers.
    """
    t = F.trim(_col(text))
    if not isinstance(data_type, T.StringType):
        t = F.when(t.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), t)
    if isinstance(data_type, T.IntegerType):
        d = t.try_cast("double")
        return F.when(~F.isnan(d) & (d == F.floor(d)), d.try_cast("int"))
    if isinstance(data_type, T.DoubleType):
        d = t.try_cast("double")
        return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)
    return _col(text)


def rounded_mean(c: Column | str, digits: int = 1, scale: int = 6) -> Column:
    """Aggregate: mean of non-NULL values rounded half up to ``digits`` decimals, computed in
    exact decimal arithmetic (values read at ``scale`` decimals) so the result does not
    depend on the order partial sums are combined in. NULL when no value exists."""
    d = _col(c).cast(f"decimal({12 + scale},{scale})")
    return F.when(F.count(d) > 0, F.round(F.sum(d) / F.count(d), digits)).cast("double")
