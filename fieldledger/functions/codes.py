"""Column expressions for coded capture fields and ear tags."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.schemas import CODE_COLUMNS

# Leading or trailing white space: spaces, tabs and line breaks.
_EDGE_SPACE = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) around a text value."""
    return F.trim(_col(c), F.lit(_EDGE_SPACE))


def clean_code(c: Column | str) -> Column:
    """A coded value as compared everywhere: trimmed, upper-cased, blank made NULL."""
    return F.nullif(F.upper(strip_edges(c)), F.lit(""))


def clean_codes(df: DataFrame, columns: Iterable[str] = CODE_COLUMNS) -> DataFrame:
    """Replace the given text columns by their cleaned form; other columns stay as they are.

    Cleaning is idempotent and keeps the row count.
    """
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: clean_code(c) for c in present})


def is_star(c: Column | str) -> Column:
    """True when a cleaned note is the new-tag asterisk; NULL counts as not starred."""
    return F.coalesce(_col(c) == F.lit("*"), F.lit(False))


def unreadable_count(tag: Column | str) -> Column:
    """Number of unreadable characters (``X``) in a cleaned tag."""
    return F.coalesce(F.regexp_count(_col(tag), F.lit("X")), F.lit(0)).cast("int")


def fold_confusables(tag: Column | str) -> Column:
    """Read every B as 8 and every D as 0, the digit pairs field crews confuse."""
    return F.translate(_col(tag), "BD", "80")


TAG_LENGTH = 6


def matching_positions(a: Column | str, b: Column | str, length: int = TAG_LENGTH) -> Column:
    """Count positions 1..length where two tags hold the same character."""
    a, b = _col(a), _col(b)
    hits = [
        F.when(F.substring(a, i, 1) == F.substring(b, i, 1), 1).otherwise(0)
        for i in range(1, length + 1)
    ]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return total.cast("int")


def fits_pattern(unreadable: Column | str, candidate: Column | str) -> Column:
    """True when ``candidate`` has the same length as ``unreadable`` and the same character
    wherever ``unreadable`` holds a readable (non-``X``) character."""
    u, c = _col(unreadable), _col(candidate)
    # Turn the unreadable tag into an anchored pattern: escape every character, X matches any.
    escaped = F.regexp_replace(u, r"([^A-Za-z0-9X])", r"\\$1")
    pattern = F.concat(F.lit("^"), F.regexp_replace(escaped, "X", "."), F.lit("$"))
    return (F.length(u) == F.length(c)) & F.regexp_like(c, pattern)
