"""Building blocks for the plain-SQL statements of query results kept beside the operators.

Each statement reads the stored tables as views under their own names and states what a
query returns in portable SQL, so a second engine can check the Spark result.
"""

from __future__ import annotations


def clean(expr: str) -> str:
    """SQL for a cleaned code: trimmed of white space, upper-cased, blank made NULL."""
    return f"nullif(upper(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')), '')"


RECENT = ("(SELECT * FROM capture_history WHERE period > "
          "(SELECT max(period) FROM capture_history) - 60)")


def cleaned_lines(source: str, extra: str = "") -> str:
    """SELECT of a capture source with the six checked codes cleaned."""
    cols = ", ".join(f"{clean(c)} AS {c}" for c in ["species", "sex", "tag", "ltag", "note2", "note3"])
    return f"(SELECT * REPLACE ({cols}) FROM {source} {extra})"


BATCH = cleaned_lines("capture_entries", "WHERE copy = 1")
RECENT_CLEAN = cleaned_lines(RECENT)
