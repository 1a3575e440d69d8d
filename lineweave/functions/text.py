"""Regex and string helpers that stay inside the JVM.

Spark's ``split`` and ``regexp_*`` functions take Java regular expressions, so
literal text is quoted with ``\\Q...\\E`` before it goes into a pattern. Lengths and
positions are in Unicode code points, as Spark's ``length`` and ``substring`` count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(text: str) -> str:
    """A Java regex matching ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def alternation(tokens) -> str:
    """A non-capturing alternation of literal tokens, longest first."""
    ordered = sorted(set(tokens), key=lambda t: (-len(t), t))
    if not ordered or any(t == "" for t in ordered):
        raise ValueError("tokens must be non-empty strings")
    return "(?:" + "|".join(quote(t) for t in ordered) + ")"


def first_match(col: Column, alts: str) -> Column:
    """The leftmost match of ``alts``, or NULL when there is none."""
    return F.nullif(F.regexp_extract(col, f"({alts})", 1), F.lit(""))


def last_match(col: Column, alts: str) -> Column:
    """The match of ``alts`` that starts last, overlaps allowed, or NULL.

    A greedy ``.*`` prefix makes the engine try start positions from the right.
    """
    return F.nullif(F.regexp_extract(col, f"(?s)^.*({alts})", 1), F.lit(""))


def all_matches_overlapping(col: Column, alts: str) -> Column:
    """Every match of ``alts`` in start order, overlapping ones included."""
    return F.regexp_extract_all(col, F.lit(f"(?=({alts}))"), 1)


def split_before_matches(col: Column, alts: str) -> Column:
    """Cut the text before every match start; a match at position 1 makes no empty part."""
    return F.split(col, f"(?=(?:{alts}))")


def split_literal(col: Column, delimiter: str) -> Column:
    """Split on a literal delimiter; the empty string gives an empty array."""
    return F.when(col == "", F.array().cast("array<string>")).otherwise(F.split(col, quote(delimiter)))


def digit_runs(col: Column) -> Column:
    """All maximal runs of ASCII digits, as text."""
    return F.regexp_extract_all(col, F.lit("[0-9]+"), 0)


def non_empty_fields(col: Column, delimiter: str = " ") -> Column:
    """Fields between literal delimiters, empty ones removed."""
    return F.filter(F.split(col, quote(delimiter)), lambda x: x != "")


def has_non_ascii(col: Column) -> Column:
    return col.rlike("[^\\x00-\\x7F]")
