"""Sentence cleanup and evidence snippets, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Headings and metadata markers removed from sentences before cutting
# snippets, applied in this order, case-insensitively.
BOILERPLATE_PATTERNS = [
    r"(?i)Principal Investment Strateg(?:y|ies):? *",
    r"(?i)Investment Objectives?:* *",
    r"(?i)short_desc ",
    r"(?i)short_name ",
]

# A sentence boundary: spaces after "<non-capital><any>.|?" and before a capital.
SENTENCE_BREAK = r"(?<=[^A-Z].[.?]) +(?=[A-Z])"

LEADING_DASHES = r"^ *-+ *"


def strip_boilerplate(col: Column) -> Column:
    for pattern in BOILERPLATE_PATTERNS:
        col = F.regexp_replace(col, pattern, "")
    return col


def unicode_trim(col: Column) -> Column:
    """Trim white space at both ends, Unicode spaces (e.g. no-break) included."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def evidence_snippet(sentence: Column, extraction: Column) -> Column:
    """First sentence piece that contains the extraction, trimmed.

    Falls back to the whole cleaned sentence when no piece contains it or the
    extraction is null; null when the sentence is null.
    """
    cleaned = strip_boilerplate(sentence)
    pieces = F.split(cleaned, SENTENCE_BREAK)
    hits = F.filter(pieces, lambda p: F.instr(p, extraction) > 0)
    first_hit = F.try_element_at(hits, F.lit(1))
    return F.when(extraction.isNull(), cleaned).otherwise(
        F.coalesce(unicode_trim(first_hit), cleaned))


def strip_leading_dashes(col: Column) -> Column:
    return F.regexp_replace(col, LEADING_DASHES, "")


def is_blank(col: Column) -> Column:
    """Null, empty or white space only."""
    return col.isNull() | col.rlike(r"^(?U)\s*$")
