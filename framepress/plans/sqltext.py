"""Fragments for the DuckDB statements kept beside each job, which state its result in SQL."""

from __future__ import annotations

from framepress.functions.text import FALSE_WORDS, NUMBER_PATTERN, TRUE_WORDS, WHITESPACE_CLASS


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$', '', 'g')"


def number(stripped: str) -> str:
    return f"CASE WHEN regexp_matches({stripped}, '{NUMBER_PATTERN}') THEN TRY_CAST({stripped} AS DOUBLE) END"


def words(items: list[str]) -> str:
    return ", ".join(f"'{w}'" for w in items)


TRUE_SQL = words(TRUE_WORDS)
FALSE_SQL = words(FALSE_WORDS)
KNOWN_SQL = words(TRUE_WORDS + FALSE_WORDS)


def ascii_lower(expr: str) -> str:
    return f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def utc_text(expr: str) -> str:
    return f"strftime(({expr}) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '+00:00'"
