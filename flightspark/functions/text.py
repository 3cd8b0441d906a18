"""Column expressions for string cleaning and pattern matching."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, replace

# All Unicode whitespace characters; the highest code point is the ideographic space (U+3000).
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Strip all leading and trailing Unicode whitespace; Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def clean_text(text: Column) -> Column:
    """Strip `text` and replace any remaining non-breaking spaces with regular spaces."""
    return replace(strip(text), lit("\N{NO-BREAK SPACE}"), lit(" "))


def is_blank(text: Column) -> Column:
    """Return whether `text` is null or empty. The result is never null."""
    return text.isNull() | (text == "")


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """Return whether `text` starts with any of `prefixes`."""
    return reduce(or_, (text.startswith(prefix) for prefix in prefixes), lit(False))


def matches_whole(text: Column, pattern: str | None) -> Column:
    """Build a case-insensitive LIKE predicate on the whole value; an empty pattern matches every row.

    `_` matches one character and `%` matches zero or more, unless escaped with a backslash.
    """
    return text.ilike(_escape_stray_backslashes(pattern)) if pattern else lit(True)


def matches_part(text: Column, pattern: str | None) -> Column:
    """Like `matches_whole`, but the pattern may match anywhere in the value."""
    return (
        text.ilike(f"%{_escape_stray_backslashes(pattern)}%") if pattern else lit(True)
    )


def _escape_stray_backslashes(pattern: str) -> str:
    """Escape backslashes that do not start a valid LIKE escape sequence, which Spark would otherwise reject."""
    return re.sub(
        r"\\([\\%_])?", lambda match: match[0] if match[1] else r"\\", pattern
    )
