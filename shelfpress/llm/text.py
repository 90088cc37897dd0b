"""Column expressions for splitting text into words."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it for each array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster than ``translate``, but only equivalent on ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return the words in ``text``, or an empty array if it is null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def word_count(text: Column) -> Column:
    return F.size(extract_words(text)).cast("long")


def indices(count: Column) -> Column:
    """Return the integers in ``[0, count)``. Unlike ``sequence``, this never produces a descending range."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )
