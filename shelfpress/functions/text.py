"""Text column helpers shared by collection, the CSV format and publishing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders for a field that a shop omitted and for the HTML shops' colour, and the delimiter for list items.
MISSING = "--"
NO_COLOUR = "-"
LIST_SEPARATOR = ",,,"

WORD_PATTERN = r"[\p{L}\p{Nd}]+"

# The ampersand must come first to avoid double-escaping the other entities.
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&#34;", "'": "&#39;"}

# Boilerplate in size descriptions: line-break tags, a reference to the size chart, and line feeds.
SIZE_TEXT_REPLACEMENTS = {
    "<br />": "",
    "Подробную информацию см. в размерной сетке.": "",
    "\n": " ",
}


def replace_each(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape_html(text: Column) -> Column:
    """Escape text for use in an HTML element or quoted attribute. Null becomes an empty string."""
    return replace_each(F.coalesce(text, F.lit("")), HTML_ESCAPES)


def fill_missing(text: Column) -> Column:
    return F.coalesce(text, F.lit(MISSING))


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def clean_size_text(
    text: Column, replacements: Mapping[str, str] = SIZE_TEXT_REPLACEMENTS
) -> Column:
    """Strip boilerplate and line breaks from a size description. Null becomes ``--``."""
    return fill_missing(replace_each(text, replacements))


def encode_list(items: Column) -> Column:
    """Serialize an array as a delimited string, skipping null items."""
    return F.array_join(items, LIST_SEPARATOR)


def decode_list(text: Column) -> Column:
    return F.split(text, LIST_SEPARATOR)


def join_with_br(items: Column) -> Column:
    return F.array_join(items, "<br>")


def encode_photos(urls: Column) -> Column:
    """Serialize photo URLs as ``['a', 'b']``, or ``[]``. Null entries are skipped and nothing is escaped."""
    quoted = F.transform(urls, lambda url: F.concat(F.lit("'"), url, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def decode_photos(text: Column) -> Column:
    """Parse the output of ``encode_photos`` into an array of URLs. Never returns null."""
    unquoted = F.replace(F.coalesce(text, F.lit("")), F.lit("'"))
    return F.array_remove(F.split(F.btrim(unquoted, F.lit("[]")), ", "), "")


def serialize_field(name: str) -> Column:
    """Serialize a product field to the string format used in CSV files and reports."""
    if name == "photos":
        return encode_photos(F.col(name))
    if name in ("more_details", "materials"):
        return encode_list(F.col(name))
    return F.col(name)


def article_key(style: Column, colour_code: Column) -> Column:
    """Build the article key from a style and a colour code. Returns null if either is null."""
    return F.concat(style, F.lit("_"), colour_code)


def has_digit(article: Column) -> Column:
    """Check that an article contains a digit. Values without one, such as 'Refined trim', are extraction errors."""
    return article.rlike("[0-9]")


def word_set(*texts: Column | str) -> Column:
    """Return the distinct lowercase alphanumeric tokens, sorted so that equal sets produce equal arrays."""
    words = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *texts)), F.lit(WORD_PATTERN), 0
    )
    return F.sort_array(F.array_distinct(words))


def word_set_id(sorted_words: Column | str) -> Column:
    """Hash a ``word_set`` into a fixed-size key."""
    return F.unhex(F.sha2(F.array_join(sorted_words, " "), 256))
