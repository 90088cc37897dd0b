"""URL and naming helpers: categories from URLs, gallery URLs, document names and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The path segment that precedes the category in a listing URL.
LANGUAGE_PREFIX = "en/"

_MAX_FILE_NAME_BYTES = 255

# Files left behind by a write: an interrupted task's temporary file, or a Hadoop checksum file.
TEMP_FILE_PATTERN = r"(?s)^\.(?:[0-9a-f]{32}\.draft|.+\.crc)\z"
# Marker file indicating that a table's category folder names are URL-encoded.
ENCODED_NAMES_DIR = "_encoded_names"
# Lookup table, inside a CSV export, of the categories whose ``folder`` uses a fallback name.
FALLBACK_NAMES_PATH = "_stand_ins/names"


def category_from_url(url: Column) -> Column:
    """Return the text from the first ``en/`` to the next one or the end of the URL, or null if there is no ``en/``."""
    return F.get(F.split(url, LANGUAGE_PREFIX), 1)


def first_path_segment(url: Column) -> Column:
    """Return the first segment of the URL path verbatim, or an empty string if there is none."""
    return F.regexp_extract(url, r"(?s)^(?>.*?://)[^/?#]*/([^/?#]*)", 1)


def primary_url(base_url: Column, path: Column) -> Column:
    """Build the product page URL from its path."""
    return F.concat(base_url, path)


def fallback_url(base_url: Column, code: Column) -> Column:
    """Build the fallback page URL from the product code alone."""
    return F.concat(base_url, F.lit("/"), code)


def document_name(
    site: Column | str, category: Column | str, chunk: Column | str
) -> Column:
    """Format a document name as ``SITE-category--chunk.html``."""
    return F.format_string("%s-%s--%d.html", F.upper(site), category, chunk)


def document_heading(site: Column | str, category: Column | str) -> Column:
    """Format a document heading as ``SITE - category``."""
    return F.concat(F.upper(site), F.lit(" - "), category)


def fallback_file_name(name: Column) -> Column:
    """Build a short, sanitized, unique file name. The suffix is kept to preserve the file extension."""
    suffix = F.regexp_replace(F.right(name, F.lit(40)), r"[^\p{L}\p{Nd}.-]", "_")
    return F.concat(F.left(F.sha2(name, 256), F.lit(24)), F.lit("-"), suffix)


def safe_file_name(name: Column) -> Column:
    """Return the name if it is a valid POSIX file name, otherwise a fallback name. Prevents path traversal."""
    is_invalid = name.rlike(r"[/\x00]|^\.{0,2}\z") | (
        F.octet_length(name) > _MAX_FILE_NAME_BYTES
    )
    return F.when(is_invalid, fallback_file_name(name)).otherwise(name)
