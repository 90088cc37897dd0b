"""Relative URL resolution according to RFC 3986."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures scheme, host, path, query and fragment. Each group includes its delimiter and is empty if absent.
_URL_PATTERN = r"(?s)^([a-zA-Z][a-zA-Z0-9+.-]*+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
_WHITESPACE = " \t\n\f\r"


def _split_url(url: Column) -> list[Column]:
    trimmed = F.btrim(url, F.lit(_WHITESPACE))
    return [F.regexp_extract(trimmed, _URL_PATTERN, group) for group in range(1, 6)]


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )


def resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve a relative link against ``base_url``.

    Absolute, blank and null links are returned unchanged, as is any link whose base URL has no host.
    """
    scheme, host, path, query, fragment = _split_url(href)
    base_scheme, base_host, base_path, base_query, _ = _split_url(base_url)
    merged_path = F.concat(
        F.regexp_extract(base_path, "(?s)^(.*)/", 1), F.lit("/"), path
    )
    full_path = F.when((host != "") | path.startswith("/"), path).otherwise(merged_path)
    other_page = F.concat(
        F.when(host != "", host).otherwise(base_host),
        _remove_dot_segments(full_path),
        query,
    )
    same_page = F.concat(
        base_host, base_path, F.when(query != "", query).otherwise(base_query)
    )
    target = F.when(F.concat(host, path) == "", same_page).otherwise(other_page)
    is_relative = (scheme == "") & (base_host != "") & href.rlike(f"[^{_WHITESPACE}]")
    return F.when(is_relative, F.concat(base_scheme, target, fragment)).otherwise(href)
