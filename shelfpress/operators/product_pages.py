"""Parse product fields from an HTML shop's product pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.functions.text import MISSING, fill_missing
from shelfpress.operators import extract as X
from shelfpress.settings import (
    ARTICLE_CODE_PATTERN,
    ARTICLE_HINT_PATTERNS,
    MarkupConfig,
    Selector,
)

PAGE_FIELDS = (
    "article",
    "title",
    "subtitle",
    "more_details",
    "materials",
    "photos",
    "photo_src_missing",
)


def parse_product_pages(
    pages: DataFrame,
    fields: Sequence[str] = PAGE_FIELDS,
    markup: MarkupConfig = MarkupConfig(),
    only_articles: bool = False,
) -> DataFrame:
    """Replace ``html`` with the requested ``fields``.

    Supported fields are ``PAGE_FIELDS``, ``pictures`` (all image URLs) and ``recovered`` (see ``recover_article``).
    A page without an article line has a null article; other missing fields default to ``--``. With
    ``only_articles``, such a page still produces a row, but its other fields may be left unparsed.
    """
    extractors = {
        "_title": X.first_text(markup.title),
        "_subtitle": X.first_child_text(markup.subtitle),
        "_lines": X.sole_texts(Selector("li")),
        "_details": X.tab_body(markup.tabs, markup.details_tab),
        "_materials": X.tab_body(markup.tabs, markup.materials_tab),
        "_sources": X.attributes(markup.photo, "src"),
        "_pictures": X.attributes(Selector("img"), "src"),
    }
    required_extractors = {}

    def require_column(name: str) -> Column:
        """Register an extractor and return its column, so that only the required extractors are run."""
        required_extractors[name] = extractors[name]
        return F.col(name)

    def build_article() -> Column:
        article_line = F.get(
            F.filter(
                require_column("_lines"),
                lambda line: line.rlike(markup.article_pattern),
            ),
            0,
        )
        if markup.recover_articles:
            return F.coalesce(
                article_line, recover_article(require_column("_details"))["article"]
            )
        return article_line

    field_builders = {
        "article": build_article,
        "recovered": lambda: recover_article(require_column("_details")),
        "title": lambda: fill_missing(require_column("_title")),
        "subtitle": lambda: fill_missing(require_column("_subtitle")),
        "more_details": lambda: detail_items(
            require_column("_details"), markup.details_tail
        ),
        "materials": lambda: material_items(require_column("_materials")),
        "photos": lambda: F.array_compact(require_column("_sources")),
        "pictures": lambda: F.array_compact(require_column("_pictures")),
        "photo_src_missing": lambda: F.exists(require_column("_sources"), F.isnull),
    }
    columns = {field: field_builders[field]() for field in fields}
    hint_patterns = _article_hints(markup) if only_articles else ()
    return (
        X.extract_fields(pages, hint_patterns, **required_extractors)
        .withColumns(columns)
        .drop(*required_extractors)
    )


def _article_hints(markup: MarkupConfig) -> Sequence[str]:
    """Return the list-item patterns used to prefilter for pages that have an article.

    The hints are only valid for the default article pattern without article recovery; otherwise none are returned.
    """
    return (
        ARTICLE_HINT_PATTERNS
        if markup.article_pattern == MarkupConfig().article_pattern
        and not markup.recover_articles
        else ()
    )


def _element_texts(nodes: Column) -> Column:
    return F.filter(nodes, lambda node: node["is_element"])["text"]


def detail_items(body: Column, n_trailing: int) -> Column:
    """Return the items of the details list, excluding its last ``n_trailing`` nodes. Whitespace counts as a node."""
    nodes = body["nodes"]
    leading_nodes = F.slice(nodes, 1, F.greatest(F.size(nodes) - n_trailing, F.lit(0)))
    return F.when(body["tag"] == "ul", _element_texts(leading_nodes)).otherwise(
        F.array(F.lit(MISSING))
    )


def material_items(body: Column) -> Column:
    """Return the items of the materials list, or the single paragraph that some pages use instead."""
    return (
        F.when(body["tag"] == "ul", _element_texts(body["nodes"]))
        .when(body["tag"] == "p", F.array(F.array_join(body["nodes"]["text"], "")))
        .otherwise(F.array(F.lit(MISSING)))
    )


def recover_article(body: Column) -> Column:
    """Return the ``article`` at the end of the details list and the ``rule`` applied, or null if there is no list.

    An indented list ends in whitespace, so its last item is the second-to-last node. If the list has only
    two nodes, that item also holds the whole description, so only the article code is extracted from it.
    """
    nodes = body["nodes"]
    second_last = F.try_element_at(nodes, F.lit(-2))
    last = F.try_element_at(nodes, F.lit(-1))
    code = F.regexp_substr(
        second_last["text"], F.lit(f"{ARTICLE_CODE_PATTERN} [A-Z0-9]*")
    )

    def build_result(rule: str, article: Column) -> Column:
        return F.struct(
            F.lit(rule).alias("rule"), article.cast("string").alias("article")
        )

    recovered = (
        F.when(F.size(nodes) < 2, build_result("none", F.lit(None)))
        .when(~second_last["is_element"], build_result("last_node", last["text"]))
        .when(F.size(nodes) == 2, build_result("code", code))
        .otherwise(build_result("item", second_last["text"]))
    )
    return F.when(body["tag"] == "ul", recovered)
