"""Shop, catalogue and deployment configuration: selectors, patterns, labels, chunk sizes and streaming triggers."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

ALL_SITES = "all"

# An article line contains either a label or a code in the format AAA-BBB-CCC/DDD.
ARTICLE_LABEL_PATTERN = r"R[eé]f"
ARTICLE_CODE_PATTERN = r"(?<![A-Z0-9])(?:[A-Z0-9]{3,}-){2}[A-Z0-9]{3,}/[A-Z0-9]{3,}"
# Cheap prefilter patterns: every article line matches at least one.
ARTICLE_HINT_PATTERNS = (ARTICLE_LABEL_PATTERN, r"/[A-Z0-9]{3}")


@dataclass(frozen=True)
class Selector:
    """Selects elements named ``tag`` (any tag if None) whose ``attribute`` matches ``value``.

    The ``token`` mode looks for the value in a space-separated list, as used by ``class`` and ``rel``.
    """

    tag: str | None
    attribute: str | None = None
    value: str = ""
    match: Literal["token", "equals", "contains"] = "token"


@dataclass(frozen=True)
class MarkupConfig:
    """Selectors and parsing options for extracting data from HTML pages."""

    product_link: Selector = Selector("a", "class", "product-thumbnail")
    next_link: Selector = Selector("a", "rel", "next")
    title: Selector = Selector("h1", "class", "main-title")
    subtitle: Selector = Selector("div", "id", "product-description-short", "equals")
    tabs: Selector = Selector(None, "class", "product_infos_tabs")
    photo: Selector = Selector("img", "itemprop", "image", "equals")
    gallery_photo: Selector = Selector("img", "alt", "aria_openGallery", "contains")
    translation: Selector = Selector("div", "class", "result-container")
    details_tab: int = 1
    materials_tab: int = 2
    # The details list ends with the article line and trailing whitespace.
    details_tail: int = 2
    article_pattern: str = rf"{ARTICLE_LABEL_PATTERN}[^\n]|{ARTICLE_CODE_PATTERN} "
    # Whether to fall back to the end of the details list when a page has no article line.
    recover_articles: bool = False
    # Whether to resolve a listing's relative links to absolute URLs before lookup.
    resolve_links: bool = False


@dataclass(frozen=True)
class ChunkingConfig:
    """Controls how many documents a category is split into. The count increases until none exceeds ``max_rows``."""

    small_category: int = 150
    small_count: int = 7
    large_count: int = 20
    max_rows: int | None = None

    def __post_init__(self) -> None:
        if min(self.small_count, self.large_count) < 1 or (
            self.max_rows is not None and self.max_rows < 1
        ):
            raise ValueError("Chunk counts and max_rows must be at least 1.")


@dataclass(frozen=True)
class Labels:
    """The language of a catalogue and the captions on its product cards."""

    language: str = "ru"
    article: str = "Артикул:"
    size: str = "Размеры и посадка:"
    details: str = "Больше деталей:"
    materials: str = "Материалы:"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a file stream.

    Without an ``interval``, the stream processes all available files and stops. With one, such as ``"1 minute"``,
    it polls for new files until the query is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None
