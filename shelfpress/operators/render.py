"""Product cards and catalogue documents, built from native string expressions.

Markup is first made as *pieces*: rows of ``markup`` ordered by ``item_pos`` and ``slot``. A picture is a piece
of its own, so once it has been looked up it crosses the network a single time, straight to the card, document
or file that it belongs to.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.functions.images import data_uri, mime_type
from shelfpress.functions.names import document_heading, document_name
from shelfpress.functions.text import escape_html, join_with_br
from shelfpress.operators.images import join_photo_images
from shelfpress.operators.targets import layout, with_shop_kind
from shelfpress.schemas import DOCUMENT_KEY, ITEM_KEY
from shelfpress.settings import Labels

STYLESHEET = """
@page { size: 400mm 720mm; margin: 0 }
body { margin: 0; padding: 12mm; color: #1f1f1f; font: 16px/1.5 Helvetica, Arial, sans-serif }
h1 { margin: 0 0 10mm; font-weight: 300; letter-spacing: .08em; text-align: center }
.card { display: grid; grid-template-columns: 2fr 1fr; gap: 10mm; padding: 8mm 0; break-inside: avoid }
.card + .card { border-top: 1px solid #d8d8d8 }
.photos { display: grid; grid-template-columns: repeat(3, 1fr); gap: 3mm; align-content: start }
.photos img { width: 100% }
.photos img:first-child { grid-column: 1 / -1 }
.card h2 { margin: 0; font-size: 22px; text-transform: uppercase }
.card p { overflow-wrap: anywhere }
"""

# The product fields that a card shows. A change to any other leaves its document as it is.
CARD_FIELDS = [
    "article",
    "title",
    "subtitle",
    "more_details",
    "materials",
    "size_and_fit",
    "photos",
]

# The most products of one document that a single task sorts and renders.
ROWS_PER_PART = 1000

_CARD_START = '<article class="card">\n<div class="photos">'
_BEFORE_PHOTOS, _AFTER_PHOTOS = -1, 2**31 - 1


def _concat_parts(*parts: Column | str) -> Column:
    return F.concat(*(F.lit(part) for part in parts))


def escaped_fields() -> dict[str, Column]:
    """The texts of a card as safe markup. Those that the shop's ``kind`` does not show are null."""
    is_json = layout() == "json"

    def lines(name: str) -> Column:
        return F.coalesce(
            join_with_br(F.transform(F.array_compact(name), escape_html)), F.lit("")
        )

    return {
        "title_html": escape_html(F.col("title")),
        "subtitle_html": escape_html(F.col("subtitle")),
        "article_html": escape_html(F.col("article")),
        "details_html": F.when(~is_json, lines("more_details")),
        "materials_html": F.when(~is_json, lines("materials")),
        "size_html": F.when(is_json, escape_html(F.col("size_and_fit"))),
    }


def _card_end(labels: Labels) -> Column:
    """All of a card after its pictures, from the ``escaped_fields``."""
    sections = {
        "size_html": labels.size,
        "details_html": labels.details,
        "materials_html": labels.materials,
    }
    return F.concat_ws(
        "\n",
        _concat_parts(
            "</div>\n<div>\n<h2>",
            F.col("title_html"),
            "</h2>\n<p>",
            F.col("subtitle_html"),
            "</p>",
        ),
        _concat_parts(f"<p>{escape(labels.article)} ", F.col("article_html"), "</p>"),
        *(
            _concat_parts(f"<p>{escape(label)}<br>", F.col(name), "</p>")
            for name, label in sections.items()
        ),
        F.lit("</div>\n</article>"),
    )


def _image_fragments(
    products: DataFrame, images: DataFrame, keep: Sequence[str]
) -> DataFrame:
    # The media type is whatever a server declared, so it is escaped like any other scraped text.
    source = data_uri(escape_html(mime_type(F.col("mime"))), F.col("content"))
    return join_photo_images(products, images, keep).select(
        *keep,
        F.col("photo_pos").alias("slot"),
        _concat_parts('<img src="', source, '" alt="">').alias("markup"),
        F.length("content").cast("long").alias("n_bytes"),
    )


def _concat_fragments(
    pieces: DataFrame, keys: Sequence[str], *totals: Column
) -> DataFrame:
    """Join the pieces of each key in order. Shuffling first spares a map-side pass that could shrink nothing."""
    ordered = F.sort_array(F.collect_list(F.struct("item_pos", "slot", "markup")))
    return (
        pieces.repartition(*keys)
        .groupBy(*keys)
        .agg(*totals, F.array_join(ordered["markup"], "").alias("html"))
    )


def render_cards(
    products: DataFrame, images: DataFrame, shops: DataFrame, labels: Labels = Labels()
) -> DataFrame:
    """Each product's ``escaped_fields``, ``n_images`` and whole ``card_html``."""
    pictures = _concat_fragments(
        _image_fragments(products, images, ITEM_KEY),
        ITEM_KEY,
        F.count("*").alias("n_images"),
    )
    fields = escaped_fields()
    return (
        with_shop_kind(products, shops)
        .join(pictures, ITEM_KEY, "left")
        .withColumns(fields)
        .select(
            *ITEM_KEY,
            *fields,
            F.coalesce("n_images", F.lit(0)).cast("int").alias("n_images"),
            F.concat_ws("", F.lit(_CARD_START), "html", _card_end(labels)).alias(
                "card_html"
            ),
        )
    )


def render_document_fragments(
    chunked: DataFrame, images: DataFrame, shops: DataFrame, labels: Labels = Labels()
) -> DataFrame:
    """The pieces of the documents for products that went through ``assign_chunks``."""
    heading = escape_html(document_heading("site", "category"))
    head = _concat_parts(
        f'<!DOCTYPE html>\n<html lang="{escape(labels.language)}">\n<head>\n<meta charset="utf-8">\n<title>',
        heading,
        f"</title>\n<style>{STYLESHEET}</style>\n</head>\n<body>\n<h1>",
        heading,
        "</h1>",
    )
    place = F.col("chunk_pos")
    before = F.concat_ws("", F.when(place == 0, head), F.lit(f"\n{_CARD_START}"))
    after = F.concat_ws(
        "",
        _card_end(labels),
        F.when(place == F.col("n_records") - 1, "\n</body>\n</html>\n"),
    )

    chunked = chunked.withColumn("part", F.floor(place / ROWS_PER_PART))
    keep = [*DOCUMENT_KEY, "part", "item_pos"]
    frame = F.create_map(F.lit(_BEFORE_PHOTOS), before, F.lit(_AFTER_PHOTOS), after)
    cards = with_shop_kind(chunked, shops).withColumns(escaped_fields())
    texts = cards.select(*keep, F.explode(frame).alias("slot", "markup"))
    return texts.unionByName(
        _image_fragments(chunked, images, keep), allowMissingColumns=True
    )


def sort_for_writing(pieces: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Arrange ``document_pieces`` for ``write_files``, which needs no row to hold a whole document."""
    return pieces.repartition(*file_key).sortWithinPartitions(
        *file_key, "item_pos", "slot"
    )


def _document_aggregates() -> list[Column]:
    """What describes a document, from its pieces grouped by the document's key."""
    return [
        document_name(*DOCUMENT_KEY).alias("file_name"),
        document_heading("site", "category").alias("heading"),
        F.count_if(F.col("slot") == _BEFORE_PHOTOS).alias("n_records"),
        F.min("item_pos").alias("first_item_pos"),
        F.count("n_bytes").alias("n_images"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("image_bytes"),
    ]


def summarize_documents(pieces: DataFrame) -> DataFrame:
    """One row per document, with its names and totals but without its markup."""
    return pieces.groupBy(*DOCUMENT_KEY).agg(*_document_aggregates())


def assemble_documents(pieces: DataFrame) -> DataFrame:
    """``list_documents`` with the ``html``. A row holds at most 2 GB; ``Chunking.max_rows`` keeps it far below."""
    return _concat_fragments(pieces, DOCUMENT_KEY, *_document_aggregates())
