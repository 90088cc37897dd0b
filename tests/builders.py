"""Builders for small test input tables. All shops, pages, responses and malformed payloads are synthetic."""

from __future__ import annotations

import json
import struct
import zlib
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfpress.schemas import INPUT_TABLE_SCHEMAS

HTML_HEADER = "article;title;subtitle;more_details;materials;colours;photos"
JSON_HEADER = "article;title;subtitle;size_and_fit;colours;photos"


def at(minutes: float = 0, microseconds: int = 0) -> datetime:
    return datetime(2025, 3, 10, tzinfo=UTC) + timedelta(
        minutes=minutes, microseconds=microseconds
    )


def listing(*hrefs: str, next_url: str | None = None) -> str:
    links = "".join(
        f'<a class="product-thumbnail" href="{href}">x</a>' for href in hrefs
    )
    return links + (f'<a rel="next" href="{next_url}">more</a>' if next_url else "")


def tabs(details: str, materials: str = "<ul><li>Wool</li></ul>") -> str:
    panels = "".join(
        f"<li><span>Tab</span><div>{body}</div></li>" for body in (details, materials)
    )
    return f'<ul class="product_infos_tabs">{panels}</ul>'


def product_page(title: str, article: str, *photos: str) -> str:
    images = "".join(f'<img itemprop="image" src="{photo}">' for photo in photos)
    return f'<h1 class="main-title">{title}</h1>{images}' + tabs(
        f"<ul>\n<li>Lined</li>\n<li>{article}</li>\n</ul>"
    )


def gallery(*photos: str) -> str:
    return "".join(f'<img alt="aria_openGallery" src="{photo}">' for photo in photos)


def hit(style: str, **fields) -> dict:
    return {
        "style_ref": style,
        "color": {"code": "C1", "group": "red"},
        "title": "Tote",
        **fields,
    }


def build_search_body(*hits) -> str:
    return json.dumps({"results": [{"hits": hits}]})


def build_detail_body(**product) -> str:
    return json.dumps({"data": {"product": product}})


def png(width: int, height: int, gray_level: int = 128) -> bytes:
    def encode_chunk(kind: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + kind
            + data
            + struct.pack(">I", zlib.crc32(kind + data))
        )

    header = encode_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)
    )
    pixels = encode_chunk(
        b"IDAT", zlib.compress((b"\0" + bytes([gray_level]) * width) * height)
    )
    return b"\x89PNG\r\n\x1a\n" + header + pixels + encode_chunk(b"IEND", b"")


class CrawlBuilder:
    """Buffers rows with auto-incrementing IDs and appends them to each table as a new Parquet file."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.rows = defaultdict(list)
        self._ids = count(10**9)

    def add(self, table: str, *values) -> None:
        self.rows[table].append((next(self._ids), *values))

    def repeat_last(self, table: str) -> None:
        self.rows[table].append(self.rows[table][-1])

    def shop(self, site: str, kind: str) -> None:
        self.rows["shops"].append((site, kind, f"https://{site}.example"))

    def target(
        self, site, category, url="search", namespaces=None, hit_limit=None
    ) -> None:
        self.add("crawl_targets", site, category, url, namespaces, hit_limit)

    def page(self, url, html, when=at(), status=200, site="alpha") -> None:
        self.add("captured_pages", site, url, when, status, html)

    def search(self, site, category, body, when=at()) -> None:
        self.add("search_responses", site, category, when, body)

    def detail(self, site, article, body, when=at()) -> None:
        self.add("detail_responses", site, article, when, body)

    def translation(self, text, translated, when=at(), target="ru") -> None:
        html = (
            "<p>Too many requests</p>"
            if translated is None
            else f'<div class="result-container">{translated}</div>'
        )
        self.add("translation_pages", "en", target, text, when, html)

    def image(self, url, content, mime="image/png", when=at()) -> None:
        self.add("captured_images", url, when, mime, content)

    def file(self, site, name, content, when=at()) -> None:
        self.add("catalog_files", site, name, when, content)

    def record(
        self,
        site,
        rank,
        namespaces,
        style="S1",
        colour=("C1", "red"),
        title=None,
        variants=None,
    ) -> None:
        self.add(
            "product_index",
            site,
            rank,
            namespaces,
            "PRODUCT",
            style,
            colour,
            title,
            None,
            variants,
            None,
        )

    def stored(
        self, site, category, item_pos, article, photos=(), when=at(), **fields
    ) -> None:
        columns = (
            "title",
            "subtitle",
            "more_details",
            "materials",
            "size_and_fit",
            "colours",
        )
        self.add(
            "stored_products",
            site,
            category,
            item_pos,
            article,
            *map(fields.get, columns),
            list(photos),
            when,
        )

    def write(self) -> str:
        for name, ddl in INPUT_TABLE_SCHEMAS.items():
            table_dir, rows = self.folder / f"{name}.parquet", self.rows.pop(name, [])
            if rows or not table_dir.exists():
                schema = to_arrow_schema(StructType.fromDDL(ddl))
                table_dir.mkdir(parents=True, exist_ok=True)
                records = [dict(zip(schema.names, row, strict=True)) for row in rows]
                # Write to a hidden file and rename it atomically so a running stream never reads a partial file.
                pq.write_table(
                    pa.Table.from_pylist(records, schema), table_dir / ".draft"
                )
                (table_dir / ".draft").rename(table_dir / f"{next(self._ids)}.parquet")
        return str(self.folder)
