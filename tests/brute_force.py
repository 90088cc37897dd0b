"""Row-by-row reference implementations of the HTML, JSON and CSV jobs, using standard library parsers.

This module shares no code with the package. Each public method of ``BruteForceReference`` is named after a job.
"""

from __future__ import annotations

import csv
import io
import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from functools import cache, cached_property
from html.parser import HTMLParser
from itertools import groupby
from operator import itemgetter
from urllib.parse import urljoin, urlsplit

import numpy as np
import pyarrow.parquet as pq

KEY_COLUMNS = ("site", "category", "item_pos")
HTML_FIELDS = (
    "article",
    "title",
    "subtitle",
    "more_details",
    "materials",
    "colours",
    "photos",
)
JSON_FIELDS = ("article", "title", "subtitle", "size_and_fit", "colours", "photos")
ALL_FIELDS = (
    "article",
    "title",
    "subtitle",
    "more_details",
    "materials",
    "size_and_fit",
    "colours",
    "photos",
)
ARTICLE_CODE_PATTERN = r"([A-Z0-9]{3,}-){2}[A-Z0-9]{3,}/[A-Z0-9]{3,} "


class Node:
    def __init__(self, tag, attrs=(), data=""):
        self.tag = tag
        self.attrs = dict(reversed(attrs))
        self.data = data
        self.nodes = []

    @property
    def text(self):
        return self.data + "".join(node.text for node in self.nodes)

    @property
    def children(self):
        return [node for node in self.nodes if not node.tag.startswith("#")]

    def find(self, tag=None, token=None, attribute="class"):
        matches = []
        for child in self.children:
            if tag in (None, child.tag) and (
                token is None or token in child.attrs.get(attribute, "").split()
            ):
                matches.append(child)
            matches += child.find(tag, token, attribute)
        return matches


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.stack = [Node("#root")]

    def handle_starttag(self, tag, attrs):
        if tag in ("li", "p") and self.stack[-1].tag == tag:
            self.stack.pop()
        self.stack[-1].nodes.append(
            Node(tag, [(name, value or "") for name, value in attrs])
        )
        if tag not in ("br", "hr", "img", "meta"):
            self.stack.append(self.stack[-1].nodes[-1])

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.stack):
            while self.stack.pop().tag != tag:
                pass

    def handle_data(self, data):
        self.stack[-1].nodes.append(Node("#text", data=data))

    def handle_comment(self, data):
        self.stack[-1].nodes.append(Node("#comment"))


@cache
def tree(html):
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.stack[0]


def extract_product_links(html):
    return [
        link.attrs.get("href") for link in tree(html).find("a", "product-thumbnail")
    ]


def resolve_url(page_url, href):
    link = (href or "").strip()
    return (
        urljoin(page_url, link)
        if link and not urlsplit(link).scheme and urlsplit(page_url).netloc
        else href
    )


def extract_gallery_sources(html):
    return [
        img.attrs.get("src")
        for img in tree(html).find("img")
        if "aria_openGallery" in img.attrs.get("alt", "")
    ]


def translation_in(html):
    return next((div.text for div in tree(html).find("div", "result-container")), None)


def find_tab_body(html, tab_number):
    for container in tree(html).find(token="product_infos_tabs"):
        for tab in container.children[tab_number - 1 : tab_number]:
            for panel in tab.children[1:2]:
                if (tab.tag, panel.tag) == ("li", "div") and panel.children:
                    return panel.children[0]
    return Node("#none")


def sole_text(node):
    return sole_text(node.nodes[0]) if len(node.nodes) == 1 else node.data


def extract_page_fields(html):
    root = tree(html)
    details = find_tab_body(html, 1)
    materials = find_tab_body(html, 2)
    short_desc = [
        div
        for div in root.find("div")
        if div.attrs.get("id") == "product-description-short"
    ]
    sources = [
        img.attrs.get("src")
        for img in root.find("img")
        if img.attrs.get("itemprop") == "image"
    ]
    return {
        "article": next(
            (
                line
                for line in map(sole_text, root.find("li"))
                if re.search(f"R[eé]f.|{ARTICLE_CODE_PATTERN}", line)
            ),
            None,
        ),
        "title": next(
            (heading.text for heading in root.find("h1", "main-title")), "--"
        ),
        "subtitle": (
            short_desc[0].children[0].text
            if short_desc and short_desc[0].children
            else "--"
        ),
        "more_details": {
            "ul": [n.text for n in details.nodes[:-2] if n in details.children]
        }.get(details.tag, ["--"]),
        "materials": {
            "ul": [n.text for n in materials.children],
            "p": [materials.text],
        }.get(materials.tag, ["--"]),
        "photos": [source for source in sources if source is not None],
        "photo_src_missing": None in sources,
    }


def recovered(html):
    body = find_tab_body(html, 1)
    if body.tag != "ul":
        return None, None
    if len(body.nodes) < 2:
        return "none", None
    if body.nodes[-2] not in body.children:
        return "last_node", body.nodes[-1].text
    if len(body.nodes) > 2:
        return "item", body.nodes[-2].text
    code_match = re.search(ARTICLE_CODE_PATTERN + "[A-Z0-9]*", body.nodes[-2].text)
    return "code", code_match and code_match[0]


INVALID = object()


class DuplicateKey(str):
    __eq__, __hash__ = object.__eq__, object.__hash__


def with_repeated_keys(pairs):
    members = {}
    for key, value in pairs:
        members[DuplicateKey(key) if key in members else key] = value
    return members


def load(body, pairs_hook=dict):
    try:
        return json.loads(body, parse_constant=int, object_pairs_hook=pairs_hook)
    except (TypeError, ValueError):
        return INVALID


def get_nested(value, *path, default=None):
    for key in path:
        if (
            isinstance(value, dict)
            and key in value
            or isinstance(value, list)
            and key in range(len(value))
        ):
            value = value[key]
        else:
            return default
    return value


def json_text(value):
    serialized = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return value if value is None or isinstance(value, str) else serialized


def concat_or_null(*parts):
    return None if None in parts else "".join(map(json_text, parts))


def parse_hits(body, pairs_hook=dict):
    hits = get_nested(load(body, pairs_hook), "results", 0, "hits")
    return hits if isinstance(hits, list) else None


def parse_product(body):
    product = get_nested(load(body), "data", "product")
    return product if isinstance(product, dict) else None


def extract_hit_fields(hit):
    return {
        "article": concat_or_null(
            get_nested(hit, "style_ref"), "_", get_nested(hit, "color", "code")
        ),
        "title": json_text(get_nested(hit, "title", default="--")),
        "subtitle": json_text(get_nested(hit, "subtitle", default="--")),
        "colours": json_text(get_nested(hit, "color", "group", default="--")),
    }


def size_text(product):
    text = product.get("sizeAndFit")
    if not isinstance(text, str):
        return "--"
    return (
        text.replace("<br />", "")
        .replace("Подробную информацию см. в размерной сетке.", "")
        .replace("\n", " ")
    )


def select_fields(row, *names, separator=",,,"):
    """Select the named fields from a row, filling missing ones with null and serializing lists to strings."""

    def serialize(name, value):
        if not isinstance(value, list):
            return value
        items = [item for item in value if item is not None]
        return (
            "[" + ", ".join(f"'{item}'" for item in items) + "]"
            if name == "photos"
            else separator.join(items)
        )

    return {name: serialize(name, row.get(name)) for name in names}


def grouped(rows, *keys, order=()):
    groups = defaultdict(list)
    for row in sorted(rows, key=itemgetter(*order)) if order else rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def chunks(rows, keys=("site", "category"), order="item_pos", max_rows=None):
    """Return the rows of each non-empty chunk, keyed by group key and chunk number."""
    rows_by_chunk = {}
    for key, group in grouped(rows, *keys, order=[order]).items():
        n_chunks = max(
            7 if len(group) <= 150 else 20, -(-len(group) // (max_rows or len(group)))
        )
        splits = np.array_split(np.arange(len(group)), n_chunks)
        rows_by_chunk.update(
            {
                (key, chunk_no): [group[i] for i in split]
                for chunk_no, split in enumerate(splits)
                if len(split)
            }
        )
    return rows_by_chunk


def edit_distance(left, right, limit):
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not left or not right or limit == 0:
        return max(len(left), len(right))
    edits = ((left[1:], right[1:]), (left[1:], right), (left, right[1:]))
    return 1 + min(edit_distance(*suffixes, limit - 1) for suffixes in edits)


class BruteForceReference:
    def __init__(self, folder, before=None):
        self._folder, self._before = folder, before

    @cache
    def _table(self, name):
        """Read a table's rows, deduplicated by ID."""
        table = pq.read_table(f"{self._folder}/{name}.parquet")
        rows = {row[table.column_names[0]]: row for row in table.to_pylist()}.values()
        return [
            row
            for row in rows
            if not self._before
            or "fetched_at" not in row
            or row["fetched_at"] < self._before
        ]

    @cache
    def _current(self, name, *keys):
        captures = [row for row in self._table(name) if [*row.values()][-1] is not None]
        captures.sort(key=lambda row: (row["fetched_at"], next(iter(row.values()))))
        return {itemgetter(*keys)(row): row for row in captures}

    @cached_property
    def _shops(self):
        return {shop["site"]: shop for shop in self._table("shops")}

    @cached_property
    def _pages(self):
        return {
            url: row["html"]
            for url, row in self._current("captured_pages", "url").items()
        }

    @cached_property
    def _russian(self):
        entries = grouped(self.build_translation_table(), "src_lang", "dst_lang")[
            "en", "ru"
        ]
        return {entry["source_text"]: entry["translated_text"] for entry in entries}

    def _kind(self, row):
        return get_nested(self._shops, row["site"], "kind")

    @cached_property
    def _targets(self):
        """Return the valid crawl targets, each enriched with its ``payload`` and ``items``."""
        valid_targets = {}
        for target in sorted(self._table("crawl_targets"), key=itemgetter("target_id")):
            kind = self._kind(target)
            category = target["category"]
            if kind == "html":
                category = (
                    get_nested(target["url"].split("en/"), 1)
                    if category is None
                    else category
                )
                payload = self._pages.get(target["url"])
                items = None if payload is None else extract_product_links(payload)
            else:
                payload = get_nested(
                    self._current("search_responses", "site", "category"),
                    (target["site"], category),
                    "body",
                )
                items = parse_hits(payload)
            if kind and category:
                resolved = {
                    "kind": kind,
                    "category": category,
                    "payload": payload,
                    "items": items,
                }
                valid_targets.setdefault((target["site"], category), target | resolved)
        return valid_targets

    def _items(self, kind):
        return [
            ({"site": site, "category": category, "item_pos": position}, item)
            for (site, category), target in self._targets.items()
            for position, item in enumerate(target["items"] or [])
            if target["kind"] == kind
        ]

    def _is_selected(self, row):
        return (
            get_nested(self._targets, (row["site"], row["category"]), "items")
            is not None
        )

    def _translated(self, product):
        def translate(value):
            if isinstance(value, list):
                return [translate(item) for item in value]
            return value if value == "--" else self._russian.get(value, value)

        return product | {
            name: translate(product.get(name)) for name in ALL_FIELDS[1:5]
        }

    def _link_outcome(self, href):
        if href not in self._pages:
            return {"reason": "href_missing" if href is None else "page_missing"}
        fields = extract_page_fields(self._pages[href])
        if fields["article"] is None:
            return {"reason": "article_missing"}
        return (
            {"reason": "photo_src_missing"}
            if fields["photo_src_missing"]
            else fields | {"colours": "-"}
        )

    def _addresses(self, site, product):
        base_url = get_nested(self._shops, site, "base_url")
        return concat_or_null(base_url, product.get("url")), concat_or_null(
            base_url, "/", product.get("code")
        )

    def _gallery(self, primary_url, fallback_url):
        if primary_url not in self._pages:
            return {"reason": "page_missing"}
        primary_photos = extract_gallery_sources(self._pages[primary_url])
        photos = primary_photos or extract_gallery_sources(
            self._pages.get(fallback_url)
        )
        if None in photos or not photos:
            return {"reason": "photo_src_missing" if photos else "no_photos"}
        return {
            "gallery": "primary" if primary_photos else "fallback",
            "photos": photos,
        }

    def _hit_outcome(self, site, hit):
        article = extract_hit_fields(hit)["article"]
        if article is None:
            return {"reason": "key_missing"}
        product = parse_product(
            get_nested(
                self._current("detail_responses", "site", "article"),
                (site, article),
                "body",
            )
        )
        if product is None or None in self._addresses(site, hit | product):
            return {"reason": "detail_missing"}
        gallery = self._gallery(*self._addresses(site, hit | product))
        if "reason" in gallery:
            return gallery
        return (
            extract_hit_fields(hit | product)
            | gallery
            | {"article": article, "size_and_fit": size_text(hit | product)}
        )

    @cached_property
    def _followed(self):
        return [key | self._link_outcome(href) for key, href in self._items("html")]

    @cached_property
    def _outcomes(self):
        hits = [
            key | self._hit_outcome(key["site"], hit)
            for key, hit in self._items("json")
        ]
        return [*map(self._translated, self._followed), *hits]

    @cached_property
    def _products(self):
        return [row for row in self._outcomes if "reason" not in row]

    @cached_property
    def _refreshed(self):
        retained = [
            row | {"origin": "kept"}
            for row in self._table("stored_products")
            if not self._is_selected(row)
        ]
        return retained + [row | {"origin": "fresh"} for row in self._products]

    def listing_links(self):
        return [key | {"href": href} for key, href in self._items("html")]

    def search_hits(self):
        return [key | extract_hit_fields(hit) for key, hit in self._items("json")]

    def search_hits_scan(self):
        return [
            {
                "site": site,
                "category": category,
                "item_pos": position,
                "hit": json_text(hit),
            }
            for (site, category), response in self._current(
                "search_responses", "site", "category"
            ).items()
            for position, hit in enumerate(
                parse_hits(response["body"], with_repeated_keys) or []
            )
        ]

    def discovered_counts(self):
        totals = Counter(
            key["site"] for kind in ("html", "json") for key, _ in self._items(kind)
        )
        return [
            select_fields(target, "site", "category", "kind")
            | {
                "captured": target["payload"] is not None,
                "n_discovered": len(target["items"] or []),
            }
            | {"site_total": totals[target["site"]], "run_total": totals.total()}
            for target in self._targets.values()
        ]

    def page_columns(self, *columns):
        return [
            {"url": url} | select_fields(extract_page_fields(html), *columns)
            for url, html in self._pages.items()
        ]

    def product_page_fields(self):
        return self.page_columns(
            "title", "subtitle", "article", "photos", "photo_src_missing"
        )

    def product_page_tabs(self):
        return self.page_columns("more_details", "materials")

    def recover_missing_articles(self):
        results = {
            url: recovered(html)
            for url, html in self._pages.items()
            if extract_page_fields(html)["article"] is None
        }
        return [
            {"url": url, "rule": rule, "article": article}
            for url, (rule, article) in results.items()
            if rule
        ]

    def article_fallback(self):
        return [
            {
                "url": url,
                "article": extract_page_fields(html)["article"] or recovered(html)[1],
            }
            for url, html in self._pages.items()
        ]

    def extract_links(self):
        links_by_url = {
            url: enumerate(extract_product_links(html))
            for url, html in self._pages.items()
        }
        return [
            {"url": url, "link_pos": pos, "href": href}
            for url in links_by_url
            for pos, href in links_by_url[url]
        ]

    def extract_gallery(self):
        photos_by_url = {
            url: enumerate(extract_gallery_sources(html))
            for url, html in self._pages.items()
        }
        return [
            {"url": url, "photo_pos": pos, "src": src}
            for url in photos_by_url
            for pos, src in photos_by_url[url]
        ]

    def product_details(self):
        rows = []
        for (site, article), response in self._current(
            "detail_responses", "site", "article"
        ).items():
            row = {
                "state": (
                    "bad_json" if load(response["body"]) is INVALID else "no_product"
                )
            }
            if (product := parse_product(response["body"])) is not None:
                row = {
                    "state": "ok",
                    "code": json_text(product.get("code")),
                    "size_and_fit": size_text(product),
                }
                row["primary_url"], row["fallback_url"] = self._addresses(site, product)
            columns = ("state", "code", "primary_url", "fallback_url", "size_and_fit")
            rows.append(
                {"site": site, "article": article} | select_fields(row, *columns)
            )
        return rows

    def gallery_fallback(self):
        return [
            select_fields(row, "site", "article")
            | select_fields(
                self._gallery(row["primary_url"], row["fallback_url"]),
                "gallery",
                "photos",
                "reason",
            )
            for row in self.product_details()
            if row["primary_url"] and row["fallback_url"]
        ]

    def follow_links(self):
        return [
            select_fields(row, *KEY_COLUMNS, "article", "reason")
            for row in self._followed
        ]

    def resolve_relative_links(self):
        rows = []
        for key, href in self._items("html"):
            url = resolve_url(self._targets[key["site"], key["category"]]["url"], href)
            if url != href:
                rows.append(
                    key
                    | {"href": href, "url": url}
                    | select_fields(self._link_outcome(url), "article", "reason")
                )
        return rows

    def product_projection(self):
        return [
            select_fields(row, *KEY_COLUMNS, *HTML_FIELDS)
            for row in self._followed
            if "reason" not in row
        ]

    def translate_fields(self):
        return [
            select_fields(row, *KEY_COLUMNS, *ALL_FIELDS[1:5])
            for row in self._products
            if self._kind(row) == "html"
        ]

    def require_photos(self):
        return [
            select_fields(row, *KEY_COLUMNS, "article", "photos")
            for row in self._products
            if self._kind(row) == "json"
        ]

    def reject_rows(self):
        return [
            select_fields(row, *KEY_COLUMNS, "reason")
            for row in self._outcomes
            if "reason" in row
        ]

    def collect_html_catalog(self):
        return [
            select_fields(row, *KEY_COLUMNS, *HTML_FIELDS, "reason")
            for row in self._outcomes
            if self._kind(row) == "html"
        ]

    def collect_json_catalog(self):
        return [
            select_fields(row, *KEY_COLUMNS, *JSON_FIELDS, "reason")
            for row in self._outcomes
            if self._kind(row) == "json"
        ]

    def collect_all_sites(self):
        return [select_fields(row, *KEY_COLUMNS, *ALL_FIELDS) for row in self._products]

    union_sites = collect_all_sites

    def replay_collection_as_of(self):
        return BruteForceReference(
            self._folder, before=datetime(2025, 3, 17, tzinfo=UTC)
        ).collect_all_sites()

    def collect_from_index(self):
        rows = []
        records = grouped(
            self._table("product_index"),
            "site",
            "type",
            order=["sort_rank", "record_id"],
        )
        for (site, category), target in self._targets.items():
            namespaces = (
                set(target["namespaces"] or []) - {None}
                if target["kind"] == "json"
                else set()
            )
            matches = [
                record
                for record in records[site, "PRODUCT"]
                if namespaces & set(record["namespaces"] or [])
            ]
            limit = 1000 if target["hit_limit"] is None else max(target["hit_limit"], 0)
            for position, record in enumerate(matches[:limit]):
                rows.append(
                    dict(zip(KEY_COLUMNS, (site, category, position)))
                    | self._hit_outcome(site, record)
                )
        return [
            select_fields(row, *KEY_COLUMNS, *JSON_FIELDS, "reason") for row in rows
        ]

    def refresh_categories(self):
        return [
            select_fields(row, *KEY_COLUMNS, *ALL_FIELDS, "origin")
            for row in self._refreshed
        ]

    def reject_summary(self):
        outcomes = [
            row | {"outcome": row.get("reason", "collected")} for row in self._outcomes
        ]
        return [
            select_fields(rows[0], "site", "category", "outcome")
            | {"n_items": len(rows), "first_item_pos": rows[0]["item_pos"]}
            | {"share": len(rows) / len(self._targets[key[:2]]["items"])}
            for key, rows in grouped(outcomes, "site", "category", "outcome").items()
        ]

    def catalog_changes(self):
        join_keys, changes = ("site", "category", "article"), []
        old, new = (
            {
                key: select_fields(rows[0], *ALL_FIELDS)
                for key, rows in grouped(
                    products, *join_keys, order=["item_pos"]
                ).items()
            }
            for products in (
                filter(self._is_selected, self._table("stored_products")),
                self._products,
            )
        )
        changes += [
            (*key, "article", "added", None, key[2]) for key in new.keys() - old.keys()
        ]
        changes += [
            (*key, "article", "removed", key[2], None)
            for key in old.keys() - new.keys()
        ]
        for key in old.keys() & new.keys():
            changes += [
                (*key, f, "changed", old[key][f], new[key][f])
                for f in ALL_FIELDS
                if old[key][f] != new[key][f]
            ]
        return [
            dict(zip((*join_keys, "field", "change", "old_value", "new_value"), change))
            for change in changes
        ]

    def fetch_backlog(self):
        details = self.product_details()
        images = self._current("captured_images", "url")
        fetched_keys = {
            (row["site"], row["article"]) for row in details if row["state"] == "ok"
        }
        pending = [
            (
                ("listing", site, target["url"])
                if target["kind"] == "html"
                else ("search", site, category)
            )
            for (site, category), target in self._targets.items()
            if target["payload"] is None
        ]
        for resource_type, rows, column in (
            ("product_page", self.listing_links(), "href"),
            ("gallery", details, "primary_url"),
        ):
            pending += [
                (resource_type, row["site"], row[column])
                for row in rows
                if row[column] and row[column] not in self._pages
            ]
        article_keys = [
            (hit["site"], hit["article"])
            for hit in self.search_hits()
            if hit["article"]
        ]
        pending += [("detail", *key) for key in article_keys if key not in fetched_keys]
        for row in self._table("stored_products"):
            pending += [
                ("image", row["site"], url)
                for url in row["photos"]
                if url is not None and url not in images
            ]
        return [
            dict(zip(("need", "site", "resource"), key), n_waiting=n)
            for key, n in Counter(pending).items()
        ]

    @cached_property
    def _files(self):
        """Return each category file with its parsed ``header`` (None if the file is rejected) and ``records``."""
        files = []
        for file in self._table("catalog_files"):
            # Mask bare carriage returns while parsing, since the csv module treats them as record terminators.
            masked = re.sub(
                r"\r(?!\n)", "\ue000", file["content"].removeprefix("\ufeff")
            )
            header = tuple(re.split(r"\r?\n", masked)[0].split(";"))
            is_valid = file["file_name"].endswith(".csv") and header in (
                HTML_FIELDS,
                JSON_FIELDS,
            )
            lines = (
                list(csv.reader(io.StringIO(masked, newline=""), delimiter=";"))
                if is_valid
                else []
            )
            records = [
                [field.replace("\ue000", "\r") for field in line]
                for line in lines[1:]
                if line
            ]
            files.append(
                file | {"header": header if is_valid else None, "records": records}
            )
        return files

    @cached_property
    def _imported(self):
        rows = []
        for file in self._files:
            for position, record in enumerate(file["records"]):
                if len(record) == len(file["header"]):
                    row = {
                        name: value or None
                        for name, value in zip(file["header"], record)
                    }
                    row |= {
                        name: row[name].split(",,,")
                        for name in ("more_details", "materials")
                        if row.get(name)
                    }
                    row["photos"] = [
                        url
                        for url in record[-1].replace("'", "").strip("[]").split(", ")
                        if url
                    ]
                    key = {
                        "site": file["site"],
                        "category": file["file_name"][:-4],
                        "item_pos": position,
                    }
                    rows.append(row | key | {"seen_at": file["written_at"]})
        return rows

    def import_catalog_files(self):
        return [
            select_fields(row, *KEY_COLUMNS, *ALL_FIELDS, separator="<br>")
            for row in self._imported
        ]

    def csv_read_html_source(self):
        return [
            select_fields(row, *KEY_COLUMNS, *HTML_FIELDS)
            for row in self._imported
            if "materials" in row
        ]

    def csv_read_json_source(self):
        return [
            select_fields(row, *KEY_COLUMNS, *JSON_FIELDS)
            for row in self._imported
            if "size_and_fit" in row
        ]

    def photos_decode(self):
        return [
            select_fields(row, *KEY_COLUMNS) | {"photo_pos": pos, "url": url}
            for row in self._imported
            for pos, url in enumerate(row["photos"])
        ]

    def category_overwrite(self):
        overwritten_keys = {
            (file["site"], file["file_name"][:-4])
            for file in self._files
            if file["header"]
        }
        retained = [
            row
            for row in self._table("stored_products")
            if (row["site"], row["category"]) not in overwritten_keys
        ]
        return [
            select_fields(row, *KEY_COLUMNS, *ALL_FIELDS)
            for row in retained + self._imported
        ]

    def chunk_collect(self):
        return [
            {
                "site": site,
                "category": category,
                "chunk": chunk_no,
                "n_records": len(rows),
            }
            | select_fields({"articles": [row["article"] for row in rows]}, "articles")
            for ((site, category), chunk_no), rows in chunks(self._imported).items()
        ]

    def audit_catalog_files(self):
        site_files, site_rows = (
            Counter(row["site"] for row in rows)
            for rows in (self._files, self._imported)
        )
        audits = []
        for file in self._files:
            states = {
                "not_csv": not file["file_name"].endswith(".csv"),
                "empty": not file["content"],
                "bad_header": not file["header"],
                "cut_off": not file["content"].endswith("\n"),
            }
            n_rows = sum(
                len(record) == len(file["header"]) for record in file["records"]
            )
            audits.append(
                select_fields(file, "site", "file_name")
                | {"state": next(filter(states.get, states), "ok")}
                | {"n_rows": n_rows, "n_bad_records": len(file["records"]) - n_rows}
                | {
                    "site_files": site_files[file["site"]],
                    "site_rows": site_rows[file["site"]],
                }
            )
        return audits

    def upsert_article_master(self):
        stored = [
            row | {"seen_at": row["collected_at"]}
            for row in self._table("stored_products")
        ]
        master, batch = (
            {
                key: max(rows, key=itemgetter("seen_at"))
                for key, rows in grouped(
                    products, "site", "article", order=KEY_COLUMNS
                ).items()
            }
            for products in (
                stored,
                [row for row in self._imported if row["article"] is not None],
            )
        )
        merged = {key: row | {"action": "retained"} for key, row in master.items()}
        for key, row in batch.items():
            if key in master and row["seen_at"] <= master[key]["seen_at"]:
                merged[key]["action"] = "stale"
            else:
                merged[key] = row | {
                    "action": "updated" if key in master else "inserted"
                }
        columns = (
            "site",
            "article",
            "action",
            "category",
            "title",
            "subtitle",
            "colours",
            "n_photos",
            "seen_at",
        )
        return [
            select_fields(row | {"n_photos": len(row["photos"])}, *columns)
            for row in merged.values()
        ]

    def card(self, product):
        """Return the images and text lines rendered on a product card."""
        images = self._current("captured_images", "url")
        lines = [
            product.get("title"),
            product.get("subtitle"),
            f"Артикул: {product['article'] or ''}",
        ]
        if self._kind(product) == "json":
            lines += ["Размеры и посадка:", product.get("size_and_fit")]
        else:
            details, materials = (
                product.get(name) or [] for name in ("more_details", "materials")
            )
            lines += ["Больше деталей:", *details, "Материалы:", *materials]
        return [images[url] for url in product["photos"] if url in images], [
            line for line in lines if line
        ]

    def stored_products(self):
        return self._table("stored_products")

    def _documents(self, products, max_rows=None):
        """Build one document row per chunk, with a ``products`` list in place of the rendered HTML."""
        documents = []
        for ((site, category), chunk_no), rows in chunks(
            products, max_rows=max_rows
        ).items():
            image_sizes = [
                len(image["content"]) for row in rows for image in self.card(row)[0]
            ]
            documents.append(
                {"site": site, "category": category, "chunk": chunk_no}
                | {
                    "file_name": f"{site.upper()}-{category}--{chunk_no}.html",
                    "heading": f"{site.upper()} - {category}",
                }
                | {"n_records": len(rows), "first_item_pos": rows[0]["item_pos"]}
                | {
                    "n_images": len(image_sizes),
                    "image_bytes": sum(image_sizes),
                    "products": rows,
                }
            )
        return documents

    def publish_catalog(self):
        return self._documents(self._imported)

    assemble_documents = stream_publish_catalog = publish_catalog

    def collect_and_publish(self):
        return self._documents(self._products)

    def publish_stored_products(self):
        documents = self._documents(self._table("stored_products"))
        return [
            {name: value for name, value in row.items() if name != "products"}
            for row in documents
        ]

    def publish_capped_documents(self):
        return self._documents(self._table("stored_products"), max_rows=20)

    def republish_changed_documents(self):
        rendered_fields = [name for name in ALL_FIELDS if name != "colours"]
        old, new = (
            {
                key: [list(map(row.get, rendered_fields)) for row in rows]
                for key, rows in chunks(products).items()
            }
            for products in (self._table("stored_products"), self._refreshed)
        )
        rows = []
        for key in old.keys() | new.keys():
            ((site, category), chunk_no), before, after = (
                key,
                old.get(key, []),
                new.get(key, []),
            )
            actions = {
                "created": not before,
                "deleted": not after,
                "unchanged": before == after,
            }
            rows.append(
                {"site": site, "category": category, "chunk": chunk_no}
                | {"file_name": f"{site.upper()}-{category}--{chunk_no}.html"}
                | {"action": next(filter(actions.get, actions), "rewritten")}
                | {"old_records": len(before), "new_records": len(after)}
            )
        return rows

    def outline_web_pages(self):
        def extract_category(url):
            return (
                get_nested(
                    re.split("[?#]", (url or "").partition("://")[2])[0].split("/"), 1
                )
                or "--"
            )

        pages = [
            page | {"category": extract_category(page["url"])}
            for page in self._table("pages")
        ]
        return [
            {
                "category": category,
                "chunk": chunk_no,
                "n_records": len(rows),
                "first_page_id": rows[0]["page_id"],
            }
            | {
                "first_title": next(
                    (heading.text for heading in tree(rows[0]["html"]).find("h1")), "--"
                )
            }
            for (category, chunk_no), rows in chunks(
                pages, ["category"], "page_id"
            ).items()
        ]

    @cached_property
    def _answers(self):
        rows = sorted(
            self._table("translation_pages"),
            key=itemgetter("fetched_at", "translation_id"),
        )
        rows = [row | {"translated_text": translation_in(row["html"])} for row in rows]
        return [
            row
            | {"blocked": row["html"] is not None and row["translated_text"] is None}
            for row in rows
        ]

    def extract_translation(self):
        return [
            select_fields(
                row, "translation_id", "source_text", "blocked", "translated_text"
            )
            for row in self._answers
        ]

    def build_translation_table(self):
        key_columns = ("src_lang", "dst_lang", "source_text")
        successes = grouped(
            (row for row in self._answers if row["translated_text"] is not None),
            *key_columns,
        )
        return [
            select_fields(rows[-1], *key_columns, "translated_text", "translation_id")
            for rows in successes.values()
        ]

    def stream_translation_table(self):
        key_columns = ("src_lang", "dst_lang", "source_text")
        translations = {
            itemgetter(*key_columns)(row): row["translated_text"]
            for row in self.build_translation_table()
        }
        return [
            select_fields(rows[0], *key_columns)
            | {"translated_text": translations.get(key), "n_attempts": len(rows)}
            | {"n_blocked": sum(row["blocked"] for row in rows)}
            for key, rows in grouped(self._answers, *key_columns).items()
        ]

    def _russian_attempts(self):
        return Counter(
            row["source_text"]
            for row in grouped(self._answers, "src_lang", "dst_lang")["en", "ru"]
        )

    def translation_backlog(self):
        urls_by_text = defaultdict(list)
        attempts = self._russian_attempts()
        for url, html in self._pages.items():
            fields = extract_page_fields(html)
            for text in (
                fields["title"],
                fields["subtitle"],
                *fields["more_details"],
                *fields["materials"],
            ):
                urls_by_text[text].append(url)
        return [
            {
                "source_text": text,
                "n_uses": len(urls),
                "n_pages": len(set(urls)),
                "n_attempts": attempts[text],
            }
            for text, urls in urls_by_text.items()
            if text not in ("", "--") and text not in self._russian
        ]

    def retranslate_stored_products(self):
        def get_texts(row):
            return [
                row["title"],
                row["subtitle"],
                *(row["more_details"] or []),
                *(row["materials"] or []),
            ]

        pairs = [
            (row, self._translated(row))
            for row in self._table("stored_products")
            if self._kind(row) == "html"
        ]
        return [
            select_fields(new, *KEY_COLUMNS, *ALL_FIELDS[1:5])
            | {"n_changed": sum(a != b for a, b in zip(get_texts(old), get_texts(new)))}
            for old, new in pairs
        ]

    def translation_block_spells(self):
        blocked_periods = []
        for rows in grouped(
            (row for row in self._answers if row["html"] is not None),
            "src_lang",
            "dst_lang",
        ).values():
            runs = [list(run) for _, run in groupby(rows, key=itemgetter("blocked"))]
            blocked_periods += [
                {"first_id": run[0]["translation_id"]}
                | select_fields(run[0], "src_lang", "dst_lang")
                | {
                    "started_at": run[0]["fetched_at"],
                    "ended_at": run[-1]["fetched_at"],
                    "n_requests": len(run),
                }
                | {"n_texts": len({row["source_text"] for row in run})}
                | {"recovered_at": get_nested(runs, run_index + 1, 0, "fetched_at")}
                for run_index, run in enumerate(runs)
                if run[0]["blocked"]
            ]
        return blocked_periods

    def suggest_near_translations(self):
        return [
            {
                "source_text": text,
                "known_text": candidate,
                "distance": distance,
                "translated_text": translation,
            }
            for text in self._russian_attempts()
            if text not in self._russian and len(text) >= 8
            for candidate, translation in self._russian.items()
            if abs(len(text) - len(candidate)) < 5
            and (distance := edit_distance(text.lower(), candidate.lower(), 2)) <= 2
        ]

    def selector_drift(self):
        valid_captures = [
            row
            for row in self._table("captured_pages")
            if row["status"] == 200 and row["html"] is not None
        ]
        daily_captures = grouped(
            (row | {"day": row["fetched_at"].date()} for row in valid_captures),
            "site",
            "day",
            order=["day"],
        )
        report, previous_rates = [], {}
        for (site, day), rows in daily_captures.items():
            pages = [row["html"] for row in rows]
            title_flags = [
                bool(tree(html).find("h1", "main-title"))
                for html in pages
                if tree(html).find(token="product_infos_tabs")
            ]
            rate = sum(title_flags) / len(title_flags) if title_flags else None
            report.append(
                {"site": site, "day": day, "n_pages": len(pages)}
                | {
                    "n_listings": sum(
                        bool(extract_product_links(html)) for html in pages
                    )
                }
                | {
                    "n_galleries": sum(
                        bool(extract_gallery_sources(html)) for html in pages
                    )
                }
                | {
                    "n_product_pages": len(title_flags),
                    "title_rate": rate,
                    "previous_title_rate": previous_rates.get(site),
                }
            )
            previous_rates[site] = rate if title_flags else previous_rates.get(site)
        return report

    def hit_schema_profile(self):
        type_names = {
            str: "string",
            int: "number",
            float: "number",
            bool: "boolean",
            dict: "object",
            list: "array",
        }
        occurrences = defaultdict(list)
        for response in self._table("search_responses"):
            for hit in (
                item
                for item in parse_hits(response["body"]) or []
                if isinstance(item, dict)
            ):
                colour = hit["color"] if isinstance(hit.get("color"), dict) else {}
                for field, value in (
                    hit | {f"color.{key}": value for key, value in colour.items()}
                ).items():
                    occurrences[
                        response["site"], field, type_names.get(type(value), "null")
                    ].append(response["fetched_at"])
        return [
            {
                "site": site,
                "field": field,
                "json_type": json_type,
                "n_hits": len(timestamps),
            }
            | {"first_seen": min(timestamps), "last_seen": max(timestamps)}
            for (site, field, json_type), timestamps in occurrences.items()
        ]

    def _snapshots(self):
        rows = sorted(
            self._table("captured_pages"), key=itemgetter("fetched_at", "page_id")
        )
        return [
            row | {"links": links}
            for row in rows
            if (links := set(filter(None, extract_product_links(row["html"]))))
        ]

    def listing_churn(self):
        return [
            select_fields(current, "page_id", "url", "fetched_at")
            | {
                "n_links": len(current["links"]),
                "previous_page_id": previous and previous["page_id"],
            }
            | {"n_added": previous and len(current["links"] - previous["links"])}
            | {"n_removed": previous and len(previous["links"] - current["links"])}
            for rows in grouped(self._snapshots(), "url").values()
            for previous, current in zip([None, *rows], rows)
        ]

    def _offers(self, target):
        """Return the fetch time and items of each parseable capture of a target, oldest first."""
        if target["kind"] == "html":
            pages = self._history("captured_pages", "page_id", "url")[target["url"]]
            snapshots = (
                (
                    row["fetched_at"],
                    set(extract_product_links(row["html"] or "")) - {None, ""},
                )
                for row in pages
            )
            return [(fetched_at, links) for fetched_at, links in snapshots if links]
        responses = self._history("search_responses", "response_id", "site", "category")
        return [
            (
                row["fetched_at"],
                {extract_hit_fields(hit)["article"] for hit in hits} - {None},
            )
            for row in responses[target["site"], target["category"]]
            if (hits := parse_hits(row["body"])) is not None
        ]

    @cache
    def _history(self, name, id_column, *keys):
        return grouped(self._table(name), *keys, order=["fetched_at", id_column])

    def assortment_history(self):
        periods = []
        for (site, category), target in self._targets.items():
            open_periods, n_periods = {}, Counter()
            for fetched_at, items in self._offers(target):
                for item in open_periods.keys() - items:
                    open_periods.pop(item)["delisted_at"] = fetched_at
                for item in items - open_periods.keys():
                    n_periods[item] += 1
                    open_periods[item] = {
                        "site": site,
                        "category": category,
                        "item": item,
                        "period": n_periods[item],
                    }
                    open_periods[item] |= {
                        "listed_from": fetched_at,
                        "last_seen": fetched_at,
                        "delisted_at": None,
                        "n_snapshots": 0,
                    }
                    periods.append(open_periods[item])
                for period in open_periods.values():
                    period |= {
                        "last_seen": fetched_at,
                        "n_snapshots": period["n_snapshots"] + 1,
                    }
        return periods

    def trace_product_sources(self):
        pages = self._current("captured_pages", "url")
        rows = []
        for product in self._products:
            site = product["site"]
            target = self._targets[product["site"], product["category"]]
            item = target["items"][product["item_pos"]]
            if target["kind"] == "html":
                listing, detail, page = pages[target["url"]], {}, pages[item]
            else:
                listing = self._current("search_responses", "site", "category")[
                    site, product["category"]
                ]
                detail = self._current("detail_responses", "site", "article")[
                    site, product["article"]
                ]
                page = pages[
                    self._addresses(site, item | parse_product(detail["body"]))[
                        product["gallery"] == "fallback"
                    ]
                ]
            oldest_at = min(
                capture["fetched_at"] for capture in (listing, detail, page) if capture
            )
            rows.append(
                select_fields(product, *KEY_COLUMNS, "article")
                | {
                    "listing_id": next(iter(listing.values())),
                    "detail_id": detail.get("detail_id"),
                }
                | {
                    "page_id": page["page_id"],
                    "listed_at": listing["fetched_at"],
                    "oldest_at": oldest_at,
                }
                | {"stale": oldest_at < listing["fetched_at"]}
            )
        return rows

    def deliver_catalog_folder(self):
        """Return the record count and encoded CSV content of each category file."""
        products = grouped(
            self._table("stored_products"), "site", "category", order=["item_pos"]
        )
        files = {}
        for site, category in {*products, *self._targets}:
            fields, buffer = (
                JSON_FIELDS if self._kind({"site": site}) == "json" else HTML_FIELDS
            ), io.StringIO()
            records = [
                select_fields(product, *fields).values()
                for product in products[site, category]
            ]
            csv.writer(buffer, delimiter=";").writerows([fields, *records])
            files[site, category] = len(records), buffer.getvalue().encode()
        return files

    def withdraw_shop(self, site):
        sites_by_url = defaultdict(set)
        sites_by_text = defaultdict(set)
        for row in self._table("stored_products") + self._imported:
            for url in row["photos"]:
                sites_by_url[url].add(row["site"])
        for page in self._table("captured_pages"):
            fields = extract_page_fields(page["html"])
            for img in tree(page["html"]).find("img"):
                sites_by_url[img.attrs.get("src")].add(page["site"])
            for text in {
                fields["title"],
                fields["subtitle"],
                *fields["more_details"],
                *fields["materials"],
            } - {"--"}:
                sites_by_text[text].add(page["site"])
        site_tables = "crawl_targets captured_pages search_responses detail_responses product_index catalog_files"
        audit_rows = []
        for name in [
            *site_tables.split(),
            "stored_products",
            "captured_images",
            "translation_pages",
        ]:
            for row in self._table(name):
                referencing_sites = (
                    sites_by_url[row["url"]]
                    if name == "captured_images"
                    else sites_by_text[row.get("source_text")]
                )
                sites = {row["site"]} if "site" in row else referencing_sites
                decision = {
                    "n_other_sites": len(sites) - 1,
                    "action": "kept" if len(sites) > 1 else "removed",
                }
                audit_rows += [
                    {"table_name": name, "row_key": next(iter(row.values()))} | decision
                ] * (site in sites)
        return audit_rows

    def stream_new_links(self):
        link_rows = (
            row | {"href": href} for row in self._snapshots() for href in row["links"]
        )
        return [
            {
                "site": site,
                "href": href,
                "first_page_id": rows[0]["page_id"],
                "first_seen": rows[0]["fetched_at"],
            }
            | {"listing_url": rows[0]["url"], "last_seen": rows[-1]["fetched_at"]}
            for (site, href), rows in grouped(link_rows, "site", "href").items()
        ]

    def stream_product_pages(self):
        pages = [
            row | extract_page_fields(row["html"])
            for row in self._current("captured_pages", "url").values()
        ]
        columns = ("url", "site", "page_id", "fetched_at", *ALL_FIELDS[:5], "photos")
        return [select_fields(row, *columns) for row in pages if row["article"]]

    def follow_listing_pagination(self):
        rows = []
        for (site, category), target in self._targets.items():
            url, visited = target["url"], []
            while (
                target["kind"] == "html" and url in self._pages and url not in visited
            ):
                visited.append(url)
                url = next(
                    (
                        link.attrs.get("href")
                        for link in tree(self._pages[url]).find("a", "next", "rel")
                    ),
                    None,
                )
            links = [
                (page_no, href)
                for page_no, page in enumerate(visited)
                for href in extract_product_links(self._pages[page])
            ]
            rows += [
                (site, category, position, *link) for position, link in enumerate(links)
            ]
        return [dict(zip((*KEY_COLUMNS, "page_no", "href"), row)) for row in rows]

    def _link_graph(self):
        out_links = {
            url: {link.attrs.get("href") for link in tree(html).find("a")}
            for url, html in self._pages.items()
        }
        return {
            url: (hrefs & out_links.keys()) - {url} for url, hrefs in out_links.items()
        }

    def crawl_depth(self):
        graph, visited = self._link_graph(), {}
        roots = {
            target["url"]
            for target in self._targets.values()
            if target["kind"] == "html"
        } & graph.keys()
        queue = [(root, 0, root) for root in sorted(roots)]
        for url, depth, root in queue:
            if url not in visited:
                visited[url] = {"depth": depth, "root_url": root}
                queue += [(dst_url, depth + 1, root) for dst_url in graph[url]]
        return [
            {"url": url} | select_fields(visited.get(url, {}), "depth", "root_url")
            for url in graph
        ]

    def page_link_rank(self):
        graph = self._link_graph()
        scores = {url: 1 / len(graph) for url in graph}
        for _ in range(20):
            dangling_mass = sum(scores[url] for url in graph if not graph[url])
            contributions = {url: dangling_mass / len(graph) for url in graph}
            for url, links in graph.items():
                for dst_url in links:
                    contributions[dst_url] += scores[url] / len(links)
            scores = {
                url: 0.15 / len(graph) + 0.85 * contributions[url] for url in graph
            }
        in_degree = Counter(dst_url for links in graph.values() for dst_url in links)
        return [
            {
                "url": url,
                "in_links": in_degree[url],
                "out_links": len(graph[url]),
                "score": scores[url],
            }
            for url in graph
        ]

    def product_identity_groups(self):
        products = self._table("stored_products")
        rows_by_photo = grouped(
            (
                row | {"url": url}
                for row in products
                for url in set(row["photos"]) - {None}
            ),
            "url",
        )
        rows_by_article = grouped(
            (row for row in products if re.search("[0-9]", row["article"])),
            "site",
            "article",
        )
        groups = {row["row_id"]: {row["row_id"]: row["site"]} for row in products}
        for rows in [
            *rows_by_article.values(),
            *(rows for rows in rows_by_photo.values() if len(rows) <= 20),
        ]:
            merged = {
                member_id: site
                for row in rows
                for member_id, site in groups[row["row_id"]].items()
            }
            groups |= dict.fromkeys(merged, merged)
        return [
            {
                "row_id": row_id,
                "group_id": min(group),
                "group_size": len(group),
                "n_sites": len(set(group.values())),
            }
            for row_id, group in groups.items()
        ]
