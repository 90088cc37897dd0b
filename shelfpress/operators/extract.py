"""The one step that reads HTML: a table of pages in, small typed columns out.

Tasks only locate things on a page. Defaults, patterns and list rules are applied afterwards as native
column expressions, and the markup itself never leaves this step.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from html.entities import html5
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from shelfpress.functions.html_page import Element, Page, start_tag_pattern
from shelfpress.session import limit_arrow_batch_size
from shelfpress.settings import Selector

_STRING_ARRAY_TYPE = ArrayType(StringType())
_NODE_TYPE = StructType().add("is_element", BooleanType()).add("text", StringType())
_TAB_BODY_TYPE = (
    StructType().add("tag", StringType()).add("nodes", ArrayType(_NODE_TYPE))
)
# As Python objects, the answers take several times the room of their pages, and some even for an empty page.
_SLICE_BYTES = 1 << 18
_SLICE_PAGES = 1024


@dataclass(frozen=True)
class Field:
    """Something to read off every page, and the column type of the answer.

    ``start_tags`` is set if the answer depends on nothing but the start tags that this selector matches.
    """

    data_type: DataType
    read: Callable[[Page], Any]
    start_tags: Selector | None = None


def extract_fields(
    pages: DataFrame, item_signs: Sequence[str] = (), **fields: Field
) -> DataFrame:
    """Replace the ``html`` column by one column per field. Null markup reads as an empty page.

    All fields share one reading of a page. Pages arrive in small batches (see ``use_small_batches``) and are answered
    in smaller slices, so a task's memory does not grow with its partition. Equal pages within a slice are read once. If
    the fields ask only about start tags, a native expression finds those first and the rest never reaches Python.
    Given ``item_signs``, a page whose list items show none of them may read as an empty one (see ``Page``).
    """
    limit_arrow_batch_size(pages.sparkSession)
    kept = pages.drop("html").schema
    schema = StructType(
        [*kept, *(StructField(name, field.data_type) for name, field in fields.items())]
    )
    arrow_types = [to_arrow_type(field.data_type) for field in fields.values()]
    readers = [field.read for field in fields.values()]
    selectors = [field.start_tags for field in fields.values()]
    only_tags = all(selectors)

    def read_page(markup: pa.Scalar) -> list:
        page = Page(
            markup.as_py().decode("utf-8", "replace"),
            start_tags=only_tags,
            item_signs=item_signs,
        )
        return [read(page) for read in readers]

    def read_slice(some: pa.RecordBatch) -> pa.RecordBatch:
        markup = some.column("html").dictionary_encode()
        answers = [read_page(distinct) for distinct in markup.dictionary]
        columns = [
            pa.array([answer[place] for answer in answers], arrow_type).take(
                markup.indices
            )
            for place, arrow_type in enumerate(arrow_types)
        ]
        return pa.RecordBatch.from_arrays(
            [*some.columns[:-1], *columns], names=schema.names
        )

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(read_slice, _slice_batch(batch))
            # Arrow's allocator would otherwise hold on to every size of buffer that it has ever needed.
            pa.default_memory_pool().release_unused()

    html = F.coalesce("html", F.lit(""))
    if only_tags:
        html = candidate_tags(html, selectors)
    # Bytes, so that a page in a broken encoding cannot fail its task.
    return pages.select(*kept.names, html.cast("binary").alias("html")).mapInArrow(
        read_batches, schema
    )


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive runs of whole pages. A run ends with the page that fills it."""
    start, n_bytes = 0, 0
    for stop, size in enumerate(pc.binary_length(batch.column("html")).to_pylist(), 1):
        n_bytes += size
        if (
            n_bytes >= _SLICE_BYTES
            or stop - start == _SLICE_PAGES
            or stop == len(batch)
        ):
            yield batch[start:stop]
            start, n_bytes = stop, 0


def candidate_tags(html: Column, selectors: Sequence[Selector]) -> Column:
    """A page reduced to the start tags that may match one of the selectors."""
    tags = F.regexp_extract_all(
        html, F.lit(start_tag_pattern({each.tag for each in selectors})), 1
    )
    if not all(each.value for each in selectors):
        return F.array_join(tags, "")
    candidates = F.filter(tags, lambda tag: may_match(tag, *selectors))
    return F.when(may_match(html, *selectors), F.array_join(candidates, "")).otherwise(
        ""
    )


def may_match(html: Column, *selectors: Selector) -> Column:
    """False only for markup that cannot hold a match, which then need be neither shuffled nor read.

    A match requires a selector's value in the markup, either as it is or spelt with entities.
    """
    values = "".join(selector.value for selector in selectors)
    codes = sorted(set(map(ord, values)))
    decimal = "|".join(map(str, codes))
    hexadecimal = "|".join(f"{code:x}" for code in codes)
    spellings = [f"#0*(?:{decimal})(?![0-9])", f"#x0*(?:{hexadecimal})(?![0-9a-f])"]
    spellings += [name for name, text in html5.items() if text in values]
    literal = reduce(
        operator.or_, (html.contains(selector.value) for selector in selectors)
    )
    return literal | html.rlike(f"&(?i:{'|'.join(spellings)})")


def has_match(selector: Selector) -> Field:
    """Whether any element matches."""
    return Field(BooleanType(), lambda page: any(page.select(selector)), selector)


def attributes(selector: Selector, name: str) -> Field:
    """One attribute of every match that the page spells out, in order; null where an element lacks it."""

    def read(page: Page) -> list[str | None]:
        return [each.get(name) for each in page.select(selector) if not each.n_copies]

    return Field(_STRING_ARRAY_TYPE, read, selector)


def first_text(selector: Selector) -> Field:
    """All the text within the first match; null without a match."""
    return Field(
        StringType(),
        lambda page: next((each.text() for each in page.select(selector)), None),
    )


def first_child_text(selector: Selector) -> Field:
    """All the text within the first child element of the first match."""

    def read(page: Page) -> str | None:
        parent = next(page.select(selector), None)
        child = parent and _nth_child(parent, 1)
        return child and child.text()

    return Field(StringType(), read)


def sole_texts(selector: Selector) -> Field:
    """Each text that is all that some match holds, directly or through a chain of only children.

    A text within many nested matches is given once, so the answer is never larger than the page.
    """

    def read(page: Page) -> list[str]:
        texts, passed = [], set()
        for node in page.select(selector):
            while (
                isinstance(node, Element)
                and len(node.nodes) == 1
                and node not in passed
            ):
                passed.add(node)
                node = node.nodes[0]
            if isinstance(node, str):
                texts.append(node)
        return texts

    return Field(_STRING_ARRAY_TYPE, read)


def tab_body(tabs: Selector, number: int) -> Field:
    """The tag and the child nodes of a tab's body; null if the page has no such tab.

    Tabs are the ``li`` children of the container, counted from 1. A tab's second child is its ``div`` panel,
    and the panel's first child is the body.
    """

    def read(page: Page) -> tuple | None:
        found = (_nth_child(container, number, "li") for container in page.select(tabs))
        panels = (_nth_child(tab, 2, "div") for tab in found if tab)
        bodies = {_nth_child(panel, 1) for panel in panels if panel} - {None}
        if not bodies:
            return None
        # Containers may be nested, so the first container need not hold the first body.
        body = (
            next(each for each in page.select(Selector(None)) if each in bodies)
            if len(bodies) > 1
            else bodies.pop()
        )
        nodes = [
            (True, each.text()) if isinstance(each, Element) else (False, each or "")
            for each in body.nodes
        ]
        return body.tag, nodes

    return Field(_TAB_BODY_TYPE, read)


def _nth_child(parent: Element, number: int, tag: str | None = None) -> Element | None:
    children = parent.children()
    if len(children) >= number and tag in (None, children[number - 1].tag):
        return children[number - 1]
    return None
