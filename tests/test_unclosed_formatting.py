"""Check that pages with many unclosed and misnested tags are fully parsed in linear time and memory.

All pages are synthetic.
"""

from __future__ import annotations

import random
import sys
import tracemalloc
from itertools import count

import pytest

from shelfpress.functions.html_page import Element, Page, _OpenElements
from shelfpress.operators import extract as X
from shelfpress.plans import collect_steps, pages
from shelfpress.plans.collect import collect_html_catalog
from shelfpress.session import run_concurrently
from shelfpress.settings import MarkupConfig, Selector
from shelfpress.streaming.pages import stream_product_pages
from tests.brute_force import sole_text
from tests.builders import listing, tabs
from tests.plain_tree import ReferenceTreeBuilder

ARTICLE = "Ref. AAA-BBB-001/XYZ 1"


def repeat_template(template: str, n: int) -> str:
    return "".join(template.format(i) for i in range(n))


PATHOLOGICAL_MARKUP = {
    "reopened in every block": lambda n: repeat_template("<p><font size={0}>x", n),
    "never ended": lambda n: repeat_template("<b id={0}>", n),
    "ended by other tags": lambda n: repeat_template("<b id={0}>", n) + "x</i>" * n,
    "ended under later ones": lambda n: "<p>"
    + repeat_template("<b id={0}>", n)
    + repeat_template("<i id={0}>", n)
    + "<p>x</b>" * n,
    "ended under deep blocks": lambda n: repeat_template("<b id={0}>", n)
    + "<div>" * n
    + "</b>" * n,
    "ended past others": lambda n: repeat_template("<b id={0}>", n)
    + repeat_template("<i id={0}><div>", n)
    + "</b>" * n,
    "ended under spans": lambda n: repeat_template("<b id={0}>", n)
    + "<span>" * n
    + "<div>"
    + "</b>" * n,
    "ended in a table": lambda n: repeat_template("<b id={0}>", n)
    + "<table>"
    + "x</b>" * n,
    "pushed out by twins": lambda n: repeat_template("<p><b id={0}>", n) * 4,
    "links in links": lambda n: repeat_template("<a href={0}><i id={0}><div>", n),
    "long attributes copied": lambda n: f"<p><b class='&amp;{' x' * n} product_infos_tabs'>"
    + "<p>x" * n,
    "one text in all items": lambda n: "<li><ul>" * n + "x" * n,
    "tabs in tabs": lambda n: "<ul class=product_infos_tabs><li><hr><div>x" * n,
}


def read_all_fields(markup: str) -> Page:
    page, config = Page(markup), MarkupConfig()
    fields = [
        X.first_text(config.title),
        X.first_child_text(config.subtitle),
        X.sole_texts(Selector("li")),
    ]
    for field in [
        *fields,
        X.tab_body(config.tabs, 1),
        X.attributes(Selector("a"), "href"),
    ]:
        field.read(page)
    return page


def count_executed_lines(markup: str) -> int:
    """Count the Python lines executed to read a page. Unlike wall-clock time, this is machine-independent."""
    counter, previous_trace = count(), sys.gettrace()

    def trace(*_):
        next(counter)
        return trace

    sys.settrace(trace)
    try:
        read_all_fields(markup)
    finally:
        sys.settrace(previous_trace)
    return next(counter)


@pytest.mark.parametrize("kind", PATHOLOGICAL_MARKUP)
def test_time_and_memory_scale_linearly_with_page_size(kind):
    markup = PATHOLOGICAL_MARKUP[kind](1200)
    assert count_executed_lines(markup) <= 4.5 * count_executed_lines(
        PATHOLOGICAL_MARKUP[kind](300)
    )
    tracemalloc.start()
    page = read_all_fields(markup)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(list(page.select(Selector(None)))) <= len(
        markup
    ) and peak_bytes <= 200 * len(markup)


@pytest.mark.parametrize("kind", PATHOLOGICAL_MARKUP)
def test_open_element_shifts_are_bounded_by_page_size(kind, monkeypatch):
    """A pop from the middle of the stack counts as one Python line but shifts every element above it."""
    shift_counts, original_pop = [], _OpenElements.pop

    def counting_pop(open_elements, index=-1):
        shift_counts.append(~index % len(open_elements.stack))
        return original_pop(open_elements, index)

    monkeypatch.setattr(_OpenElements, "pop", counting_pop)
    Page(markup := PATHOLOGICAL_MARKUP[kind](600))
    assert sum(shift_counts) <= len(markup)


def assert_same_nodes(nodes, reference_nodes, markup):
    for node, reference in zip(nodes, reference_nodes, strict=True):
        if not isinstance(node, Element):
            assert node == reference.data, markup
            continue
        for _ in range(node.n_copies - 1):
            (reference,) = reference.nodes
        assert (node.tag, node.get("class") or "") == (
            reference.tag,
            reference.attrs.get("class", ""),
        ), markup
        assert_same_nodes(node.nodes, reference.nodes, markup)


@pytest.mark.parametrize(
    "names",
    [
        "b b i p div",
        "a b i font p div li ul span",
        "a b i p div span table tr td object",
    ],
)
def test_collapsed_nested_elements_expand_to_reference_tree(names):
    rng = random.Random(1)
    item_selector = Selector("li")
    for _ in range(1500):
        templates = rng.choices(
            ["<{}>", "<{} class=j>", "<{} class=k>", "</{}>"], k=rng.randrange(90)
        )
        markup = "".join(
            template.format(rng.choice(names.split())) + rng.choice(["", "x", "y"])
            for template in templates
        )
        page = Page(f"<main>{markup}")
        reference_root = ReferenceTreeBuilder(markup).root
        assert_same_nodes(
            next(page.select(Selector("main"))).nodes, reference_root.nodes, markup
        )
        assert set(X.sole_texts(item_selector).read(page)) == set(
            map(sole_text, reference_root.find("li"))
        ) - {""}


def test_reopened_element_is_selectable_by_attributes():
    page = Page("<p><i><u><b class=product_infos_tabs></p> <li><hr><div><ul><li>Wool")
    assert X.tab_body(MarkupConfig().tabs, 1).read(page) == ("ul", [(True, "Wool")])


@pytest.mark.parametrize(
    ("caption", "children", "body"),
    [("span", ["b"], None), ("p", ["p", "div"], ("ul", []))],
)
def test_formatting_reopens_around_tab_only_if_caption_is_inline(
    caption, children, body
):
    markup = f"<p><b></p><ul class=product_infos_tabs><li><{caption}>Tab</{caption}><div><ul>"
    assert [
        child.tag for child in ReferenceTreeBuilder(markup).root.find("li")[0].children
    ] == children
    assert X.tab_body(MarkupConfig().tabs, 1).read(Page(markup)) == body


N = 4000
TITLE, SUBTITLE, PARAGRAPH = (repeat_template(prefix + "{0} ", N) for prefix in "tsp")
DETAILS, MATERIALS = ([f"{prefix}{i}" for i in range(N)] for prefix in "dm")


def build_pathological_page(trailing_items: str, materials: str) -> str:
    """Build a product page where every word of every field opens its own unclosed formatting tag."""
    return f"<h1 class=main-title>{repeat_template('<font size=t{0}>t{0} ', N)}</h1>" f"<div id=product-description-short><p>{repeat_template('<b id=s{0}>s{0} ', N)}<p>second</div>" + tabs(
        f"<ul>{repeat_template('<li><i id=d{0}>d{0}', N)}{trailing_items}</ul>",
        materials,
    ).replace(
        "span>", "p>"
    )


@pytest.fixture
def hostile_crawl(crawl):
    listed_html = build_pathological_page(
        f"<li>{ARTICLE}<li>end", f"<ul>{repeat_template('<li><u id=m{0}>m{0}', N)}</ul>"
    )
    assert len(listed_html) > 300_000
    crawl.page("listed", listed_html + repeat_template("<p><font size={0}>x", N))
    crawl.page(
        "unlabelled",
        build_pathological_page(
            "<li>SKU 7<li>end", f"<p>{repeat_template('<em id=p{0}>p{0} ', N)}</p>"
        ),
    )
    crawl.page("bare", repeat_template("<p><font size={0}>x", 16_000))
    crawl.page(
        "coats",
        repeat_template("<p><s id={0}>x", N)
        + listing("listed", "unlabelled", "bare", "gone"),
    )
    crawl.target("alpha", "coats", "coats")
    for item in DETAILS:
        crawl.translation(item, f"<p><b id=1>{item.upper()}")
    return crawl.write()


def test_every_link_to_pathological_page_yields_product_or_reject(spark, hostile_crawl):
    product, *rejects = sorted(collect_html_catalog(spark, hostile_crawl).collect())
    assert [reject.reason for reject in rejects] == [
        "article_missing",
        "article_missing",
        "page_missing",
    ]
    assert product[3:8] == (
        ARTICLE,
        TITLE,
        SUBTITLE,
        ",,,".join(DETAILS).upper(),
        ",,,".join(MATERIALS),
    )


def test_pathological_page_fields_are_not_truncated(spark, hostile_crawl):
    details = ",,,".join(DETAILS)
    materials = ",,,".join(MATERIALS)
    expected = {
        (collect_steps.extract_title, "title"): [TITLE, TITLE],
        (collect_steps.extract_subtitle, "subtitle"): [SUBTITLE, SUBTITLE],
        (collect_steps.extract_details, "more_details"): [details, details],
        (collect_steps.extract_materials, "materials"): [materials, PARAGRAPH],
        (collect_steps.extract_article, "article"): [ARTICLE, None],
        (collect_steps.article_fallback, "article"): [ARTICLE, "SKU 7"],
        (pages.recover_missing_articles, "article"): [None, "SKU 7"],
        (stream_product_pages, "materials"): [materials, None],
    }

    def collect_column(job, column):
        values_by_url = dict(job(spark, hostile_crawl).select("url", column).collect())
        return [values_by_url.get(url) for url in ("listed", "unlabelled")]

    assert run_concurrently(
        spark, *(lambda args=args: collect_column(*args) for args in expected)
    ) == list(expected.values())
