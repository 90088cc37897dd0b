"""Synthetic edge-case rows for every rule. The malformed markup, JSON and CSV are intentional."""

from __future__ import annotations

from tests.builders import (
    HTML_HEADER,
    JSON_HEADER,
    CrawlBuilder,
    at,
    build_detail_body,
    gallery,
    hit,
    listing,
    png,
    product_page,
    build_search_body,
    tabs,
)

# Site for the JSON inputs that DuckDB parses more leniently than the standard allows.
STRICT_JSON_SITE = "gamma"
EDGE_CASE_CATEGORIES = [
    "007",
    "a/../b",
    "50% + more: [x]=é",
    "д" * 200,
    " ",
    "_hidden",
    "__HIVE_DEFAULT_PARTITION__",
]

PRODUCT_PAGES = [
    product_page(
        "Coat",
        "Ref. AAA-BBB-001/XYZ 1",
        "a.png",
        "missing.png",
        "a.png",
        "it's, odd.png",
    ),
    product_page("A &amp; <b>B</b> &lt;script&gt;", "R&eacute;f. 7", "evil.png"),
    product_page("", "AAA-BBB-CCC/DDD "),
    product_page("--", "SKU 9"),
    product_page('#1; "quoted"\nline', "Refined leather"),
    product_page("No source", "Ref. 8") + '<img itemprop="image" data-src="x">',
    "<H1 CLASS=main-title>Loud</H1><IMG SRC='u.png' ITEMPROP='image'/><UL><LI>one<LI><B>Ref. 9</B></UL>",
    '<div id="product-description-short">bare <!-- c --><p> first <p>second</div><li>Ref. <b>X</b></li>',
    '<div id="product-description-short">bare</div><li>Ref\n</li><li>Ref\u2028</li>',
    '<script>"<li>Ref. 0</li>"</script><!-- <li>Ref. 0</li> --><h1 class="main-title-v2">no</h1>',
    tabs(
        "<ul><li>a</li><li>b,,,c</li><li>d</li><li>Ref. 1</li></ul>",
        "<p>Wool <i>and</i> silk</p>",
    ),
    tabs("<ul></ul>", "<ul></ul>"),
    tabs(
        "<ul><li>see <i>AAA-BBB-CCC/DDD E1</i> here</li>\n</ul>", "<ol><li>x</li></ol>"
    ),
    tabs("<ul><li>no code</li><li>x</li></ul>"),
    tabs("<ul><li>a</li>\n<!-- note --></ul>"),
    tabs("<p>not a list</p>") + "<li>Ref. 2",
    '<table><tr><td class="product_infos_tabs"></td></tr></table>',
    "",
]

SEARCH_BODIES = [
    build_search_body(),
    build_search_body(hit("S1")) + " trailing",
    build_search_body(hit("S1")) + "]",
    build_search_body(hit("S1"))[:-3],
    '{"results": {"hits": [{}]}}',
    '{"results": [{"hits": "[1]"}]}',
    '{"results": ["{\\"hits\\": [1]}"]}',
    '{"results": [{"hits": [{}]}, 5, {"hits": [{}, {}]}]}',
    '[{"results": [{"hits": [{}]}]}]',
    "{'results': [{'hits': [{}]}]}",
    "null",
    "",
]

STRICT_SEARCH_BODIES = [
    '{"results": [{"hits": [{"style_ref": "a", "style_ref": 1, "color": {"code": "x", "code": "y"}}]}]}',
    '{"results": [{"hits": [{},]}]}',
    '{"results": [{"hits": [{"title": NaN}]}]}',
]


def add_edge_case_rows(crawl: CrawlBuilder) -> None:
    for site, kind in (("alpha", "html"), ("beta", "json"), (STRICT_JSON_SITE, "json")):
        crawl.shop(site, kind)
    for add_rows in (
        _add_html_shop,
        _add_pagination_links,
        _add_json_shop,
        _add_index_records,
        _add_translations,
        _add_images,
        _files,
        _stored,
        _add_web_pages,
    ):
        add_rows(crawl)
    _add_relative_links(crawl)


def _add_html_shop(crawl: CrawlBuilder) -> None:
    urls = [f"p{i}" for i in range(len(PRODUCT_PAGES))]
    for url, html in zip(urls, PRODUCT_PAGES):
        crawl.page(url, html)
    crawl.page("p0", product_page("Older, but logged later", "Ref. 0"), at(-5))
    crawl.page("p0", None, at(5), status=None)
    crawl.page("p1", product_page("Same instant", "Ref. 1", "evil.png"), status=500)
    crawl.repeat_last("captured_pages")

    edge_case_links = "<a class='product-thumbnail'>none</a><A CLASS=\"x product&#45;thumbnail\" HREF=p&#48;>spelt</A>"
    crawl.page(
        "https://alpha.example/en/7-linen/hats",
        listing(*urls, "p0", "", " p0", "gone") + edge_case_links,
    )
    crawl.target("alpha", None, "https://alpha.example/en/7-linen/hats")
    crawl.target("alpha", "7-lin", "entered twice")
    crawl.target("alpha", None, "https://alpha.example/fr/1")
    crawl.target("alpha", "", "https://alpha.example/en/2")
    crawl.target("ghost", "coats", "https://ghost.example/en/3")
    crawl.target("alpha", "never fetched", "nowhere")
    crawl.target("alpha", "sold out", "emptied")
    crawl.page("emptied", listing("p0", "p2"), at(-90))
    crawl.page("emptied", listing("p2", "p3", "p3"), at(-60, microseconds=1))
    crawl.page("emptied", "<p>Sold out</p>", at(-30, microseconds=1), status=429)
    crawl.page("shared", listing("p0", "p4"))
    for category in EDGE_CASE_CATEGORIES:
        crawl.target("alpha", category, "shared")


def _add_pagination_links(crawl: CrawlBuilder) -> None:
    """Add a long pagination chain with two entry points and a cycle back to a middle page."""
    for i in range(11):
        product_urls = [f"p{i % 3}"] * (i % 3)
        crawl.page(
            f"chain{i}",
            listing(*product_urls, next_url=f"chain{i + 1 if i < 10 else 4}"),
        )
    crawl.target("alpha", "chain", "chain0")
    crawl.target("alpha", "chain middle", "chain6")


def _add_relative_links(crawl: CrawlBuilder) -> None:
    hrefs = (
        "/p/1",
        "../../p/1",
        " //alpha.example/p/1\n",
        "/p/1#size",
        "?page=2",
        "#top",
        " ",
        "mailto:shop",
    )
    crawl.page("https://alpha.example/en/sale/all?page=1", listing(*hrefs))
    crawl.page("https://alpha.example/p/1", product_page("Coat", "Ref. 1"))
    crawl.target("alpha", "relative", "https://alpha.example/en/sale/all?page=1")


def _add_json_shop(crawl: CrawlBuilder) -> None:
    hits = [
        *(hit(f"S{i}") for i in range(1, 11)),
        hit("S1", title=None, subtitle={"z": [1.0, "é\"'"], "a": None}),
        hit("S3", url="/p/1", code="own", sizeAndFit="from the hit"),
        hit("S1", color='{"code": "C1"}'),
        hit("S1", color={"code": 120}, title=True, subtitle=1.50),
        hit("S1", color={"code": None, "group": None}, Title="'upper'"),
        None,
        '{"style_ref": "S1", "color": {"code": "C1"}}',
        [hit("S1")],
    ]
    crawl.target(
        "beta", "bags", namespaces=["bags", "bags", None, "gifts"], hit_limit=3
    )
    crawl.search(
        "beta",
        "bags",
        build_search_body(hit("S2"), None, hit("S1"), hit("S99")),
        at(-40),
    )
    crawl.search("beta", "bags", build_search_body(*hits))
    crawl.repeat_last("search_responses")
    crawl.search("beta", "bags", None, at(9))
    for site, bodies in (
        ("beta", SEARCH_BODIES),
        (STRICT_JSON_SITE, STRICT_SEARCH_BODIES),
    ):
        for i, body in enumerate(bodies):
            crawl.target(site, f"body {i}", namespaces=["gifts"], hit_limit=i - 1)
            crawl.search(site, f"body {i}", build_search_body(hit("S1")), at(-30))
            crawl.search(site, f"body {i}", body)

    size_text = "a<br />b<br>\nПодробную информацию см. в <br />размерной сетке. "
    details = {
        "S1": build_detail_body(code="one", url="/p/1", sizeAndFit=size_text),
        "S2": build_detail_body(
            code="two", url="/p/bare", sizeAndFit=12, title=None, color={"code": "X"}
        ),
        "S3": build_detail_body(sizeAndFit=None),
        "S4": build_detail_body(code="four", url="/p/absent"),
        "S5": build_detail_body(code=5, url="/p/bare", sizeAndFit="12"),
        "S6": build_detail_body(code="two", url="/p/broken"),
        "S7": '{"data": {"product": "{}"}}',
        "S8": build_detail_body(code="x", url="/p/1") + "}",
        "S9": "null",
    }
    for style, body in details.items():
        crawl.detail("beta", f"{style}_C1", body, at(30, microseconds=style == "S2"))
    for minutes, code in (
        (-9, "one"),
        (-8, "uno"),
        (-8, "one"),
        (-7, "one"),
        (-6, None),
    ):
        crawl.detail("beta", "S1_C1", build_detail_body(code=code), at(minutes))
    crawl.repeat_last("detail_responses")
    crawl.detail("ghost", "S1_C1", details["S1"])
    pages = {
        "p/1": gallery("a.png", "x&amp;y"),
        "p/bare": "",
        "two": gallery("b.png"),
        "p/broken": "<img alt=aria_openGallery>",
    }
    for path, html in pages.items():
        crawl.page(f"https://beta.example/{path}", html, site="beta")


def _add_index_records(crawl: CrawlBuilder) -> None:
    variants = '[{"sku": 7, "ean": "4006381333931", "size": ["S"]}, null, "{}", {"ean": "4006381333931\\n"}, {}]'
    crawl.record("beta", 2, ["bags", "gifts", "gifts"], variants=variants)
    crawl.record(
        "beta",
        2,
        ["bags"],
        colour=("C2", " Red "),
        title="Lead",
        variants='{"sku": "no list"}',
    )
    crawl.record("beta", -1, ["gifts"], "S2", ("C1", None), variants="[{}")
    crawl.record("beta", 3, ["gifts"], None, None, variants='[{"ean": 4006381333931}]')
    for namespaces in (None, [], [None], ["Bags"], ["bags"]):
        crawl.record("beta", 9, namespaces, colour=("C3", " "))


def _add_translations(crawl: CrawlBuilder) -> None:
    for text, translation in (
        ("Coat", "Пальто"),
        ("Пальто", "twice"),
        ("--", "never"),
        ("", "пусто"),
        ("Lined", ""),
    ):
        crawl.translation(text, translation)
    crawl.translation("Coat", None, at(1))
    crawl.repeat_last("translation_pages")
    crawl.translation("Coat", "older", at(-1))
    crawl.translation("Wool", "Вълна", target="bg")
    crawl.translation("abcdef", "short")
    crawl.translation("Two 😀 pockets", "a &amp; <b>b</b>")
    for text in (
        "abcdefgh",
        "two 😀 POCKETS",
        "Two pockets",
        "xTwo 😀 pocketsx",
        "Two 😀 packages",
    ):
        crawl.translation(text, None, at(2))


def _add_images(crawl: CrawlBuilder) -> None:
    frame_header = bytes.fromhex("FFC2 000B 08 0010 0020 01 011100")
    comment_with_frame_header = bytes.fromhex("FFFE000F") + frame_header.replace(
        b"\x10", b"\x77"
    )
    crawl.image("a.png", png(3, 2))
    crawl.repeat_last("captured_images")
    crawl.image("a.png", png(9, 9), when=at(-1))
    crawl.image("a.png", None, when=at(1))
    crawl.image("b.png", png(3, 2), mime=None)
    crawl.image("evil.png", b"", mime='x"><script>')
    crawl.image("empty.png", b"")
    crawl.image("cut.png", png(3, 2)[:22], mime="IMAGE/PNG")
    crawl.image(
        "late-frame.jpg",
        b"\xff\xd8" + comment_with_frame_header + b"\xff" + frame_header,
        mime="image/jpeg",
    )
    crawl.image("cut.jpg", b"\xff\xd8" + frame_header[:8])


def _files(crawl: CrawlBuilder) -> None:
    records = [
        "007; padded ;\"a;b \"\"c\"\"\r\nd\";x,,,,y,,,;;-;['a.png', '', 'evil.png']",
        "",
        'too;few;"fields"',
        ';no article;5" heel;"quoted" then bare;"";;[]',
        "lone\rreturn;;;;;;",
        "1;2;3;4;5;6;7;8",
        "last;;;;;;\"['a.png'\nnever closed",
    ]
    crawl.file(
        "alpha", "mixed.csv.csv", "\ufeff" + "\r\n".join([HTML_HEADER, *records])
    )
    crawl.file(
        "alpha", "other layout.csv", f"{JSON_HEADER}\nA1;newer;s;big;red;[]\n", at(1)
    )
    crawl.file("ghost", ".csv", f"{JSON_HEADER}\n" + "G;t;s;z;red;['b.png']\n" * 151)
    rejected_files = {
        "a.CSV": HTML_HEADER,
        "empty.csv": "",
        "blank first.csv": f"\n{HTML_HEADER}\n",
        "mark.csv": "\ufeff",
    }
    for name, content in {
        **rejected_files,
        "header.csv": HTML_HEADER,
        "wide.csv": f"{JSON_HEADER};x\n",
    }.items():
        crawl.file("beta", name, content)


def _stored(crawl: CrawlBuilder) -> None:
    materials = ["87,5%Шёлк 12.5 %  wool", None, "1.2.3% x, 5% 6% y", "5\xa0% no"]
    crawl.stored(
        "alpha",
        "7-lin",
        4,
        "A1",
        ["a.png", None, "a.png"],
        title="Coat",
        materials=materials,
    )
    crawl.stored(
        "alpha",
        "7-lin",
        2**40,
        "A1",
        ["evil.png"],
        subtitle="<i>'&\"",
        more_details=[None, "--", ""],
    )
    crawl.stored(
        "alpha",
        "sold out",
        0,
        "A1",
        [None],
        title=" \t",
        more_details=[],
        materials=[None],
    )
    crawl.stored(
        "alpha",
        "never fetched",
        -3,
        "#Ref. xAAAA-BBB-CCC-DDD/EEEx F",
        title="cr\rlf\r\n",
        colours="",
    )
    crawl.stored("ghost", "", 0, "", title='"', more_details=["--"])
    for i, category in enumerate(EDGE_CASE_CATEGORIES):
        crawl.stored(
            "beta",
            category,
            i,
            "S1_C1",
            size_and_fit="1x2x3x4,5 мм and 7 × 8cm",
            title=f"\\{i}",
        )
    for i in range(150):
        crawl.stored("beta", "chain", i * 7, f"link {'x' * i}", [f"c{i}", f"c{i + 1}"])
    for size in (5, 9, 16, 20, 64, 90):
        words = [f"w{size}n{i}" for i in range(size + size // 4 + 1)]
        offers = zip(
            ("alpha", "alpha", "beta", "beta", "ghost"),
            [words[:size]] * 2 + [words[:-1], words, words[1:]],
        )
        for offset, (site, title_words) in enumerate(offers):
            crawl.stored(
                site,
                "wordy",
                size * 10 + offset,
                "Refined trim",
                title=" ".join(title_words),
            )


def _add_web_pages(crawl: CrawlBuilder) -> None:
    urls_without_segment = (
        None,
        "no scheme/a",
        "https://h",
        "https://h?x=/a",
        "https://h//a",
        "a://b?c://d/e",
    )
    for url in (*urls_without_segment, "https://h/Odd%20#/b"):
        crawl.add("pages", url, "<h1> A &amp; <i>B</i></h1>" if url else None)
