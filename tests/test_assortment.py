"""Test when product availability periods start and end in the assortment history."""

from __future__ import annotations

from shelfpress.plans.history import assortment_history
from tests.builders import at, hit, listing, build_search_body
from tests.helpers import collect_rows


def test_empty_search_ends_period_but_unparseable_capture_does_not(scattered, crawl):
    for category in ("coats", "same page"):
        crawl.target("alpha", category, "list")
    for minute, html in (
        (3, listing("a")),
        (0, listing("a", "a", "")),
        (1, listing()),
        (1, None),
        (2, listing("b")),
    ):
        crawl.page("list", html, at(minute))
        crawl.repeat_last("captured_pages")
    crawl.target("beta", "bags")
    body_with_hits = build_search_body(hit("S"), hit("S"), None)
    for minute, body in (
        (0, body_with_hits),
        (1, "{"),
        (2, body_with_hits),
        (2, build_search_body()),
        (4, body_with_hits),
    ):
        crawl.search("beta", "bags", body, at(minute))
        crawl.repeat_last("search_responses")

    listing_periods = [
        ("a", 1, at(0), at(0), at(2), 1),
        ("a", 2, at(3), at(3), None, 1),
        ("b", 1, at(2), at(2), at(3), 1),
    ]
    assert sorted(
        tuple(row.values())
        for row in collect_rows(assortment_history(scattered, crawl.write()))
    ) == [
        *(
            ("alpha", category, *period)
            for category in ("coats", "same page")
            for period in listing_periods
        ),
        ("beta", "bags", "S_C1", 1, at(0), at(2), at(2), 2),
        ("beta", "bags", "S_C1", 2, at(4), at(4), None, 1),
    ]
