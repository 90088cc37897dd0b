"""Test the filtered join against an exhaustive block-by-template comparison, using deliberately corrupted notices."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import count, pairwise

import pytest

from shelfpress.llm.license_notices import LICENSE_PHRASES, LICENSE_TEMPLATES
from shelfpress.llm.licenses import scan_licenses
from shelfpress.llm.queries import license_findings
from tests.helpers import collect_rows
from tests.llm.corpus import (
    Doc,
    documents,
    huge_text,
    lower,
    make_edge_case_docs,
    generate_text,
    get_sample_dir,
    read_sample_table,
)

RESULT_COLUMNS = (
    "doc_id n_words n_base first_word last_word base_labels labels score".split()
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower(text))


def exhaustive_scan(doc: Doc, threshold: float) -> tuple:
    doc_words, phrase_matches, template_matches = words(doc.text), [], []
    for label, text in LICENSE_PHRASES:
        phrase = words(text)
        phrase_matches += [
            (pos, label)
            for pos in range(len(doc_words))
            if doc_words[pos : pos + len(phrase)] == phrase
        ]
    for label, text in LICENSE_TEMPLATES:
        bigrams = set(pairwise(words(text)))
        stride = next(2**n for n in count() if 2**n >= len(words(text)))
        for start in range(0, len(doc_words), stride):
            containment = len(
                bigrams.intersection(
                    pairwise(doc_words[start : start + 2 * stride + 1])
                )
            ) / len(bigrams)
            template_matches += [(start, label, containment)] * (
                containment >= threshold
            )
    starts = [pos for pos, _ in phrase_matches]
    base_labels = {label for _, label in phrase_matches}
    labels = (
        ",".join(sorted(label_set))
        for label_set in (
            base_labels,
            base_labels | {label for _, label, _ in template_matches},
        )
    )
    first = min(starts, default=None)
    last = max(starts, default=None)
    score = max((containment for *_, containment in template_matches), default=0)
    return (
        doc.doc_id,
        len(doc_words),
        len(starts),
        first,
        last,
        *labels,
        score,
        *sorted(template_matches),
    )


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_candidate_filters_have_no_false_negatives(scattered, threshold):
    rng, docs = random.Random(11), make_edge_case_docs()
    for doc_id in range(200):
        notice_words = [
            word
            for word in rng.choice(LICENSE_TEMPLATES)[1].split()
            if rng.random() > 0.1
        ]
        padding = [
            generate_text(rng, rng.choice([0, rng.randrange(200)])) for _ in range(2)
        ]
        notice_text = rng.choice([" ", "\n# "]).join(notice_words)
        docs.append(Doc(doc_id, f" {notice_text} ".join(padding)))
    docs += [
        docs[-1],
        Doc(
            None,
            "MIT_license, mit\nLICENSE; submit license, apache licenses, GENERAL public-License",
        ),
    ]
    rows = collect_rows(scan_licenses(documents(scattered, docs), threshold=threshold))
    actual = [
        (
            *map(row.get, RESULT_COLUMNS),
            *(tuple(match.values()) for match in row["matches"]),
        )
        for row in rows
    ]
    assert Counter(actual) == Counter(exhaustive_scan(doc, threshold) for doc in docs)
    assert sum(0 < row["score"] < 1 for row in rows) > 10 and all(
        row["key"] == "mine" for row in rows
    )


def test_job_matches_exhaustive_scan(spark):
    docs = [Doc(**row) for row in read_sample_table("documents").to_pylist()]
    actual = license_findings(spark, get_sample_dir()).select(RESULT_COLUMNS).collect()
    assert Counter(map(tuple, actual)) == Counter(
        exhaustive_scan(doc, 0.8)[: len(RESULT_COLUMNS)] for doc in docs
    )


def test_distinguishes_related_licenses_and_ignores_non_adjacent_words(spark):
    expected_labels = {
        f"{huge_text()} CC BY-NC-SA 4.0": "cc-by-nc,cc-by-nc-sa",
        "CC BY-NC-ND 4.0": "cc-by-nc,cc-by-nc-nd",
        f"all rights {'and ' * 20} rights reserved": "",
    }
    result_df = scan_licenses(
        documents(spark, [Doc(*fields) for fields in enumerate(expected_labels)])
    ).orderBy("doc_id")
    assert [row.labels for row in result_df.collect()] == list(expected_labels.values())


def test_empty_input_returns_no_findings(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), templates=[("short", "Copyleft")])
