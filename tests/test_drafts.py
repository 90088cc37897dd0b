"""Tests for draft translations using held-out translations and a synthetic corpus."""

from __future__ import annotations

import re
from itertools import product
from statistics import mean

import pytest

from shelfpress.operators.lexicon import draft_translations, learn_lexicon
from shelfpress.plans.translate import draft_missing_translations
from shelfpress.workspace import stage
from tests.helpers import collect_rows


def words(text: str | None) -> set[str]:
    return set(
        "".join(
            char if char.isalpha() or char.isdecimal() else " "
            for char in (text or "").lower()
        ).split()
    )


def test_drafts_match_held_out_translations_and_outputs_are_saved(
    spark, data_dir, brute_force, tmp_path
):
    def index_en_ru_rows(rows):
        return {
            row["source_text"]: row
            for row in rows
            if (row["src_lang"], row["dst_lang"]) == ("en", "ru")
        }

    entries = index_en_ru_rows(brute_force.build_translation_table())
    splits = dict.fromkeys(
        index_en_ru_rows(brute_force.stream_translation_table()), "open"
    ) | {
        text: "train" if entry["translation_id"] % 5 else "test"
        for text, entry in entries.items()
        if words(entry["translated_text"])
    }
    vocab = set().union(*(words(text) for text in splits if splits[text] == "train"))
    rows = draft_missing_translations(spark, data_dir, tmp_path).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (text, splits[text], len(words(text) - vocab)) for text in splits
    )
    assert all(row.draft is not None for row in rows)

    test_rows = [row for row in rows if row.split == "test" and not row.n_unknown]
    pairs = [
        (words(row.draft), words(entries[row.source_text]["translated_text"]))
        for row in test_rows
    ]
    agreement = mean(
        len(predicted & reference) / len(predicted | reference)
        for predicted, reference in pairs
    )
    outputs = {
        name: spark.read.parquet(str(tmp_path / name))
        for name in ("agreement", "drafts", "lexicon")
    }
    assert agreement >= 0.9 and outputs[
        "agreement"
    ].first().mean_known_agreement == pytest.approx(agreement)
    expected = {row.source_text: row.draft for row in rows if row.split == "open"}
    for drafts in (
        outputs["drafts"],
        draft_translations(outputs["drafts"].select("source_text"), outputs["lexicon"]),
    ):
        assert {
            row["source_text"]: row["draft"] for row in collect_rows(drafts)
        } == expected


def test_supports_multiword_translations_and_transliterates_names(spark):
    glossary = {
        "red": "алый",
        "soft": "очень мягкий",
        "big": "большой",
        "coat": "пальто",
        "hat": "шляпа",
    }
    glossary |= {"mola": "мола", "lami": "лами", "belt": "ремень"}
    texts = [
        " ".join(tokens) for n in (1, 2, 3) for tokens in product(glossary, repeat=n)
    ] + ["red hat " * 20_000]
    pairs = [
        (text, re.sub(r"\w+", lambda match: glossary[match[0]], text)) for text in texts
    ]
    lexicon = stage(
        learn_lexicon(spark.createDataFrame(pairs, ["source_text", "translated_text"]))
    )
    expected = {
        'Soft, RED coat "Milo" (milo) 42%': (
            2,
            'Очень мягкий, АЛЫЙ пальто "Мило" (мило) 42%',
        ),
        "big belt " * 5000: (0, "большой ремень " * 5000),
        " -- ": (0, " -- "),
        "": (0, ""),
    }
    drafts = draft_translations(
        spark.createDataFrame(zip(expected), ["source_text"]), lexicon
    ).collect()
    assert {row[0]: row[1:] for row in drafts} == expected


def test_training_excludes_held_out_and_superseded_translations(spark, crawl):
    # IDs start at a multiple of five, so the first translation is held out.
    for text, translation in (
        ("wool", "секрет"),
        ("silk", "старое"),
        ("silk", "шёлковый"),
    ):
        crawl.translation(text, translation)
    crawl.translation("wool", "вълна", target="bg")
    rows = draft_missing_translations(spark, crawl.write()).collect()
    assert sorted(rows) == [
        ("silk", "train", 0, "шёлковый"),
        ("wool", "test", 1, "wool"),
    ]
