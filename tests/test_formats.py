"""Compare the native JSON and CSV expressions with the standard library on synthetic, mostly malformed input."""

from __future__ import annotations

import csv
import io
import json
import random

from pyspark.sql import functions as F

from shelfpress.functions import json_values as J
from shelfpress.sources.category_csv import (
    select_parse_errors,
    select_valid_products,
    parse_records,
)
from tests.brute_force import INVALID, json_text, load
from tests.builders import JSON_HEADER


def generate_random_value(
    rng: random.Random, depth: int = 0, more_texts: tuple[str, ...] = ()
):
    texts = ["", "'", "end", '"', "\\", '":', "{}", "[1]", "null", "é\n", *more_texts]
    choices = [None, True, 12, -0.5, 2.0, *texts]
    if depth < 3:
        members = [
            generate_random_value(rng, depth + 1, more_texts)
            for _ in range(rng.randrange(3))
        ]
        choices += [members, dict(zip(rng.sample(texts, 3), members))] * 12
    return rng.choice(choices)


def test_json_validation_and_parsing_match_standard_library(spark):
    rng, texts = random.Random(3), []
    for _ in range(1500):
        text = json.dumps(generate_random_value(rng), indent=rng.choice([None, 1]))
        offset = rng.randint(0, len(text))
        texts += [
            text,
            text[:offset],
            text[:offset] + rng.choice([*"\"',:]} \\", ',"end"]']) + text[offset:],
        ]

    text = F.col("text")
    parsed_df = spark.createDataFrame(zip(texts), ["text"]).select(
        text, J.is_valid(text), J.as_text(J.parse(text))
    )
    for source, is_valid, actual in parsed_df.collect():
        value = load(source)
        assert (is_valid, actual) == (
            (False, None) if value is INVALID else (True, json_text(value))
        ), source


def test_decimals_preserve_original_representation(spark):
    numbers = [
        "12345678.5",
        "0.0001",
        "-1.50",
        "1E+400",
        "12345678901234567.890123",
        "12345678901234567890123",
    ]
    expected = {number: number for number in numbers}
    expected |= {
        f'{{"1.5": [{number}, "#2.5", 7]}}': f'{{"1.5":[{number},"#2.5",7]}}'
        for number in numbers
    }
    expected |= {'"#2.5"': "#2.5"} | dict.fromkeys(
        ["01.5", "1.", "1.5.5", "[1.5 2.5]", "{1.5: 2}", "1e", "-.5"]
    )
    df = spark.createDataFrame(zip(expected), ["text"])
    assert (
        dict(df.select("text", J.as_text(J.parse(F.col("text")))).collect()) == expected
    )
    parsed_decimal = J.parse(F.lit("0.5"))
    assert df.select(
        J.type_name(parsed_decimal), J.as_string(parsed_decimal)
    ).first() == ("number", None)


def test_compact_json_preserves_emoji_adjacent_to_escapes(spark):
    rng = random.Random(5)
    emoji = ("😀", '\\😀"\x01\n', "\\uD83D\\uDE00", "😀😀\\")
    values = [generate_random_value(rng, more_texts=emoji) for _ in range(1000)]
    expected = {
        json.dumps(value, ensure_ascii=rng.random() < 0.5): json_text(value)
        for value in values
    }
    df = spark.createDataFrame(zip(expected), ["text"])
    assert (
        dict(df.select("text", J.as_text(J.parse(F.col("text")))).collect()) == expected
    )


def test_compact_json_decodes_only_complete_surrogate_pairs(spark):
    expected = {
        r'["😀"]': '["😀"]',
        # UTF-8 cannot encode a lone surrogate, so it is only preserved as an escape in JSON text.
        r'"\uD83D"': "?",
        r'["\\uD83D\\uDE00"]': r'["\\uD83D\\uDE00"]',
        r'["\uD83D", "\uDE00😀"]': r'["\uD83D","\uDE00😀"]',
    }
    df = spark.createDataFrame(zip(expected), ["text"])
    assert (
        dict(df.select("text", J.as_text(J.parse(F.col("text")))).collect()) == expected
    )


def test_csv_parsing_matches_standard_library(spark):
    rng = random.Random(4)
    tokens = [*';;;;;;"ab ', '""', ';"', '";', "\n", "\r\n"]
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(60))) for _ in range(1500)]
    files = [
        ("beta", f"{file_id}.csv", f"{JSON_HEADER}\n{body}")
        for file_id, body in enumerate(bodies)
    ]
    expected_products, expected_errors = [], []
    for file_id, body in enumerate(bodies):
        for position, fields in enumerate(
            filter(None, csv.reader(io.StringIO(body, newline=""), delimiter=";"))
        ):
            if len(fields) == 6:
                expected_products.append(
                    (str(file_id), position, *(field or None for field in fields[:5]))
                )
            else:
                expected_errors.append((f"{file_id}.csv", position))

    records = parse_records(
        spark.createDataFrame(files, ["site", "file_name", "content"])
    )
    products = select_valid_products(records).drop(
        "site", "more_details", "materials", "photos"
    )
    assert expected_products and sorted(products.collect()) == sorted(expected_products)
    assert sorted(
        select_parse_errors(records).select("file_name", "item_pos").collect()
    ) == sorted(expected_errors)


def test_large_values_with_escapes_or_unclosed_quotes_are_not_truncated(spark):
    long_text = 'a"\\\n;' * 400_000
    valid_json = json.dumps(
        {"keys": dict.fromkeys(map(str, range(50_000))), "text": long_text}
    )
    bodies = spark.createDataFrame([(valid_json,), (valid_json[:-9],)], ["body"])
    assert bodies.select(
        J.as_text(J.get_field(J.parse(F.col("body")), "text"))
    ).collect() == [(long_text,), (None,)]

    unclosed_field = '"' + long_text.replace('"', '""')
    file = (
        "beta",
        "bags.csv",
        f'{JSON_HEADER}\nA1;{unclosed_field}";;;;[]\n{unclosed_field}',
    )
    records = parse_records(
        spark.createDataFrame([file], ["site", "file_name", "content"])
    )
    assert select_valid_products(records).select("title").collect() == [(long_text,)]
    assert select_parse_errors(records).select("raw").collect() == [(unclosed_field,)]
