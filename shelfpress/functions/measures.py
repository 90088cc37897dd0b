"""Extract codes and measurements from free-form product text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpress.functions.text import empty_to_null
from shelfpress.settings import ARTICLE_CODE_PATTERN

_NUMBER = r"([0-9]+(?:[.,][0-9]+)?)"
# A material percentage, such as "87,5% silk".
_MATERIAL_SHARE = rf"(?<![0-9]){_NUMBER} *% *(\p{{L}}+)"
# Two or three numbers separated by a Latin x, a Cyrillic х or a multiplication sign, followed by a unit.
_DIMENSION_SEPARATOR = " *[xх×] *"
_DIMENSIONS = rf"(?<![0-9]){_NUMBER}{_DIMENSION_SEPARATOR}{_NUMBER}(?:{_DIMENSION_SEPARATOR}{_NUMBER})? *(?:cm|см|mm|мм)"


def _group(text: Column, pattern: str, group_index: int) -> Column:
    return empty_to_null(F.regexp_extract(text, pattern, group_index))


def _parse_decimal(text: Column) -> Column:
    return F.translate(text, ",", ".").cast("double")


def article_code(article: Column) -> Column:
    """Extract the code from an article line, without any suffix."""
    return _group(article, ARTICLE_CODE_PATTERN, 0)


def article_suffix(article: Column) -> Column:
    """Extract the size or series that follows the code after a single space."""
    return _group(article, f"{ARTICLE_CODE_PATTERN}(?: ([A-Z0-9]+))?", 1)


def extract_material_shares(text: Column) -> Column:
    """Extract every percentage in the text together with the material name that follows it."""
    return F.regexp_extract_all(text, F.lit(_MATERIAL_SHARE), 0)


def extract_material(material_share: Column) -> Column:
    return F.lower(F.regexp_extract(material_share, _MATERIAL_SHARE, 2))


def extract_percent(material_share: Column) -> Column:
    return _parse_decimal(F.regexp_extract(material_share, _MATERIAL_SHARE, 1))


def extract_first_measurement(text: Column) -> Column:
    """Extract the first set of dimensions in the text, such as ``30 x 21,5 см``."""
    return F.regexp_substr(text, F.lit(_DIMENSIONS))


def dimension_in_cm(measurement: Column, dimension_index: int) -> Column:
    """Return dimension 1, 2 or 3 of a measurement, in centimetres."""
    units_per_cm = F.when(
        F.right(measurement, F.lit(2)).isin("mm", "мм"), 10
    ).otherwise(1)
    return (
        _parse_decimal(_group(measurement, _DIMENSIONS, dimension_index)) / units_per_cm
    )


def is_valid_ean(code: Column) -> Column:
    """Check for a valid EAN-13 barcode: 13 digits whose sum, weighted 1, 3, 1, ..., is divisible by 10."""
    weighted_digits = F.transform(
        F.split(code, ""), lambda digit, i: digit.cast("int") * (1 + i % 2 * 2)
    )
    checksum = F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)
    return F.when(code.rlike(r"^[0-9]{13}\z"), checksum % 10 == 0).otherwise(False)
