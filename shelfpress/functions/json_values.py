"""Strict access to schemaless JSON using Spark's built-in parser.

Shop APIs return JSON with no fixed schema, and the rules depend on subtle distinctions: a missing key is not
a null, ``"12"`` is not ``12``, and a truncated body is invalid. ``from_json`` can read any value as a
string, but loses its type; ``VARIANT`` preserves types, but reorders keys, normalizes numbers and rejects
duplicate keys. ``parse`` therefore adds a type prefix to every string value, and converts each decimal to a
string with a different prefix to preserve its original digits. In this module, a *value* is a string whose
first character identifies its JSON type, and JSON null maps to SQL null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpress.functions.text import replace_each

_STRING_PREFIX = "'"
_DECIMAL_PREFIX = "#"
_STRING_TAIL = r'(?:[^"\\]+|\\.)*+"'
# Matches from the end of the previous match up to the next string that is not a key.
_BEFORE_NEXT_VALUE = rf'\G((?:[^"]+|"{_STRING_TAIL}\s*+:)*+)'
# Likewise up to the next number with a fraction or exponent, then captures that number unless it is in key position.
_NEXT_DECIMAL = (
    rf'\G((?:[^"\d-]+|"{_STRING_TAIL}|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
)
# Matches any backslash that is not part of an escaped surrogate pair.
_NON_SURROGATE_BACKSLASH = r"\\(?!uD[89AB]..\\uD[C-F]|(?<=\\uD[89AB]..\\)uD[C-F])"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TYPE_BY_FIRST_CHAR = {
    _STRING_PREFIX: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def _parse_strict(text: Column) -> Column:
    """Return an array whose first element is the parsed value, or null unless the entire text is valid JSON.

    Spark's parser ignores trailing content after the first value, so the text is parsed as the first element of an
    array. The second element is a sentinel string without the type prefix, which no input can forge.
    """
    prefixed = F.regexp_replace(
        text, f'{_BEFORE_NEXT_VALUE}"({_STRING_TAIL})', f'$1"{_STRING_PREFIX}$2'
    )
    prefixed = F.regexp_replace(prefixed, _NEXT_DECIMAL, f'$1"{_DECIMAL_PREFIX}$2"')
    pair = F.from_json(
        F.concat(F.lit("["), prefixed, F.lit(',"end"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(F.filter(F.array(pair), lambda parsed: F.get(parsed, 1) == "end"), 0)


def is_valid(text: Column) -> Column:
    return _parse_strict(text).isNotNull()


def parse(text: Column) -> Column:
    """Parse JSON text into a value, or return null unless the entire text is valid."""
    return F.get(_parse_strict(text), 0)


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression only once per row. Use as ``withColumn(name, evaluate_once(...))``.

    With a plain projection, the optimizer inlines the expression into every filter and join key that references it.
    """
    return F.explode(F.array(expr))


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return F.from_json(value, "array<string>", _STRICT_JSON_OPTIONS)


def get_field(value: Column, key: str) -> Column:
    """Return an object's value for ``key``, or null if the key is missing or ``value`` is not an object."""
    return F.from_json(value, f"`{key}` string", _STRICT_JSON_OPTIONS)[key]


def get_field_elements(value: Column, key: str) -> Column:
    """Compute ``elements(get_field(value, key))`` in a single pass over the text."""
    return F.from_json(value, f"`{key}` array<string>", _STRICT_JSON_OPTIONS)[key]


def members(value: Column) -> Column:
    """Return an object's ``(key, value)`` entries in source order, or null for any other type."""
    return F.map_entries(
        F.from_json(value, "map<string, string>", _STRICT_JSON_OPTIONS)
    )


def _last_entry(entries: Column, key: Column | str) -> Column:
    return F.try_element_at(
        F.filter(entries, lambda entry: entry["key"] == key), F.lit(-1)
    )


def member(entries: Column, key: Column | str) -> Column:
    """Look up a key in the output of ``members``. The last occurrence is used, so appended entries override."""
    return _last_entry(entries, key)["value"]


def has_key(entries: Column, key: str) -> Column:
    """Check whether the key is present, even if its value is null."""
    return _last_entry(entries, key).isNotNull()


def deduplicate_entries(entries: Column) -> Column:
    """Deduplicate entries by key, keeping the last value for each."""
    return F.transform(
        F.array_distinct(entries["key"]), lambda key: _last_entry(entries, key)
    )


def type_name(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, object, array or null."""
    name = F.when(value.isNull(), "null")
    for first_character, json_type in _TYPE_BY_FIRST_CHAR.items():
        name = name.when(value.startswith(first_character), json_type)
    return name.otherwise("number")


def as_string(value: Column) -> Column:
    """Return the text of a JSON string, or null for any other type."""
    return F.when(value.startswith(_STRING_PREFIX), F.substr(value, F.lit(2)))


def _unescape_surrogate_pairs(text: Column) -> Column:
    """Unescape characters above U+FFFF in JSON text, which Spark writes as escaped surrogate pairs.

    The text is parsed as a single JSON string after escaping all quotes and all remaining backslashes. It contains
    no raw line feeds, so a line feed serves as a temporary placeholder for those backslashes.
    """
    masked = F.regexp_replace(
        F.replace(text, F.lit(r"\\"), F.lit("\n\n")), _NON_SURROGATE_BACKSLASH, "\n"
    )
    escaped = replace_each(masked, {'"': r"\"", "\n": r"\\"})
    decoded = F.get(elements(F.concat(F.lit('["'), escaped, F.lit('"]'))), 0)
    return F.when(text.contains(r"\uD"), decoded).otherwise(text)


def as_json(value: Column) -> Column:
    """Serialize a non-string value as compact JSON."""
    prefix_pattern = f'{_BEFORE_NEXT_VALUE}(?:("){_STRING_PREFIX}({_STRING_TAIL})|"{_DECIMAL_PREFIX}([^"]*)")'
    unprefixed = F.regexp_replace(
        F.ltrim(value, F.lit(_DECIMAL_PREFIX)), prefix_pattern, "$1$2$3$4"
    )
    return F.get(F.transform(F.array(unprefixed), _unescape_surrogate_pairs), 0)


def as_text(value: Column) -> Column:
    """Return the text of a JSON string, or compact JSON for any other type."""
    return F.coalesce(as_string(value), as_json(value))
