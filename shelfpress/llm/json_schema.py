"""Validate JSON values against per-row JSON schemas using a native column expression.

Assertion keywords are checked directly, and ``properties``, ``additionalProperties``, ``items`` and ``allOf`` are
traversed to any depth. Any other keyword that could reject a value, such as ``anyOf`` or ``$ref``, is reported as
``unchecked``, so unsupported constraints never pass silently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpress.llm.text import indices

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# Annotation keywords do not affect validation; applicator keywords apply subschemas.
_ANNOTATION_KEYWORDS = (
    "$comment $defs $id $schema default definitions deprecated description examples format readOnly title writeOnly"
).split()
_APPLICATOR_KEYWORDS = ["additionalProperties", "allOf", "items", "properties"]


def canonical(value: Column) -> Column:
    """Serialize a variant as canonical JSON: sorted keys, no whitespace, normalized numbers. Null becomes ``null``."""
    return F.coalesce(F.to_json(value), F.lit("null"))


def _try_cast_variant(value: Column, data_type: str) -> Column:
    return F.try_variant_get(value, "$", data_type)


def _kind(value: Column) -> Column:
    type_map = F.create_map(
        *(F.lit(item) for pair in _TYPE_BY_FIRST_CHAR.items() for item in pair)
    )
    return F.coalesce(
        F.try_element_at(type_map, F.left(canonical(value), F.lit(1))), F.lit("number")
    )


def _null_to_empty_array(values: Column) -> Column:
    return F.coalesce(values, F.array())


def _keyword_failures(
    value: Column, kind: Column, constraint: Column
) -> dict[str, Column]:
    """Map each keyword to whether ``value`` violates ``constraint``, or null if it does not apply to that type."""
    number = F.when(kind == "number", _try_cast_variant(value, "double"))
    text = F.when(kind == "string", _try_cast_variant(value, "string"))
    items = _try_cast_variant(value, _ARRAY)
    members = _try_cast_variant(value, _OBJECT)
    limit = _try_cast_variant(constraint, "double")
    value_types = F.array(kind, F.when(number % 1 == 0, "integer").otherwise(kind))
    failures = {
        "type": ~F.arrays_overlap(
            value_types,
            F.coalesce(
                _try_cast_variant(constraint, "array<string>"),
                F.array(_try_cast_variant(constraint, "string")),
            ),
        ),
        "enum": ~F.array_contains(
            F.transform(_try_cast_variant(constraint, _ARRAY), canonical),
            canonical(value),
        ),
        "const": canonical(constraint) != canonical(value),
        "minimum": number < limit,
        "maximum": number > limit,
        "exclusiveMinimum": number <= limit,
        "exclusiveMaximum": number >= limit,
        "pattern": ~F.regexp_like(text, _try_cast_variant(constraint, "string")),
        "uniqueItems": _try_cast_variant(constraint, "boolean")
        & (F.size(F.array_distinct(F.transform(items, canonical))) < F.size(items)),
    }
    sizes = {
        "Length": F.length(text),
        "Items": F.array_size(items),
        "Properties": F.array_size(F.map_keys(members)),
    }
    for name, size in sizes.items():
        failures |= {f"min{name}": size < limit, f"max{name}": size > limit}
    return failures


def _node_violations(node: Column) -> Column:
    path, value = node["path"], node["value"]

    def check_keyword(entry: Column) -> Column:
        keyword, constraint = entry["key"], entry["value"]
        failures = _keyword_failures(value, node["kind"], constraint)
        is_violated = F.coalesce(
            *(F.when(keyword == name, failure) for name, failure in failures.items())
        )
        compiled_pattern = F.try_reflect(
            F.lit("java.util.regex.Pattern"),
            F.lit("compile"),
            _try_cast_variant(constraint, "string"),
        )
        is_unchecked = ~keyword.isin(
            *failures, *_ANNOTATION_KEYWORDS, *_APPLICATOR_KEYWORDS
        ) | ((keyword == "pattern") & compiled_pattern.isNull())
        missing_keys = F.array_except(
            _try_cast_variant(constraint, "array<string>"),
            F.map_keys(_try_cast_variant(value, _OBJECT)),
        )
        return (
            F.when(
                keyword == "required",
                F.transform(
                    _null_to_empty_array(missing_keys),
                    lambda key: _format_violation(keyword, path, key),
                ),
            )
            .when(is_unchecked, F.array(_format_violation(F.lit("unchecked"), keyword)))
            .when(is_violated, F.array(_format_violation(keyword, path)))
            .otherwise(F.array())
        )

    # A non-object schema must be a boolean: true accepts every value and false rejects every value.
    schema_json = canonical(node["schema"])
    non_object_violation = F.when(
        schema_json == "false", _format_violation(node["via"], path)
    )
    non_object_violation = non_object_violation.when(
        schema_json != "true", _format_violation(F.lit("unchecked"), node["via"])
    )
    keyword_violations = F.flatten(
        F.transform(
            F.map_entries(_try_cast_variant(node["schema"], _OBJECT)), check_keyword
        )
    )
    return F.coalesce(
        keyword_violations, F.array_compact(F.array(non_object_violation))
    )


def _format_violation(keyword: Column, *path_parts: Column) -> Column:
    return F.concat(keyword, F.lit(":"), F.concat_ws(".", *path_parts))


def _make_node(
    parent_keyword: Column, path: Column, value: Column, schema: Column
) -> Column:
    fields = {
        "via": parent_keyword,
        "path": path,
        "value": value,
        "kind": _kind(value),
        "schema": schema,
    }
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _child_nodes(node: Column) -> Column:
    def get_keyword(keyword: str, data_type: str = "variant") -> Column:
        return F.try_variant_get(node["schema"], f"$.{keyword}", data_type)

    def make_property_node(member: Column) -> Column:
        property_schema = F.try_element_at(
            get_keyword("properties", _OBJECT), member["key"]
        )
        parent_keyword = F.when(
            property_schema.isNull(), "additionalProperties"
        ).otherwise("properties")
        path = F.concat_ws(".", node["path"], member["key"])
        return _make_node(
            parent_keyword,
            path,
            member["value"],
            F.coalesce(property_schema, get_keyword("additionalProperties")),
        )

    def make_item_node(item: Column, index: Column) -> Column:
        return _make_node(
            F.lit("items"),
            F.format_string("%s[%d]", node["path"], index),
            item,
            get_keyword("items"),
        )

    property_nodes = F.transform(
        F.map_entries(_try_cast_variant(node["value"], _OBJECT)), make_property_node
    )
    item_nodes = F.transform(_try_cast_variant(node["value"], _ARRAY), make_item_node)
    all_of_nodes = F.transform(
        get_keyword("allOf", _ARRAY),
        lambda subschema: _make_node(
            F.lit("allOf"), node["path"], node["value"], subschema
        ),
    )
    children = F.concat(
        F.coalesce(property_nodes, item_nodes, F.array()),
        _null_to_empty_array(all_of_nodes),
    )
    return F.filter(children, lambda child: child["schema"].isNotNull())


def find_violations(value: Column, schema: Column) -> Column:
    """Validate the JSON string ``value`` against the JSON string ``schema``, returning violations as ``keyword:path``.

    A constraint that cannot be evaluated is reported as ``unchecked:keyword``. The value and schema are traversed
    together breadth-first; the number of opening braces in the schema bounds its depth below the root.
    """

    def visit_level(state: Column, _: Column) -> Column:
        violations = F.array_union(
            state["found"], F.flatten(F.transform(state["nodes"], _node_violations))
        )
        return F.struct(
            F.flatten(F.transform(state["nodes"], _child_nodes)).alias("nodes"),
            violations.alias("found"),
        )

    root = _make_node(
        F.lit("schema"), F.lit("$"), F.try_parse_json(value), F.try_parse_json(schema)
    )
    initial_state = F.struct(
        F.array(root).alias("nodes"), F.array().cast("array<string>").alias("found")
    )
    return F.aggregate(
        indices(F.regexp_count(schema, F.lit(r"\{")) + 1), initial_state, visit_level
    )["found"]
