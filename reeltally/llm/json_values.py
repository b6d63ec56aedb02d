"""Strict JSON parsing and JSON Schema validation as column expressions over VARIANT values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_size,
    coalesce,
    concat,
    create_map,
    flatten,
    format_string,
    get,
    lit,
    map_entries,
    map_keys,
    md5,
    regexp_count,
    schema_of_variant,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from reeltally.llm.columns import bind_once

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"


def parse_json_strict(text: Column) -> Column:
    """Parse text as a VARIANT, returning null unless it is exactly one JSON value with no duplicate keys.

    Serialising the result with ``to_json`` gives the canonical form: sorted keys, no spaces, normalised escapes.
    The parser ignores trailing content after the first value, so the text is wrapped in an array and followed by
    a sentinel that the input cannot predict.
    """
    sentinel = md5(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    ).try_cast(_ARRAY)
    return bind_once(
        wrapped,
        lambda elements: when(
            get(elements, 1).try_cast("string") == sentinel, get(elements, 0)
        ),
    )


def estimate_schema_depth(schema: Column) -> Column:
    """Return an upper bound on a JSON Schema's nesting depth by counting opening braces, as each level needs one."""
    return coalesce(regexp_count(to_json(schema), lit(r"\{")), lit(0))


def find_schema_violations(
    value: Column, schema: Column, depth: Column | None = None
) -> Column:
    """Validate a value against a JSON Schema and return sorted violations such as ``$.days[1]: minimum``.

    These keywords are checked at any depth: type, enum, const, required, properties, additionalProperties, items,
    minimum, maximum, minLength, maxLength, minItems and maxItems. Others are ignored, and a null schema accepts
    any value. When many values share a schema, compute ``estimate_schema_depth`` once and pass it as ``depth``.
    """

    def validate_level(state: Column, _: Column) -> Column:
        nodes = state["nodes"]
        violations = concat(state["found"], flatten(transform(nodes, _validate_node)))
        next_state = struct(
            flatten(transform(nodes, _get_child_nodes)).alias("nodes"),
            violations.alias("found"),
        )
        return when(size(nodes) > 0, next_state).otherwise(state)

    root = array(_build_node(lit("$"), value, schema))
    initial_state = struct(
        root.alias("nodes"), array().cast("array<string>").alias("found")
    )
    levels = sequence(lit(0), estimate_schema_depth(schema) if depth is None else depth)
    return aggregate(
        levels, initial_state, validate_level, lambda state: sort_array(state["found"])
    )


def _build_node(path: Column, value: Column, schema: Column) -> Column:
    return struct(
        path.alias("path"),
        value.alias("value"),
        _get_json_type(value).alias("type"),
        schema.alias("schema"),
    )


def _get_json_type(value: Column) -> Column:
    """Return the JSON Schema type name of a value. Whole numbers are integers regardless of notation."""
    type_names = {
        "OBJECT": "object",
        "ARRAY": "array",
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    sql_to_json_type = create_map(
        *(lit(name) for pair in type_names.items() for name in pair)
    )
    numeric_type = when(value.try_cast("double") % 1 == 0, "integer").otherwise(
        "number"
    )
    return coalesce(
        try_element_at(
            sql_to_json_type, substring_index(schema_of_variant(value), "<", 1)
        ),
        numeric_type,
    )


def _get_schema_keyword(node: Column, name: str, data_type: str = "variant") -> Column:
    return try_variant_get(node["schema"], f"$.{name}", data_type)


def _get_child_nodes(node: Column) -> Column:
    """Return nodes for the object members or array elements that have a subschema."""

    def build_member_nodes(properties: Column) -> Column:
        def build_member_node(entry: Column) -> Column:
            schema = coalesce(
                try_element_at(properties, entry["key"]),
                _get_schema_keyword(node, "additionalProperties"),
            )
            return _build_node(
                concat(node["path"], lit("."), entry["key"]), entry["value"], schema
            )

        return transform(
            map_entries(node["value"].try_cast(_OBJECT)), build_member_node
        )

    def build_element_node(value: Column, index: Column) -> Column:
        return _build_node(
            format_string("%s[%d]", node["path"], index),
            value,
            _get_schema_keyword(node, "items"),
        )

    children = (
        when(
            node["type"] == "object",
            bind_once(
                _get_schema_keyword(node, "properties", _OBJECT), build_member_nodes
            ),
        )
        .when(
            node["type"] == "array",
            transform(node["value"].try_cast(_ARRAY), build_element_node),
        )
        .otherwise(array())
    )
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _validate_node(node: Column) -> Column:
    value, json_type = node["value"], node["type"]
    allowed_types = coalesce(
        _get_schema_keyword(node, "type", "array<string>"),
        array(_get_schema_keyword(node, "type", "string")),
    )
    number = when(json_type.isin("integer", "number"), value.try_cast("double"))
    length = when(json_type == "string", F.length(value.try_cast("string")))
    item_count = array_size(value.try_cast(_ARRAY))
    enum_values = transform(
        _get_schema_keyword(node, "enum", _ARRAY),
        lambda enum_value: to_json(enum_value),
    )
    violation_conditions = {
        "not allowed": node["schema"].try_cast("boolean").isNotNull()
        & (to_json(node["schema"]) == "false"),
        "type": ~(
            array_contains(allowed_types, json_type)
            | (json_type == "integer") & array_contains(allowed_types, "number")
        ),
        "enum": ~array_contains(enum_values, to_json(value)),
        "const": to_json(_get_schema_keyword(node, "const")) != to_json(value),
        "minimum": number < _get_schema_keyword(node, "minimum", "double"),
        "maximum": number > _get_schema_keyword(node, "maximum", "double"),
        "minLength": length < _get_schema_keyword(node, "minLength", "bigint"),
        "maxLength": length > _get_schema_keyword(node, "maxLength", "bigint"),
        "minItems": item_count < _get_schema_keyword(node, "minItems", "bigint"),
        "maxItems": item_count > _get_schema_keyword(node, "maxItems", "bigint"),
    }
    value_violations = array(
        *(
            when(condition, concat(node["path"], lit(f": {rule}")))
            for rule, condition in violation_conditions.items()
        )
    )
    missing_keys = array_except(
        _get_schema_keyword(node, "required", "array<string>"),
        map_keys(value.try_cast(_OBJECT)),
    )
    required_violations = transform(
        missing_keys,
        lambda name: concat(node["path"], lit("."), name, lit(": required")),
    )
    return array_compact(
        concat(value_violations, coalesce(required_violations, array()))
    )
