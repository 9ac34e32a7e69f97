"""Strict JSON parsing and JSON Schema validation, implemented as column expressions over variants.

Supported keywords, at any nesting depth: type, enum, const, minimum, maximum, minLength, maxLength, pattern,
minItems, maxItems, items, required, properties and additionalProperties. All other keywords are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_size,
    array_sort,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    format_string,
    get,
    left,
    length,
    lit,
    map_entries,
    map_keys,
    md5,
    regexp_count,
    regexp_like,
    sequence,
    str_to_map,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_NODE_ARRAY_SCHEMA = "array<struct<path: string, value: variant, rules: variant>>"


def parse_json_strict(text: Column) -> Column:
    """Parse `text` as a variant, returning null unless it is exactly one JSON value with no duplicate keys.

    Variants store object keys in sorted order, so `to_json` produces a canonical form. Spark's parser ignores
    trailing content, so the value is wrapped in an array and followed by a sentinel to detect it.
    """
    wrapped = try_parse_json(
        concat(lit("["), text, lit(',"'), md5(text), lit('"]'))
    ).try_cast(_ARRAY)
    validated = F.filter(
        array(wrapped), lambda pair: get(pair, 1).try_cast("string") == md5(text)
    )
    return get(get(validated, 0), 0)


def find_schema_violations(value: Column, schema: Column, placeholder: str) -> Column:
    """Validate the variant `value` against the variant `schema`, returning sorted `path: keyword` violations.

    An object whose only key is `placeholder` represents an unresolved value and is not validated.
    """

    def validate_level(state: Column, _: Column) -> Column:
        resolved_nodes = F.filter(
            state["nodes"],
            lambda node: ~_keys(node["value"]).eqNullSafe(array(lit(placeholder))),
        )
        return struct(
            flatten(transform(resolved_nodes, _get_child_nodes)).alias("nodes"),
            concat(
                state["broken"],
                flatten(transform(resolved_nodes, _find_node_violations)),
            ).alias("broken"),
        )

    root = array(struct(lit("$"), value, schema))
    initial_state = struct(root, array()).cast(
        f"struct<nodes: {_NODE_ARRAY_SCHEMA}, broken: array<string>>"
    )
    # Every nesting level starts with one of these keywords, so their count is an upper bound on schema depth.
    max_depth = regexp_count(
        to_json(schema), lit('"(properties|additionalProperties|items)":\\{')
    )
    return aggregate(
        sequence(lit(0), max_depth + 1),
        initial_state,
        validate_level,
        lambda state: array_sort(state["broken"]),
    )


def _keys(value: Column) -> Column:
    return map_keys(value.try_cast(_OBJECT))


def _get_schema_keyword(
    node: Column, keyword: str, data_type: str = "variant"
) -> Column:
    return try_variant_get(node["rules"], f"$.{keyword}", data_type)


def _get_child_nodes(node: Column) -> Column:
    """Return a node for each object property or array item of the node's value that has a subschema."""

    def build_property_node(entry: Column) -> Column:
        subschema = try_element_at(
            _get_schema_keyword(node, "properties", _OBJECT), entry["key"]
        )
        path = concat_ws(".", node["path"], entry["key"])
        return struct(
            path,
            entry["value"],
            coalesce(subschema, _get_schema_keyword(node, "additionalProperties")),
        )

    def build_item_node(value: Column, index: Column) -> Column:
        return struct(
            format_string("%s[%d]", node["path"], index),
            value,
            _get_schema_keyword(node, "items"),
        )

    property_nodes = transform(
        map_entries(node["value"].try_cast(_OBJECT)), build_property_node
    ).cast(_NODE_ARRAY_SCHEMA)
    item_nodes = transform(node["value"].try_cast(_ARRAY), build_item_node).cast(
        _NODE_ARRAY_SCHEMA
    )
    return F.filter(
        coalesce(property_nodes, item_nodes, array().cast(_NODE_ARRAY_SCHEMA)),
        lambda child: child["rules"].isNotNull(),
    )


def _find_node_violations(node: Column) -> Column:
    """Return the violations of a single node, excluding its children. Checks that do not apply evaluate to null."""
    value = node["value"]
    value_json = to_json(node["value"])
    first_char = left(value_json, lit(1))
    number = when(lit("-0123456789").contains(first_char), value.try_cast("double"))
    text = when(first_char == '"', value.try_cast("string"))
    num_items = array_size(value.try_cast(_ARRAY))
    type_by_first_char = str_to_map(
        lit('{:object,[:array,":string,t:boolean,f:boolean,n:null')
    )
    actual_types = array(
        coalesce(try_element_at(type_by_first_char, first_char), lit("number")),
        when(number % 1 == 0, "integer"),
    )
    allowed_types = coalesce(
        _get_schema_keyword(node, "type", "array<string>"),
        array(_get_schema_keyword(node, "type", "string")),
    )
    violation_checks = {
        "not allowed": to_json(node["rules"]) == "false",
        "type": ~arrays_overlap(allowed_types, array_compact(actual_types)),
        "enum": ~exists(
            _get_schema_keyword(node, "enum", _ARRAY),
            lambda option: to_json(option) == value_json,
        ),
        "const": to_json(_get_schema_keyword(node, "const")) != value_json,
        "minimum": number < _get_schema_keyword(node, "minimum", "double"),
        "maximum": number > _get_schema_keyword(node, "maximum", "double"),
        "minLength": length(text) < _get_schema_keyword(node, "minLength", "long"),
        "maxLength": length(text) > _get_schema_keyword(node, "maxLength", "long"),
        "pattern": ~regexp_like(text, _get_schema_keyword(node, "pattern", "string")),
        "minItems": num_items < _get_schema_keyword(node, "minItems", "long"),
        "maxItems": num_items > _get_schema_keyword(node, "maxItems", "long"),
    }
    value_violations = array(
        *(
            when(is_violated, concat(node["path"], lit(f": {name}")))
            for name, is_violated in violation_checks.items()
        )
    )
    missing_keys = coalesce(
        array_except(
            _get_schema_keyword(node, "required", "array<string>"), _keys(value)
        ),
        array(),
    )
    required_violations = transform(
        missing_keys, lambda key: format_string("%s.%s: required", node["path"], key)
    )
    return concat(array_compact(value_violations), required_violations)
