"""Canonical JSON and JSON Schema validation as column expressions.

Expressions cannot recurse, so validation is breadth-first. A *check* pairs a nested value with a
subschema and generates the checks for the next level. Its ``trail`` is the schema path that
identifies it. Its ``branch`` is the trail of the innermost enclosing alternative, or empty. A
violation inside a branch only invalidates that alternative. The *choices* (``anyOf``, ``oneOf`` and
``not``) are resolved last, innermost first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    flatten,
    get,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    try_mod,
    try_parse_json,
    try_reflect,
    when,
)

_RULES_SCHEMA = (
    "type variant, enum array<variant>, const variant, "
    "minimum double, maximum double, exclusiveMinimum string, exclusiveMaximum string, "
    "multipleOf string, minLength long, maxLength long, pattern string, "
    "items variant, prefixItems array<variant>, minItems long, maxItems long, uniqueItems boolean, "
    "properties map<string, variant>, required array<string>, additionalProperties variant, "
    "allOf array<variant>, anyOf array<variant>, oneOf array<variant>, `not` variant, `$ref` string"
)
_VIOLATION_TYPE = "struct<branch: string, problem: string>"
_CHOICE_TYPE = f"struct<branches: array<string>, least: int, most: int, violation: {_VIOLATION_TYPE}>"


def canonical_json(text: Column) -> Column:
    """Normalize a JSON value to sorted keys, no whitespace and uniform escapes and decimals.

    Returns null for malformed JSON, trailing content, or an object with duplicate keys.
    """
    # Spark stops parsing after the first value, so wrap it in an array to detect trailing content.
    wrapped = try_parse_json(concat(lit("["), text, lit(",0]")))
    canonical = to_json(try_parse_json(text))
    return when(to_json(wrapped) == concat(lit("["), canonical, lit(",0]")), canonical)


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Validate a value against a schema and return a sorted array of ``rule:path`` violations.

    Both inputs must be canonical JSON. These keywords are checked, at any depth:

    - ``type``, ``enum`` and ``const``;
    - ``minimum``, ``maximum``, their exclusive forms and ``multipleOf``;
    - ``minLength``, ``maxLength`` and ``pattern``, which is parsed as a Java regular expression;
    - ``items``, ``prefixItems``, ``minItems``, ``maxItems`` and ``uniqueItems``;
    - ``properties``, ``required`` and ``additionalProperties``;
    - ``allOf``, ``anyOf``, ``oneOf``, ``not``, and local ``$ref``, including recursive references.

    Other keywords, malformed patterns and unresolvable references are ignored.
    """

    def validate_level(state: Column, _: Column) -> Column:
        def flat_map_nodes(func: Callable[[Column], Column]) -> Column:
            return flatten(transform(state["nodes"], func))

        next_checks = flat_map_nodes(
            lambda node: concat(_child_checks(node), _subschema_checks(node, schema))
        )
        return _named_struct(
            nodes=transform(next_checks, _parse_check),
            found=concat(state["found"], flat_map_nodes(_node_violations)),
            choices=concat(flat_map_nodes(_choices), state["choices"]),
        )

    empty_path = lit("")
    root = _make_check(lit("$"), value, schema, trail=empty_path, branch=empty_path)
    initial_state = _named_struct(
        nodes=transform(F.array(root), _parse_check),
        found=_empty_array(_VIOLATION_TYPE),
        choices=_empty_array(_CHOICE_TYPE),
    )
    # With references, the whole schema may apply again at each nesting level of the value.
    passes = when(schema.contains('"$ref"'), regexp_count(value, lit(r"[\[{]")) + 1)
    max_depth = (regexp_count(schema, lit(r"\{")) + 1) * coalesce(passes, lit(1))
    violations = aggregate(
        sequence(lit(1), max_depth), initial_state, validate_level, _resolve_choices
    )
    return sort_array(
        array_distinct(F.filter(violations, lambda x: x["branch"] == "").problem)
    )


def _make_check(
    path: Column, value: Column, schema: Column, trail: Column, branch: Column
) -> Column:
    """Build the initial check for a value, with an empty list of ``followed`` references."""
    return _named_struct(
        path=path,
        value=value,
        schema=schema,
        trail=trail,
        branch=branch,
        followed=_empty_array("string"),
    )


def _parse_check(check: Column) -> Column:
    """Build a node holding the check, its parsed value and its parsed schema rules."""
    value = check["value"]
    is_object, is_array, is_string = (value.startswith(prefix) for prefix in '{["')
    # Each failed cast throws an exception internally. Only JSON numbers sort within this range.
    number = when(value.between("-", ":"), value.try_cast("double"))
    json_types = (
        when(is_object, lit(["object"]))
        .when(is_array, lit(["array"]))
        .when(is_string, lit(["string"]))
        .when(value.isin("true", "false"), lit(["boolean"]))
        .when(value == "null", lit(["null"]))
        .when(number % 1 == 0, lit(["number", "integer"]))
        .otherwise(lit(["number"]))
    )
    parsed = try_parse_json(value)
    return _named_struct(
        check=check,
        kinds=json_types,
        number=number,
        string=when(is_string, parsed.cast("string")),
        members=when(is_object, parsed.cast("map<string, variant>")),
        elements=when(
            is_array, transform(parsed.cast("array<variant>"), _to_json_text)
        ),
        rules=try_parse_json(check["schema"]).try_cast(f"struct<{_RULES_SCHEMA}>"),
    )


def _node_violations(node: Column) -> Column:
    check, rules, number, elements = (
        node[key] for key in ("check", "rules", "number", "elements")
    )

    def is_out_of_range(measure: Column, min_keyword: str, max_keyword: str) -> Column:
        return (rules[min_keyword] > measure) | (rules[max_keyword] < measure)

    def remainder(data_type: str) -> Column:
        return try_mod(
            check["value"].try_cast(data_type), rules["multipleOf"].try_cast(data_type)
        )

    allowed_types = regexp_extract_all(to_json(rules["type"]), lit("[a-z]+"), 0)
    exclusive_min, exclusive_max = (
        rules[f"exclusive{bound}"].try_cast("double")
        for bound in ("Minimum", "Maximum")
    )
    violates_exclusive_bounds = (exclusive_min >= number) | (exclusive_max <= number)
    is_violated = {
        "unexpected_argument": check["schema"] == "false",
        "wrong_type": ~arrays_overlap(allowed_types, node["kinds"]),
        "not_in_enum": ~array_contains(
            transform(rules["enum"], _to_json_text), check["value"]
        ),
        "not_the_constant": to_json(rules["const"]) != check["value"],
        "out_of_range": is_out_of_range(number, "minimum", "maximum")
        | violates_exclusive_bounds,
        "not_a_multiple": coalesce(remainder("decimal(38, 18)"), remainder("double"))
        != 0,
        "wrong_length": is_out_of_range(
            length(node["string"]), "minLength", "maxLength"
        ),
        "pattern_not_matched": ~regexp_like(
            node["string"], _valid_regex_or_null(rules["pattern"])
        ),
        "wrong_item_count": is_out_of_range(
            array_size(elements), "minItems", "maxItems"
        ),
        "repeated_item": when(
            rules["uniqueItems"], array_distinct(elements) != elements
        ),
    }
    rule_errors = [
        when(is_violated[rule], concat(lit(f"{rule}:"), check["path"]))
        for rule in is_violated
    ]
    required_errors = transform(
        array_except(rules["required"], map_keys(node["members"])),
        lambda name: concat(lit("missing_argument:"), check["path"], lit("."), name),
    )
    errors = array_compact(_concat_arrays(F.array(*rule_errors), required_errors))
    return transform(
        errors, lambda error: _named_struct(branch=check["branch"], problem=error)
    )


def _valid_regex_or_null(pattern: Column) -> Column:
    """Replace a malformed pattern with null, since it would otherwise fail the Spark job."""
    compiled = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern)
    return when(pattern.isNotNull(), compiled)


def _child_checks(node: Column) -> Column:
    """Build a check for each object member or array element that has an applicable schema."""
    check, rules = node["check"], node["rules"]

    def make_child_check(
        segment: Column, index: Column, value: Column, *schemas: Column
    ) -> Column:
        path = concat(check["path"], segment)
        schema_path = _extend_schema_path(check, "part", index)
        return _make_check(
            path, value, to_json(coalesce(*schemas)), schema_path, check["branch"]
        )

    def make_member_check(entry: Column, index: Column) -> Column:
        segment = concat(lit("."), entry["key"])
        value = _to_json_text(entry["value"])
        property_schema = try_element_at(rules["properties"], entry["key"])
        return make_child_check(
            segment, index, value, property_schema, rules["additionalProperties"]
        )

    def make_element_check(value: Column, index: Column) -> Column:
        segment = concat(lit("["), index.cast("string"), lit("]"))
        return make_child_check(
            segment, index, value, get(rules["prefixItems"], index), rules["items"]
        )

    member_checks = transform(map_entries(node["members"]), make_member_check)
    children = _concat_arrays(
        member_checks, transform(node["elements"], make_element_check)
    )
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _subschema_checks(node: Column, root_schema: Column) -> Column:
    """Build checks of the node's value against its combinator subschemas and ``$ref`` target."""
    check = node["check"]
    rules = node["rules"]
    reference = node["rules"]["$ref"]

    def make_checks(
        keyword: str, schemas: Column, **overrides: Callable[[Column], Column]
    ) -> Column:
        def derive_check(schema: Column, index: Column) -> Column:
            schema_path = _extend_schema_path(check, keyword, index)
            derived = check.withField("schema", _to_json_text(schema)).withField(
                "trail", schema_path
            )
            for name, override in overrides.items():
                derived = derived.withField(name, override(schema_path))
            return derived

        return transform(schemas, derive_check)

    # Break reference cycles: following a reference again for the same value adds nothing.
    is_unvisited = ~array_contains(check["followed"], reference)
    ref_schemas = when(is_unvisited, F.array(_resolve_pointer(root_schema, reference)))
    return _concat_arrays(
        make_checks("allOf", rules["allOf"]),
        make_checks(
            "$ref",
            ref_schemas,
            followed=lambda _: array_append(check["followed"], reference),
        ),
        *[
            make_checks(*item, branch=lambda trail: trail)
            for item in _alternatives(rules).items()
        ],
    )


def _resolve_pointer(document: Column, pointer: Column) -> Column:
    """Resolve a JSON Pointer such as ``#/$defs/stop`` to an object member, or null if missing."""

    def descend(parent: Column, segment: Column) -> Column:
        key = regexp_replace(regexp_replace(segment, "~1", "/"), "~0", "~")
        return try_element_at(parent.try_cast("map<string, variant>"), key)

    root = try_parse_json(concat(lit('{"#":'), document, lit("}")))
    return aggregate(split(pointer, "/"), root, descend)


def _alternatives(rules: Column) -> dict[str, Column]:
    negated_schemas = when(rules["not"].isNotNull(), F.array(rules["not"]))
    return {"anyOf": rules["anyOf"], "oneOf": rules["oneOf"], "not": negated_schemas}


def _choices(node: Column) -> Column:
    """Return each choice's branches, allowed number of matches, and violation on failure."""
    check = node["check"]
    alternatives = _alternatives(node["rules"])

    def make_choice(
        keyword: str, rule: str, min_matches: int, max_matches: Column | int
    ) -> Column:
        branches = transform(
            alternatives[keyword],
            lambda _, index: _extend_schema_path(check, keyword, index),
        )
        error = concat(lit(f"{rule}:"), check["path"])
        violation = _named_struct(branch=check["branch"], problem=error)
        choice = _named_struct(
            branches=branches,
            least=lit(min_matches),
            most=lit(max_matches),
            violation=violation,
        )
        return when(alternatives[keyword].isNotNull(), F.array(choice))

    return _concat_arrays(
        make_choice("anyOf", "no_alternative", 1, size(alternatives["anyOf"])),
        make_choice("oneOf", "not_one_alternative", 1, 1),
        make_choice("not", "excluded_value", 0, 0),
    )


def _resolve_choices(state: Column) -> Column:
    """Return all violations, adding one for each choice with too few or too many valid branches."""

    def resolve_choice(violations: Column, choice: Column) -> Column:
        n_valid = size(array_except(choice["branches"], violations["branch"]))
        is_satisfied = n_valid.between(choice["least"], choice["most"])
        return when(is_satisfied, violations).otherwise(
            array_append(violations, choice["violation"])
        )

    return aggregate(state["choices"], state["found"], resolve_choice)


def _extend_schema_path(check: Column, keyword: str, index: Column) -> Column:
    return concat(check["trail"], lit(keyword), index.cast("string"))


def _named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def _empty_array(element_type: str) -> Column:
    return F.array().cast(f"array<{element_type}>")


def _concat_arrays(*arrays: Column) -> Column:
    return concat(*[coalesce(array, F.array()) for array in arrays])


def _to_json_text(value: Column) -> Column:
    return coalesce(to_json(value), lit("null"))
