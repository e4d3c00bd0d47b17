"""Tests for JSON Schema validation. All schemas and values are synthetic."""

from __future__ import annotations

import json
import re
from random import Random

from pyspark.sql.functions import col

from quotelake.llm.json_checks import canonical_json, find_schema_violations

JSON_TYPES = {
    "null": type(None),
    "integer": int,
    "string": str,
    "array": list,
    "object": dict,
}
SUBSCHEMA_KEYWORDS = ["items", "additionalProperties", "not", "allOf", "anyOf", "oneOf"]
RECURSIVE_TREE_SCHEMA = {
    "$ref": "#/$defs/a~1tree",
    "$defs": {
        "a/tree": {
            "type": "object",
            "properties": {"size": {"minimum": 0}, "below": {"items": {"$ref": "#"}}},
        }
    },
}


def collect_violations(spark, cases):
    rows = [(json.dumps(schema), json.dumps(value)) for schema, value, *_ in cases]
    violations = find_schema_violations(
        canonical_json(col("value")), canonical_json(col("schema"))
    )
    df = spark.createDataFrame(rows, "schema string, value string").coalesce(1)
    return [row[0] for row in df.select(violations).collect()]


def conforms(value, schema):
    """Validate a value recursively, supporting only the keywords that ``random_schema`` uses."""
    if isinstance(schema, bool):
        return schema
    validators = {
        "type": (object, lambda type_name: isinstance(value, JSON_TYPES[type_name])),
        "const": (object, lambda constant: value == constant),
        "exclusiveMinimum": (int, lambda bound: value > bound),
        "pattern": (str, lambda pattern: re.search(pattern, value)),
        "minItems": (list, lambda bound: len(value) >= bound),
        "required": (dict, lambda names: set(names) <= set(value)),
        "items": (
            list,
            lambda subschema: all(conforms(item, subschema) for item in value),
        ),
        "additionalProperties": (
            dict,
            lambda subschema: all(conforms(value[k], subschema) for k in value),
        ),
        "not": (object, lambda subschema: not conforms(value, subschema)),
        "allOf": (
            object,
            lambda subschemas: all(
                conforms(value, subschema) for subschema in subschemas
            ),
        ),
        "anyOf": (
            object,
            lambda subschemas: any(
                conforms(value, subschema) for subschema in subschemas
            ),
        ),
        "oneOf": (
            object,
            lambda subschemas: sum(
                conforms(value, subschema) for subschema in subschemas
            )
            == 1,
        ),
    }
    applicable_keywords = [
        key for key in schema if isinstance(value, validators[key][0])
    ]
    return all(validators[key][1](schema[key]) for key in applicable_keywords)


def random_schema(rng, depth):
    if rng.random() < 0.1:
        return rng.random() < 0.7
    if not depth:
        leaf_keywords = {
            "type": rng.choice(list(JSON_TYPES)),
            "const": 2,
            "exclusiveMinimum": 1,
        }
        leaf_keywords |= {"pattern": "^a", "minItems": 2, "required": ["x"]}
        return dict(rng.sample(list(leaf_keywords.items()), rng.randint(1, 2)))
    schema = {}
    for key in rng.sample(SUBSCHEMA_KEYWORDS, 2):
        subschemas = [random_schema(rng, rng.randrange(depth)) for _ in range(2)]
        schema[key] = subschemas if key.endswith("Of") else subschemas[0]
    return schema


def random_json_value(rng, depth):
    if not depth or rng.random() < 0.3:
        return rng.choice([None, 1, 2, "ab", "b"])
    children = {
        key: random_json_value(rng, depth - 1) for key in rng.sample("xyz", depth % 3)
    }
    return rng.choice([children, list(children.values())])


def test_each_keyword_reports_violation_code_and_json_path(spark):
    nullable_schema = {
        "properties": {"a": {"anyOf": [{"type": "integer"}, {"type": "null"}]}}
    }
    tuple_schema = {
        "prefixItems": [{"type": "string"}, {"type": "number"}],
        "items": False,
    }
    cases = [
        ({"const": None}, None, []),
        ({"const": None}, 0, ["not_the_constant:$"]),
        ({"exclusiveMinimum": 0, "exclusiveMaximum": 1}, 0.5, []),
        ({"exclusiveMaximum": 1}, 1, ["out_of_range:$"]),
        ({"multipleOf": 0.1}, 0.3, []),
        ({"multipleOf": 0.1}, 0.35, ["not_a_multiple:$"]),
        ({"minLength": 2, "maxLength": 2}, "🙂\n", []),
        (
            {"minLength": 3, "pattern": "^b"},
            "ab",
            ["pattern_not_matched:$", "wrong_length:$"],
        ),
        ({"minLength": 3, "pattern": "^b", "minItems": 1, "uniqueItems": True}, 7, []),
        (
            {"maxItems": 1, "uniqueItems": True},
            [1, 1.0],
            ["repeated_item:$", "wrong_item_count:$"],
        ),
        (tuple_schema, ["a", 1], []),
        (tuple_schema, [1, 1, 1], ["unexpected_argument:$[2]", "wrong_type:$[0]"]),
        (nullable_schema, {"a": None}, []),
        (nullable_schema, {"a": "1"}, ["no_alternative:$.a"]),
        ({"oneOf": [{"minimum": 1}, {"maximum": 3}]}, 2, ["not_one_alternative:$"]),
        ({"not": {"enum": [1]}}, 1, ["excluded_value:$"]),
        ({"allOf": [{"minimum": 2}, {"minimum": 3}]}, 1, ["out_of_range:$"]),
    ]
    assert collect_violations(spark, cases) == [expected for _, _, expected in cases]


def test_recursive_schema_validates_deeply_nested_value(spark):
    tree = {"size": -1}
    for _ in range(40):
        tree = {"size": 1, "below": [{}, tree]}
    assert collect_violations(spark, [(RECURSIVE_TREE_SCHEMA, tree)]) == [
        [f"out_of_range:${'.below[1]' * 40}.size"]
    ]


def test_ignores_invalid_keywords_and_enforces_valid_ones(spark):
    invalid_schemas = [
        {"pattern": "(["},
        {"multipleOf": 0, "exclusiveMinimum": True, "minLength": "many", "anyOf": 3},
        {"$ref": "#/$defs/absent"},
        {"$ref": "elsewhere.json"},
        {"allOf": [{"$ref": "#"}, {"$ref": "#"}]},
    ]
    cases = [
        ({**schema, "type": "array"}, value)
        for schema in invalid_schemas
        for value in ("a", 1)
    ]
    assert collect_violations(spark, cases) == [["wrong_type:$"]] * len(cases)


def test_nested_subschemas_match_reference_validator(spark):
    rng = Random(3)
    cases = [
        (random_schema(rng, 1 + i % 4), random_json_value(rng, 2)) for i in range(1000)
    ]
    expected = [conforms(value, schema) for schema, value in cases]
    assert [
        not violations for violations in collect_violations(spark, cases)
    ] == expected
    assert 200 < sum(expected) < 800
