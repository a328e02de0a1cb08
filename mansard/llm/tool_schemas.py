"""Validate JSON values against a JSON Schema with built-in expressions on Spark's variant type."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from mansard.llm.expressions import let

# Regexes that identify a value's type from its canonical JSON.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": r"^-?\d",
    "integer": r"^-?\d+(?:\.0)?$",
}
_ANNOTATION_KEYWORDS = {
    "title",
    "description",
    "default",
    "examples",
    "format",
    "$schema",
}
_STRUCTURAL_KEYWORDS = {"properties", "required", "additionalProperties", "items"}

# Maps each keyword to a predicate of (variant, canonical JSON, constraint) that is true on violation.
_VIOLATION_PREDICATES: dict[str, Callable[[Column, Column, object], Column]] = {
    "type": lambda _, text, type_names: ~text.rlike(_type_pattern(type_names)),
    "enum": lambda _, text, options: ~text.isin(
        [_canonical_json(option) for option in options]
    ),
    "minimum": lambda _, text, minimum: text.try_cast("double") < minimum,
    "maximum": lambda _, text, maximum: text.try_cast("double") > maximum,
    "minLength": lambda value, text, min_length: F.length(_as_string(value, text))
    < min_length,
    "maxLength": lambda value, text, max_length: F.length(_as_string(value, text))
    > max_length,
    "pattern": lambda value, text, pattern: ~_as_string(value, text).rlike(pattern),
    "minItems": lambda value, _, min_items: F.array_size(_as_array(value)) < min_items,
    "maxItems": lambda value, _, max_items: F.array_size(_as_array(value)) > max_items,
}


def violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's violations as an array of ``path: keyword``. A missing value has none.

    Unsupported keywords raise ``ValueError`` so that invalid values cannot pass silently.
    """
    if (
        unsupported := schema.keys()
        - _VIOLATION_PREDICATES.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"unsupported keywords at {path}: {sorted(unsupported)}")

    def check_constraints(text: Column) -> Column:
        keywords = [keyword for keyword in schema if keyword in _VIOLATION_PREDICATES]
        conditions = {
            keyword: _VIOLATION_PREDICATES[keyword](value, text, schema[keyword])
            for keyword in keywords
        }
        return _violation_messages(
            {
                f"{path}: {keyword}": condition
                for keyword, condition in conditions.items()
            }
        )

    violation_arrays = [let(F.to_json(value), check_constraints)]
    if schema.keys() & (_STRUCTURAL_KEYWORDS - {"items"}):
        fields = value.try_cast("map<string, variant>")
        violation_arrays.append(
            let(fields, lambda fields: _field_violations(fields, schema, path))
        )
    if "items" in schema:
        item_schema = schema["items"]
        item_violations = F.transform(
            _as_array(value), lambda item: violations(item, item_schema, f"{path}[]")
        )
        violation_arrays.append(_flatten_distinct(item_violations))
    return F.concat(*violation_arrays)


def _field_violations(fields: Column, schema: Mapping, path: str) -> Column:
    properties = schema.get("properties", {})
    required = schema.get("required", ())
    conditions = {
        f"{path}.{name}: required": ~F.map_contains_key(fields, name)
        for name in required
    }
    nested = [
        violations(fields[name], subschema, f"{path}.{name}")
        for name, subschema in properties.items()
    ]

    extra_values = F.map_values(
        F.map_filter(fields, lambda name, _: ~name.isin(list(properties)))
    )
    extra_schema = schema.get("additionalProperties", True)
    if extra_schema is False:
        conditions[f"{path}: additionalProperties"] = F.array_size(extra_values) > 0
    elif extra_schema is not True:
        extra_violations = F.transform(
            extra_values, lambda value: violations(value, extra_schema, f"{path}.*")
        )
        nested.append(_flatten_distinct(extra_violations))
    return F.concat(_violation_messages(conditions), *nested)


def _violation_messages(conditions: Mapping[str, Column]) -> Column:
    """Return the messages whose condition is true. Null (e.g. on a type mismatch) counts as false."""
    messages = (F.when(condition, message) for message, condition in conditions.items())
    return F.array_compact(F.array(*messages).cast("array<string>"))


def _flatten_distinct(arrays: Column) -> Column:
    return F.coalesce(F.array_distinct(F.flatten(arrays)), _violation_messages({}))


def _type_pattern(names: str | list[str]) -> str:
    return "|".join(
        _TYPE_PATTERNS[name] for name in ([names] if isinstance(names, str) else names)
    )


def _canonical_json(value: object) -> Column:
    return F.to_json(F.parse_json(F.lit(json.dumps(value))))


def _as_string(value: Column, text: Column) -> Column:
    return F.when(text.startswith('"'), value.cast("string"))


def _as_array(value: Column) -> Column:
    return value.try_cast("array<variant>")
