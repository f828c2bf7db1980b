"""Schema inference and typed column extraction for arbitrarily nested JSON objects with unknown fields."""

import re
from collections.abc import Mapping, Set
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    bool_and,
    coalesce,
    col,
    count,
    forall,
    inline,
    is_variant_null,
    lit,
    map_entries,
    map_filter,
    max_by,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_variant_get,
    when,
)

from shelfspark.functions.json_values import json_integer, json_type
from shelfspark.operators.sizing import with_costly_column

# Maps each path to its data type: 'string', 'boolean', 'bigint', 'double', 'object' or 'array'.
JsonSchema = Mapping[tuple[str, ...], str]

# Path segment that refers to an array's elements.
ARRAY_ELEMENT_KEY = "[]"


def reserve_column_name(field: str, used_names: set[str]) -> str:
    """Return a sanitised column name that is case-insensitively unique among `used_names`, and add it to that set."""
    name = re.sub(r"\W", "_", field) or "_"
    while name.lower() in used_names:
        name += "_"
    used_names.add(name.lower())
    return name


def members(value: Column | str) -> Column:
    """Convert a VARIANT object to a map of field names to VARIANTs. Return null for any other value."""
    return try_variant_get(value, "$", "map<string, variant>")


def _array_elements(value: Column | str) -> Column:
    return try_variant_get(value, "$", "array<variant>")


def _explode_children(values: DataFrame) -> DataFrame:
    """Explode the objects and arrays in `values` into the `path`, `value` and JSON `type` of each child."""
    array_entries = transform(
        _array_elements("value"),
        lambda item: struct(lit(ARRAY_ELEMENT_KEY).alias("key"), item.alias("value")),
    )
    children = values.select(
        "path", inline(coalesce(map_entries(members("value")), array_entries))
    )
    children = children.select(array_append("path", col("key")).alias("path"), "value")
    return with_costly_column(children, "type", json_type("value")).dropna(
        subset="type"
    )


def infer_json_schema(
    objects: DataFrame, column: str, existing_schema: JsonSchema
) -> JsonSchema:
    """Return `existing_schema` extended with each new path in a VARIANT column and its most frequent type.

    Runs one aggregation per nesting level. Existing paths keep their type and order, so their columns stay stable.
    """
    schema = dict(existing_schema)
    values = objects.select(
        array().cast("array<string>").alias("path"), col(column).alias("value")
    )
    numeric_type = when(
        bool_and(json_integer("value").isNotNull()), "bigint"
    ).otherwise("double")
    while True:
        values = _explode_children(values)
        data_type = when(col("type") == "number", numeric_type).otherwise(col("type"))
        type_counts = values.groupBy("path", "type").agg(
            data_type.alias("kind"), count("*").alias("uses")
        )
        inferred_types = (
            type_counts.groupBy("path")
            .agg(max_by("kind", struct("uses", "kind")))
            .collect()
        )
        for path, data_type in sorted(
            (tuple(path), data_type) for path, data_type in inferred_types
        ):
            parent_type = schema.get(path[:-1]) if path[:-1] else "object"
            if parent_type == "object" or (
                parent_type == "array" and path[-1] == ARRAY_ELEMENT_KEY
            ):
                schema.setdefault(path, data_type)
        if not any(
            schema.get(tuple(path)) in ("object", "array") for path, _ in inferred_types
        ):
            return schema
        values = values.filter(col("type").isin("object", "array"))


def _child_paths(schema: JsonSchema, parent: tuple[str, ...]) -> list[tuple[str, ...]]:
    """Return the child paths of `parent`, skipping always-empty arrays and objects, which have no Parquet type."""
    children = (path for path in schema if path[:-1] == parent)
    return [
        path
        for path in children
        if schema[path] not in ("object", "array") or _child_paths(schema, path)
    ]


def _has_json_type(value: Column, data_type: str) -> Column:
    if data_type == "bigint":
        return json_integer(value).isNotNull()
    return json_type(value).eqNullSafe("number" if data_type == "double" else data_type)


def _conforms_to_schema(
    value: Column, schema: JsonSchema, path: tuple[str, ...]
) -> Column:
    """Check whether a value casts to the schema without data loss. Null counts as absent in objects, but not arrays."""
    checks = [_has_json_type(value, schema[path])]
    if schema[path] == "object":
        checks.append(size(misfits(members(value), schema, path)) == 0)
    elif schema[path] == "array":
        checks.append(
            forall(
                _array_elements(value),
                lambda item: _conforms_to_schema(
                    item, schema, (*path, ARRAY_ELEMENT_KEY)
                ),
            )
        )
    return reduce(and_, checks)


def _cast_to_schema(value: Column, schema: JsonSchema, path: tuple[str, ...]) -> Column:
    data_type = schema[path]
    if data_type == "array":
        items = transform(
            _array_elements(value),
            lambda item: _cast_to_schema(item, schema, (*path, ARRAY_ELEMENT_KEY)),
        )
        return when(_conforms_to_schema(value, schema, path), items)
    typed_value = (
        struct(*typed_columns(members(value), schema, parent=path))
        if data_type == "object"
        else value.try_cast(data_type)
    )
    return when(_has_json_type(value, data_type), typed_value)


def typed_columns(
    fields: Column,
    schema: JsonSchema,
    reserved_names: Set[str] = frozenset(),
    parent: tuple[str, ...] = (),
) -> list[Column]:
    """Build a typed column per schema field from an object's `members`. Missing or wrongly typed values become null."""
    used_names = {name.lower() for name in reserved_names}
    return [
        _cast_to_schema(try_element_at(fields, lit(path[-1])), schema, path).alias(
            reserve_column_name(path[-1], used_names)
        )
        for path in _child_paths(schema, parent)
    ]


def misfits(fields: Column, schema: JsonSchema, parent: tuple[str, ...] = ()) -> Column:
    """Return the fields that `typed_columns` cannot fully represent, as a map of field names to JSON strings."""

    def is_schema_mismatch(name: Column, value: Column) -> Column:
        mismatch_checks = [
            when(name == path[-1], ~_conforms_to_schema(value, schema, path))
            for path in _child_paths(schema, parent)
        ]
        return (
            value.isNotNull()
            & ~is_variant_null(value)
            & coalesce(*mismatch_checks, lit(True))
        )

    return transform_values(
        map_filter(fields, is_schema_mismatch), lambda _, value: to_json(value)
    )
