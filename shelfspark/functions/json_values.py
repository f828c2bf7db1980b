"""Strict JSON parsing using Spark's VARIANT type, which distinguishes between 12, 12.0 and "12"."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    lower,
    schema_of_variant,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from shelfspark.functions.text import amount

_END_SENTINEL = "end of the wrapped JSON document"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate object keys, which are valid JSON. The last value is kept.

    Spark only exposes this as a session config, so every JSON reader calls this on its input's session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_document(text: Column) -> Column:
    """Parse `text` as a VARIANT; null unless it is exactly one valid JSON value. See also `allow_duplicate_json_keys`.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    ending with a sentinel, which is the second element only if nothing follows the value.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))

    def unwrap(pair: Column) -> Column:
        return when(json_text(pair, "$[1]") == _END_SENTINEL, json_value(pair, "$[0]"))

    # Bind the parsed array to a lambda variable so the text is parsed once, although it is referenced twice.
    return get(transform(array(wrapped), unwrap), 0)


def json_value(document: Column | str, path: str) -> Column:
    """Return the VARIANT at `path`, or null if it is missing."""
    return try_variant_get(document, path, "variant")


def json_text(document: Column | str, path: str = "$") -> Column:
    """Return the string at `path`, or the JSON text of a non-string value; null if it is missing or null."""
    return try_variant_get(document, path, "string")


def json_integer(document: Column | str, path: str = "$") -> Column:
    """Return the number at `path` if it is written without a fraction or exponent and fits in 64 bits, otherwise null."""
    is_integer = schema_of_variant(json_value(document, path)) == "BIGINT"
    return when(is_integer, try_variant_get(document, path, "bigint"))


def json_amount(document: Column | str, path: str = "$") -> Column:
    """Parse the amount at `path` from an integer (12900) or a string ("12,900"); otherwise return null."""
    is_supported_type = schema_of_variant(json_value(document, path)).isin(
        "BIGINT", "STRING"
    )
    return amount(when(is_supported_type, json_text(document, path)))


def json_type(value: Column | str) -> Column:
    """Return a VARIANT's JSON type ('array', 'boolean', 'number', 'object' or 'string'), or null for JSON null."""
    type_name = lower(substring_index(schema_of_variant(value), "<", 1))
    return when(type_name.isin("array", "boolean", "object", "string"), type_name).when(
        type_name != "void", "number"
    )
