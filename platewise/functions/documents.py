"""Strict, type-aware JSON parsing using Spark's VARIANT type.

``from_json`` is too permissive for request validation: it coerces numbers to strings, wraps an
object in an array and cannot distinguish a missing key from a null value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions.numbers import ColumnOrName, to_column


def is_valid_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one valid JSON value. Never returns null."""
    return _has_valid_checksum(_parse_with_checksum(text), text)


def parse_json_as(text: ColumnOrName, dtype: str = "variant") -> Column:
    """Parse JSON text as ``dtype``, returning null if invalid. Values that cannot be cast become null."""
    valid_pairs = F.filter(
        F.array(_parse_with_checksum(text)),
        lambda pair: _has_valid_checksum(pair, text),
    )
    return F.try_variant_get(F.get(valid_pairs, 0), "$[0]", dtype)


def extract_json_fields(text: ColumnOrName, *keys: str) -> Column:
    """Extract the given keys of a JSON object into a struct, returning null for any other input.

    A missing key yields SQL null, while an explicit JSON null is preserved as a variant null.
    """
    return parse_json_as(text, build_struct_ddl(*keys))


def build_struct_ddl(*keys: str, dtype: str = "variant") -> str:
    return f"struct<{', '.join(f'{key}: {dtype}' for key in keys)}>"


def is_json_null(value: ColumnOrName) -> Column:
    return F.is_variant_null(value)


def as_string(value: ColumnOrName) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return _cast_if_variant_type(value, "STRING", "string")


def as_boolean(value: ColumnOrName) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return _cast_if_variant_type(value, "BOOLEAN", "boolean")


def as_integer(value: ColumnOrName) -> Column:
    """Return the value if it is a 32-bit integer written without a fraction or exponent, otherwise null."""
    return _cast_if_variant_type(value, "BIGINT", "int")


def as_number(value: ColumnOrName, dtype: str = "double") -> Column:
    """Return the value if it is a JSON number that fits ``dtype``, otherwise null."""
    is_numeric = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_numeric, F.try_variant_get(value, "$", dtype))


def to_json(*fields: ColumnOrName) -> Column:
    """Serialize the given columns as a JSON object, preserving null fields."""
    return F.to_json(
        F.struct(*fields), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )


def _cast_if_variant_type(value: ColumnOrName, variant_type: str, dtype: str) -> Column:
    return F.when(
        F.schema_of_variant(value) == variant_type, F.try_variant_get(value, "$", dtype)
    )


def _parse_with_checksum(text: ColumnOrName) -> Column:
    """Parse the text inside a ``[value, checksum]`` JSON array to detect trailing content.

    Spark's parser stops after the first value and ignores the rest. With this wrapper, trailing content
    either makes the array invalid or shifts the checksum from its expected index.
    """
    return F.try_parse_json(
        F.concat(
            F.lit("["),
            to_column(text),
            F.lit(',"'),
            _compute_checksum(text),
            F.lit('"]'),
        )
    )


def _has_valid_checksum(pair: Column, text: ColumnOrName) -> Column:
    return F.try_variant_get(pair, "$[1]", "string").eqNullSafe(_compute_checksum(text))


def _compute_checksum(text: ColumnOrName) -> Column:
    return F.xxhash64(text).cast("string")
