"""Typed field extraction from externally produced JSON.

A field with the wrong type is read as null without affecting other fields or failing the job. Flat records
are parsed with an explicit schema. Nested documents with unreliable structure are parsed as VARIANT, which
preserves each value's JSON type but is several times slower.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_like,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# Spark's parsers stop after the first value and would accept two concatenated records. To detect this, parse
# the input as the first element of an array and require the next element to be this sentinel.
_END_SENTINEL = "end_of_document"

_UNLIMITED_LENGTH_OPTIONS = dict.fromkeys(["maxStringLen", "maxNumLen"], str(2**31 - 1))
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_UNLIMITED_LENGTH_OPTIONS,
}

# The VARIANT parser rejects very long strings and numbers. Inputs up to this many bytes cannot hit its limits.
_MAX_SAFE_LENGTH = 1_000


def is_well_formed(text: Column | str) -> Column:
    """Check that ``text`` is exactly one valid JSON value, of any length. Never returns null."""
    wrapped = concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))
    fallback = when(
        octet_length(text) > _MAX_SAFE_LENGTH,
        get(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1),
    )
    return coalesce(
        try_variant_get(try_parse_json(wrapped), "$[1]", "string"), fallback
    ).eqNullSafe(_END_SENTINEL)


def parse_document(text: Column | str) -> Column:
    """Parse ``text`` as a VARIANT. Return null if it is null, malformed, or exceeds the VARIANT limits."""
    return when(is_well_formed(text), try_parse_json(text))


def parse_record(text: Column | str, fields: str) -> Column:
    """Parse scalar ``fields`` from a JSON object. Return null unless ``text`` is exactly one well-formed object."""
    is_object = regexp_like(text, lit(r"\A\s*\{")) & is_well_formed(text)
    return when(is_object, from_json(text, fields, _STRICT_JSON_OPTIONS))


def parse_record_strict(text: Column | str, fields: str) -> Column:
    """Parse a JSON object with nested ``fields`` in one pass. Return null on malformed input or any type mismatch."""
    wrapped = concat(lit('{"pair":['), text, lit(f',{{"{_END_SENTINEL}":true}}]}}'))
    schema = f"pair array<struct<{fields}, {_END_SENTINEL} boolean>>, flaw string"
    parsed = from_json(
        wrapped, schema, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flaw"}
    )

    def unwrap_if_valid(result: Column) -> Column:
        return when(
            result.flaw.isNull() & get(result.pair, 1)[_END_SENTINEL],
            result.pair[0].dropFields(_END_SENTINEL),
        )

    return transform(array(parsed), unwrap_if_valid)[0]


def members(value: Column | str, path: str = "$") -> Column:
    """Return the object at ``path`` as a map, or null if it is not an object."""
    return try_variant_get(value, path, "map<string, variant>")


def array_field(value: Column | str, path: str) -> Column:
    """Return the array at ``path``, or null if it is not an array."""
    return try_variant_get(value, path, "array<variant>")


def text_field(document: Column | str, name: str) -> Column:
    """Return a field as a decoded string, or null if it is missing or null."""
    return try_variant_get(document, f"$.{name}", "string")


def number_field(document: Column | str, name: str) -> Column:
    """Return a JSON number field as a double. Quoted numbers and booleans return null."""
    value, json_type = _typed_field(document, name)
    return when(~json_type.isin("STRING", "BOOLEAN"), value.try_cast("double"))


def integer_field(document: Column | str, name: str) -> Column:
    """Return a field as a bigint, or null unless it is a 64-bit JSON number with no fraction or exponent."""
    value, json_type = _typed_field(document, name)
    return when(json_type == "BIGINT", value.try_cast("bigint"))


def _typed_field(document: Column | str, name: str) -> tuple[Column, Column]:
    value = try_variant_get(document, f"$.{name}", "variant")
    return value, schema_of_variant(value)
