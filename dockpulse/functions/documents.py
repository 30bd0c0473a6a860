"""Strict JSON parsing with explicit schemas.

Spark's JSON functions stop after the first value and ignore trailing content. Each input is therefore
wrapped in an envelope whose sentinel is reached only if the input is exactly one complete value.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A random key prevents injection: input cannot close the envelope and then forge the sentinel or reopen the envelope.
_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it multiple times."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def parse_document(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object into a struct with the fields declared in ``fields_ddl``.

    A field with a mismatched JSON type becomes null without affecting the others. Returns null if the text is
    null, malformed or not an object.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['),
        text,
        F.lit(f',{{"{_SENTINEL_KEY}":true}}],"closed":true}}'),
    )
    schema = f"{_SENTINEL_KEY} array<struct<{fields_ddl}, {_SENTINEL_KEY} boolean>>, closed boolean, _corrupt_record string"
    parsed = F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    # Spark continues past malformed strings as well as type mismatches; a parse that skips the payload fields does not.
    syntax_check = F.from_json(wrapped, "closed boolean", _STRICT_JSON_OPTIONS)

    def extract_payload(envelope: Column) -> Column:
        values = envelope[_SENTINEL_KEY]
        is_valid = envelope["closed"] & (
            envelope["_corrupt_record"].isNull() | syntax_check["closed"]
        )
        return F.when(
            (F.size(values) == 2) & F.get(values, 1)[_SENTINEL_KEY] & is_valid,
            values[0].dropFields(_SENTINEL_KEY),
        )

    return let(parsed, extract_payload)


def parse_station_document(text: Column, element_schema: str) -> Column:
    """Parse a station document into ``last_updated`` and a ``stations`` array of ``element_schema`` elements.

    Non-object elements become null and keep their position. Spark cannot parse an array that contains
    one, so only those rare documents fall back to element-by-element parsing.
    """

    def extract_raw_stations(json_text: Column) -> Column:
        return F.from_json(
            json_text, "data struct<stations array<string>>", _STRICT_JSON_OPTIONS
        )["data"]["stations"]

    def parse_if_object(padded_element: Column, raw_element: Column) -> Column:
        return F.when(
            padded_element.startswith("{"),
            F.from_json(raw_element, element_schema, _STRICT_JSON_OPTIONS),
        )

    # Read as text, a stringified object looks like a real one, so prefix it with a space to tell them apart.
    padded_text = F.regexp_replace(text, r'"(?=\{|\\u007[bB])', '" ')

    def apply_fallback(document: Column) -> Column:
        fallback_stations = F.when(
            document.isNotNull(),
            F.zip_with(
                extract_raw_stations(padded_text),
                extract_raw_stations(text),
                parse_if_object,
            ),
        )
        stations = F.coalesce(document["data"]["stations"], fallback_stations)
        return F.struct(
            document["last_updated"].alias("last_updated"), stations.alias("stations")
        )

    return let(
        parse_document(
            text, f"last_updated double, data struct<stations array<{element_schema}>>"
        ),
        apply_fallback,
    )


def is_well_formed(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value of any type. Never returns null.

    Only a single value parses both as an object member and as the sole element of an array.
    """
    parsed_object = F.from_json(
        F.concat(F.lit('{"content":'), text, F.lit(',"closed":true}')),
        "closed boolean",
        _STRICT_JSON_OPTIONS,
    )
    array_length = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    return F.coalesce(parsed_object.closed & (array_length == 1), F.lit(False))


def is_json_string(value: Column) -> Column:
    """Check whether a variant holds a string. Returns false for a missing value."""
    return F.schema_of_variant(value).eqNullSafe("STRING")


def schema_to_json_type(schema: Column) -> Column:
    """Map a ``schema_of_variant`` result to its JSON type, classifying numbers as ``integer`` or ``decimal``."""
    is_large_integer = schema.rlike(r"\ADECIMAL\((19|[23]\d),0\)")
    return (
        F.when(schema.isNull() | (schema == "VOID"), "null")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when((schema == "BIGINT") | is_large_integer, "integer")
        .otherwise("decimal")
    )
