"""Lenient JSON field access on Spark's VARIANT type.

Payloads are parsed once with ``try_parse_json``: text after the first JSON
value is ignored, malformed text (truncated, single-quoted, bare words) gives
NULL, and with ``spark.sql.variant.allowDuplicateKeys`` a repeated key keeps
its last value. A field is then read as its raw JSON text so that its JSON
type (string, number, boolean, null, array, object) can be told apart, which
the coercion rules below depend on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_INTEGER = r"^-?[0-9]+\z"
JSON_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse(text: Column) -> Column:
    """VARIANT of the first JSON value in ``text``; NULL when malformed."""
    return F.try_parse_json(text)


def parse_whole(text: Column) -> Column:
    """VARIANT of ``text`` if it is one JSON value with nothing after it; else NULL.

    The text is parsed as the first item of a list that ends with the text's own
    hash. Whatever the text adds after its value, the second item is then another.
    """
    digest = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), digest.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(listed, "$[1]", "long") == digest, F.variant_get(listed, "$[0]", "variant"))


def field(doc: Column, name: str) -> Column:
    """The field as VARIANT; SQL NULL when absent, a variant null when JSON null."""
    return F.variant_get(doc, f"$.{name}", "variant")


def raw(doc: Column, name: str) -> Column:
    """The field's JSON text (``"a"``, ``12``, ``true``, ``null``...); NULL when absent.

    A decimal keeps a decimal point, so that ``12.0`` differs from ``12``.
    """
    value = F.to_json(field(doc, name))
    return F.when(_whole_decimal(doc, name), F.concat(value, F.lit(".0"))).otherwise(value)


def _whole_decimal(doc: Column, name: str) -> Column:
    return (F.schema_of_variant(field(doc, name)).startswith("DECIMAL")
            & F.to_json(field(doc, name)).rlike(JSON_INTEGER))


def present(doc: Column, name: str) -> Column:
    """True when the key exists, even with a JSON null value."""
    return field(doc, name).isNotNull()


def is_string(raw_json: Column) -> Column:
    return raw_json.startswith('"')


def is_number(raw_json: Column) -> Column:
    return raw_json.rlike(JSON_NUMBER)


def text(doc: Column, name: str) -> Column:
    """The field as text: strings unquoted, other values in their JSON form.

    NULL when the key is absent or JSON null.
    """
    value = F.variant_get(doc, f"$.{name}", "string")
    whole_decimal = value.rlike(JSON_INTEGER) & F.schema_of_variant(field(doc, name)).startswith("DECIMAL")
    return F.when(whole_decimal, F.concat(value, F.lit(".0"))).otherwise(value)


def truncate_to_int(number_text: Column) -> Column:
    """Numeric text truncated toward zero to a 32-bit int; NULL when not numeric."""
    return F.trim(number_text).try_cast("double").try_cast("int")


def coerce_int(raw_json: Column, as_text: Column, default: int = 0) -> Column:
    """Integer coercion in the manner of a lenient JSON reader.

    Takes a field's JSON text and string value. A JSON integer is kept, a
    decimal is truncated toward zero, text holding a number is read the same
    way, true gives 1 and false 0; null, other text, arrays and objects give
    ``default``.
    """
    return (F.when(raw_json == "true", F.lit(1))
            .when(raw_json == "false", F.lit(0))
            .when(is_string(raw_json), F.coalesce(truncate_to_int(as_text), F.lit(default)))
            .when(is_number(raw_json), F.coalesce(truncate_to_int(raw_json), F.lit(default)))
            .otherwise(F.lit(default)))


def coerce_bool(raw_json: Column, as_text: Column) -> Column:
    """Boolean coercion: JSON true, the text ``true``, or a nonzero JSON integer."""
    return F.coalesce(
        (raw_json == "true")
        | (is_string(raw_json) & (F.trim(as_text) == "true"))
        | (raw_json.rlike(JSON_INTEGER) & ~raw_json.rlike(r"^-?0+$")),
        F.lit(False))


def coerce_text(raw_json: Column, as_text: Column, default: Column | str) -> Column:
    """Field text, or ``default`` when the field is absent or JSON null."""
    default_col = default if isinstance(default, Column) else F.lit(default)
    return F.coalesce(F.when(raw_json != "null", as_text), default_col)
