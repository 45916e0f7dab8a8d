"""Typed reads from JSON text, kept inside the JVM.

Text is parsed once into a VARIANT; each field is then read by path together
with its JSON type, so a number is never mistaken for a string and a quoted
number never for a number.  Key names match exactly, case included.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_NUMBER_SCHEMAS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def key_path(*keys: str) -> str:
    """A variant path to nested object keys; keys may hold blanks or brackets."""
    return "$" + "".join('["' + k + '"]' for k in keys)


def parse_enclosed(text: Column) -> Column:
    """VARIANT of the array [text, hash of the text], for ``object_only``.

    The parser ignores what follows a complete value; inside an array, such
    content either breaks the parse or takes the place of the hash.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"),
                                     F.lit("]")))


def object_only(enclosed: Column, text: Column) -> Column:
    """The text's own VARIANT if ``parse_enclosed`` found exactly one JSON object.

    Null, empty, truncated or non-object text, and text after the object, give
    null; white space around the object is allowed.
    """
    first = F.try_variant_get(enclosed, "$[0]", "variant")
    single = ((F.try_variant_get(enclosed, "$[1]", "bigint") == F.xxhash64(text))
              & F.try_variant_get(enclosed, "$[2]", "variant").isNull())
    return F.when(single & F.schema_of_variant(first).startswith("OBJECT"), first)


def parse_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is one complete JSON object, else null."""
    return object_only(parse_enclosed(text), text)


def kind_of(schema: Column) -> Column:
    """JSON type named by a ``schema_of_variant`` result (see ``json_kind``)."""
    return (F.when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema.isin(*_NUMBER_SCHEMAS) | schema.startswith("DECIMAL"), F.lit("number"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "VOID", F.lit("null")))


def struct_type(fields: dict[str, str]) -> str:
    """DDL of a struct type with exactly these (possibly blank-holding) field names."""
    return "struct<" + ", ".join(f"`{name}`: {t}" for name, t in fields.items()) + ">"


def top_level(variant: Column, keys: list[str]) -> Column:
    """The values of ``keys`` of a VARIANT object as a struct of VARIANTs.

    One traversal of the object; null when the variant is not an object.
    Key names match exactly.
    """
    return F.try_variant_get(variant, "$", struct_type({k: "variant" for k in keys}))


def _at(variant: Column, path: str) -> Column:
    return F.call_function("variant_get", variant, F.lit(path))


def json_kind(variant: Column, path: str) -> Column:
    """JSON type at ``path``: string, number, boolean, object, array or null.

    SQL null means the key is absent (or the variant itself is null).
    """
    return kind_of(F.schema_of_variant(_at(variant, path)))


def string_at(variant: Column, path: str) -> Column:
    """The JSON string at ``path``, or null for any other type."""
    return F.when(json_kind(variant, path) == "string",
                  F.variant_get(variant, path, "string"))


def boolean_at(variant: Column, path: str) -> Column:
    """The JSON boolean at ``path``, or null for any other type."""
    return F.when(json_kind(variant, path) == "boolean",
                  F.variant_get(variant, path, "boolean"))


def number_text_at(variant: Column, path: str) -> Column:
    """Decimal text of the JSON number at ``path``, or null for any other type.

    Reading the number as its exact decimal text lets the caller round once,
    straight to the target width.
    """
    return F.when(json_kind(variant, path) == "number",
                  F.variant_get(variant, path, "string"))
