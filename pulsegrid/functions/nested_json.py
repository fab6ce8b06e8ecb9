"""Nested JSON: encoding structs and arrays of structs, schema-less path reads, typed decoding.

Schema-less reads parse the text once into a VARIANT (null for invalid JSON) and
navigate it with ``try_variant_get``, which also casts (a rating written as "8.5" reads as the double 8.5).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_value(text: Column, data_type: T.DataType) -> Column:
    """The single JSON value a text consists of, read as ``data_type``; null for anything else.

    Spark's parser stops after the first value and ignores what follows. The text is
    therefore read as the first of two members of an object, the second named by a hash of
    the text. A text that holds more than one value, or closes the object itself, can't
    leave exactly these two, as it would have to contain its own hash.
    """
    seal = F.xxhash64(text).cast("string")
    members = F.from_json(F.concat(F.lit('{"":'), text, F.lit(',"'), seal, F.lit('":null}')), T.MapType(T.StringType(), data_type), _STRICT)
    return F.get(F.transform(F.array(members), lambda m: F.when((F.size(m) == 2) & F.map_contains_key(m, seal), F.get(F.map_values(m), F.lit(0)))), F.lit(0))


def parse_object(text: Column) -> Column:
    """VARIANT of a JSON object; null for null, invalid JSON or a non-object root."""
    return F.when(F.ltrim(text).startswith("{"), json_value(text, T.VariantType()))


def path_text(variant: Column, path: str) -> Column:
    """Text at a JSON path (e.g. ``$.actors[1].name``); null when absent."""
    return F.try_variant_get(variant, path, "string")


def typed(variant: Column, path: str, type_ddl: str) -> Column:
    return F.try_variant_get(variant, path, type_ddl)


def encode(*fields: Column) -> Column:
    """JSON object text of the given named columns (structs and arrays nest); nulls are kept."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
