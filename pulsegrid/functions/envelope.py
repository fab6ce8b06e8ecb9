"""Declared schema of database change envelopes and the column functions of change routing.

A change envelope is one JSON object:
``{"data": [{row image}...], "database", "es", "id", "isDdl", "mysqlType",
"old", "pkNames": ["id"], "sql", "table", "ts", "type"}``. Row images may
hold any columns, so ``data`` is read as ``ARRAY<VARIANT>``: values keep their
JSON types and exact digits (a 20-digit decimal is not rounded to a double).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.functions.nested_json import json_value
from pulsegrid.functions.pagelog import integer_text_to_long
from pulsegrid.functions.projection import evaluate_once

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("table", T.VariantType()),
    T.StructField("type", T.StringType()),
    T.StructField("pkNames", T.ArrayType(T.StringType())),
    T.StructField("data", T.ArrayType(T.VariantType())),
    T.StructField("old", T.ArrayType(T.VariantType())),
    T.StructField("isDdl", T.BooleanType()),
    T.StructField("database", T.StringType()),
    T.StructField("es", T.StringType()),
    T.StructField("ts", T.StringType()),
])

# The tables routed to the dimension store; every other table is a fact.
# Names compare exactly, so USER_INFO is a fact table.
DIM_TABLES = ("user_info", "sku_info", "base_province")

# The three data-manipulation operations and their one-letter codes.
DML_CODES = {"INSERT": "I", "UPDATE": "U", "DELETE": "D"}

def envelope_columns(messages: DataFrame) -> DataFrame:
    """Parsed envelopes: message id, arrival, JSON-object flag and typed envelope fields."""
    e = evaluate_once(messages.withColumn("e", json_value(F.col("value"), ENVELOPE_SCHEMA)), ["e"])
    table = F.when(F.schema_of_variant("e.table") == "STRING", F.try_variant_get("e.table", "$", "string"))
    return evaluate_once(e.select(
        "topic", "partition", "offset", F.col("timestamp").alias("arrival"), "value",
        F.col("e").isNotNull().alias("is_object"),
        table.alias("table_name"),
        F.col("e.type").alias("op_type"),
        F.col("e.isDdl").alias("is_ddl"),
        F.col("e.pkNames").alias("pk_names"),
        F.col("e.data").alias("data"),
        F.col("e.old").alias("old"),
        integer_text_to_long(F.col("e.es")).alias("es"),
        integer_text_to_long(F.col("e.ts")).alias("ts")),
        ["is_object", "table_name", "op_type", "is_ddl", "pk_names", "data", "old", "es", "ts"])


def has_table() -> Column:
    return F.coalesce(F.length(F.col("table_name")) > 0, F.lit(False))


def is_dim_table(table: Column | None = None, dim_tables: tuple[str, ...] = DIM_TABLES) -> Column:
    return (table if table is not None else F.col("table_name")).isin(*dim_tables)


def branch(dim_tables: tuple[str, ...] = DIM_TABLES) -> Column:
    """'dim', 'fact' or 'reject' from the table name alone."""
    return (F.when(~F.col("is_object") | ~has_table(), F.lit("reject"))
            .when(is_dim_table(dim_tables=dim_tables), F.lit("dim"))
            .otherwise(F.lit("fact")))


def op_code(op_type: Column | None = None) -> Column:
    """I, U or D for exactly INSERT, UPDATE, DELETE; null for anything else."""
    t = op_type if op_type is not None else F.col("op_type")
    expr = F.lit(None).cast("string")
    for name, code in reversed(list(DML_CODES.items())):
        expr = F.when(t == name, F.lit(code)).otherwise(expr)
    return expr


def fact_topic(table: Column, op_type: Column, code: Column) -> Column:
    """``DWD_<TABLE><TYPE>_<code>``, e.g. DWD_ORDER_INFOINSERT_I (no separator before the type)."""
    return F.concat(F.lit("DWD_"), F.upper(table), op_type, F.lit("_"), code)


def store_key(table: Column, pk: Column) -> Column:
    """``MID:<TABLE>:<pk>``; null when the key value is null."""
    return F.concat(F.lit("MID:"), F.upper(table), F.lit(":"), pk)


def image_value_as_text(image: Column, name: Column) -> Column:
    """The image's value for column ``name`` as text: a string as is, a number as its literal.

    The common key name ``id`` is read with a fixed-path lookup; other names
    go through a map view of the image.
    """
    fast = F.try_variant_get(image, "$.id", "string")
    generic = F.try_variant_get(
        F.try_element_at(image.try_cast(T.MapType(T.StringType(), T.VariantType())), name),
        "$", "string")
    return F.when(name == "id", fast).otherwise(generic)


def first_pk_name() -> Column:
    return F.get(F.col("pk_names"), 0)


def image_json(image: Column) -> Column:
    """Row image as JSON text, values and JSON types kept exactly."""
    return F.to_json(image)
