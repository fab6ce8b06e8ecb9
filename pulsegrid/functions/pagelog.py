"""Declared schema and validation of page-log messages.

A page-log message value is one JSON object:
``{"common": {...}, "page": {...} | "start": {...}, "displays": [...],
"actions": [...], "err": {...}, "ts": <epoch ms>}``. The leaf fields that jobs
read are taken as text so that a field of an unexpected JSON type never voids
its neighbours; numbers are cast afterwards with ``try_cast``.

A message is *valid* when its value is a JSON object with a non-null
``common.mid`` and a ``ts`` that is an integer or a string of digits. A valid
message is a *session entry* when it carries a page object whose
``last_page_id`` is absent, null or exactly the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.functions.nested_json import json_value
from pulsegrid.functions.projection import evaluate_once

_S = T.StringType()


def _struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, _S) for n in names])


PAGE_LOG_SCHEMA = T.StructType([
    T.StructField("common", _struct("ar", "ba", "ch", "is_new", "md", "mid", "os", "uid", "vc")),
    T.StructField("page", _struct("page_id", "last_page_id", "during_time", "item", "item_type",
                                  "source_type")),
    T.StructField("start", _struct("entry", "loading_time")),
    T.StructField("err", _struct("error_code", "msg")),
    T.StructField("ts", T.VariantType()),
])

# Rejection reasons, in the order they are tested.
MALFORMED_JSON = "malformed_json"
MISSING_MID = "missing_mid"
MISSING_TS = "missing_ts"
BAD_TS = "bad_ts"


def integer_text_to_long(raw: Column) -> Column:
    """BIGINT when the text is an integer (optionally signed), else null."""
    return F.when(raw.rlike(r"^-?[0-9]+$"), raw.try_cast("bigint"))


def parse_page_log(messages: DataFrame, *more_fields: T.StructField) -> DataFrame:
    """Adds ``j`` (the parsed value), ``is_object``, ``ts`` (BIGINT or null) and ``reason``.

    ``reason`` is null for valid messages, else the first rejection reason
    that applies: malformed_json, missing_mid, missing_ts, bad_ts. ``more_fields`` are read besides the declared ones.
    """
    schema = T.StructType([*PAGE_LOG_SCHEMA.fields, *more_fields])
    df = evaluate_once(messages.withColumn("j", json_value(F.col("value"), schema)), ["j"])
    is_obj = F.col("j").isNotNull()
    ts_raw = F.try_variant_get("j.ts", "$", "string")
    digits = F.when((F.schema_of_variant("j.ts") == "BIGINT") | ts_raw.rlike(r"^[0-9]+\z"), ts_raw)
    ts = digits.try_cast("bigint")
    reason = (F.when(~is_obj, F.lit(MALFORMED_JSON))
              .when(F.col("j.common.mid").isNull(), F.lit(MISSING_MID))
              .when(ts_raw.isNull(), F.lit(MISSING_TS))
              .when(F.col("ts").isNull(), F.lit(BAD_TS)))
    return evaluate_once(df.withColumn("is_object", is_obj).withColumn("ts", ts).withColumn("reason", reason),
                         ["j", "is_object", "ts", "reason"])


def is_session_entry() -> Column:
    """A page object is present and its ``last_page_id`` is absent, null or exactly ""."""
    page = F.col("j.page")
    return page.isNotNull() & (F.coalesce(page["last_page_id"], F.lit("")) == "")


def is_valid() -> Column:
    return F.col("reason").isNull()


def common_fields() -> list[Column]:
    return [F.col(f"j.common.{c}").alias(c) for c in ("mid", "uid", "ar", "ch", "vc")]
