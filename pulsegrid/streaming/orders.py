"""Streaming join of order lines with their orders and products, whichever arrives first.

Lines and orders are two streams over the change topic. Both wait in the join's checkpointed state, so a line finds its order
in any later micro-batch, also after a restart. Joined records go to an exactly-once file sink.

An id can be inserted again with another image; the one with the least source position shows the order as placed. As it may be
known only later, or belong to an order that never comes, each line is also written once on arrival without its order, and
:func:`wide_view` picks each line's record by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions import envelope as env
from pulsegrid.operators import cdc

_ORDER = ["user_id", "province_id", "order_amount"]
_PRODUCT = ["tm_id", "category3_id"]
_LINE = ["order_id", "sku_id", "sku_num", "line_amount"]


def whole_number(image: Column, field: str) -> Column:
    return F.try_variant_get(image, f"$.{field}", "string").try_cast("bigint")


def amount(image: Column, field: str) -> Column:
    return F.try_variant_get(image, f"$.{field}", "decimal(38,2)")


def inserted_images(messages: DataFrame, table: str, position: str) -> DataFrame:
    """``image`` and source position of each row inserted into ``table`` (any letter case), once however often its message is delivered."""
    e = env.envelope_columns(messages).where(F.col("is_object") & (F.lower("table_name") == table) & (F.col("op_type") == "INSERT"))
    rows = cdc.explode_images(e)
    return rows.select(F.struct("partition", "offset", "row_pos").alias(position), "image")


def placed_lines(messages: DataFrame) -> DataFrame:
    image = F.col("image")
    lines = inserted_images(messages, "order_detail", "line_at").select(
        whole_number(image, "id").alias("detail_id"), whole_number(image, "order_id").alias("order_id"), whole_number(image, "sku_id").alias("sku_id"),
        whole_number(image, "sku_num").alias("sku_num"), amount(image, "split_total_amount").alias("line_amount"), "line_at")
    return lines.where("detail_id is not null").dropDuplicates(["detail_id", "line_at"])


def placed_orders(messages: DataFrame) -> DataFrame:
    image = F.col("image")
    orders = inserted_images(messages, "order_info", "order_at").select(
        whole_number(image, "id").alias("order_id"), whole_number(image, "user_id").alias("user_id"),
        whole_number(image, "province_id").alias("province_id"), amount(image, "total_amount").alias("order_amount"), "order_at")
    return orders.where("order_id is not null").dropDuplicates(["order_id", "order_at"])


def wide_records(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Each line when it arrives, with ``order_at`` null, and again with its order and product once both are there."""
    lines = placed_lines(messages)
    attributes = products.select(F.col("id").alias("sku_id"), *[F.col(c).cast("bigint").alias(c) for c in _PRODUCT])
    joined = lines.join(placed_orders(messages), "order_id").join(attributes, "sku_id", "left")
    return joined.unionByName(placed_lines(messages), allowMissingColumns=True)


def wide_view(records: DataFrame) -> DataFrame:
    """One row per line whose order is known, as both were first inserted."""
    kept = ["order_at", *_LINE, *_ORDER, *_PRODUCT]
    first = records.groupBy("detail_id").agg(F.min(F.struct("line_at", F.col("order_at").isNull().alias("waits"), *kept)).alias("first"))
    return first.where(~F.col("first.waits")).select("detail_id", *[f"first.{c}" for c in [*_LINE, *_ORDER, *_PRODUCT]])
