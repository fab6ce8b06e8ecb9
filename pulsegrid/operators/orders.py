"""Order state rebuilt from the routed ``order_info`` change rows.

Orders are facts: their images arrive on the fact topics of table
``order_info`` (any letter case) for INSERT, UPDATE and DELETE. The current
state of an order is its last image in change order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions import envelope as env
from pulsegrid.operators import cdc

PAID_STATUSES = ("1002", "1004")
CANCELLED_STATUS = "1003"


def _text(field: str) -> Column:
    return F.try_variant_get(F.col("image"), f"$.{field}", "string")


def datetime_utc(v: Column) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text read as UTC, or epoch milliseconds."""
    as_ms = F.try_variant_get(v, "$", "bigint")
    text = F.try_variant_get(v, "$", "string")
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.coalesce(parsed, F.when(text.rlike(r"^[0-9]+$"), F.timestamp_millis(as_ms)))


def order_images(messages: DataFrame) -> DataFrame:
    """Images of order_info DML envelopes, one row per image of a distinct message."""
    e = cdc.envelopes(messages).where(
        F.col("is_object") & (F.lower("table_name") == "order_info") & env.op_code().isNotNull())
    x = cdc.explode_images(e)
    return x.select("partition", "offset", F.col("row_pos").cast("int").alias("row_pos"), "op_type", "es",
                    _text("id").try_cast("bigint").alias("order_id"),
                    _text("order_status").alias("order_status"),
                    _text("user_id").try_cast("bigint").alias("user_id"),
                    _text("province_id").try_cast("bigint").alias("province_id"),
                    F.try_variant_get(F.col("image"), "$.total_amount", "decimal(38,2)").alias("total_amount"),
                    _text("create_time").alias("create_time_text"),
                    datetime_utc(F.try_variant_get(F.col("image"), "$.create_time", "variant")).alias("create_time")
                    ).where(F.col("order_id").isNotNull())


def latest_orders(images: DataFrame) -> DataFrame:
    last = images.groupBy("order_id").agg(F.max(F.struct(
        "partition", "offset", "row_pos", "op_type", "order_status", "user_id", "province_id",
        "total_amount", "create_time", "create_time_text")).alias("_l"))
    return last.select("order_id", *[F.col(f"_l.{c}").alias(c) for c in (
        "order_status", "user_id", "province_id", "total_amount", "create_time", "create_time_text")],
        (F.col("_l.op_type") == "DELETE").alias("deleted"))


def lifecycle(images: DataFrame) -> DataFrame:
    def first_es(cond: Column) -> Column:
        return F.min(F.when(cond, F.struct("partition", "offset", "row_pos", "es")))["es"]
    out = images.groupBy("order_id").agg(
        first_es(F.col("op_type") == "INSERT").alias("created_es"),
        first_es(F.col("order_status") == "1002").alias("paid_es"),
        first_es(F.col("order_status") == "1003").alias("cancelled_es"),
        first_es(F.col("order_status") == "1004").alias("delivered_es"))
    return out.withColumn("minutes_to_pay",
                          ((F.col("paid_es") - F.col("created_es")) / F.lit(60000.0)).cast("double"))


def enrich(orders: DataFrame, user_images: DataFrame, users: DataFrame, provinces: DataFrame) -> DataFrame:
    """Live orders with their user's latest level and gender and their province name.

    User attributes come from the latest change-feed image of the user, else
    from the user table. Both user sides are keyed on the user id and joined
    by shuffle; the province table is small and Spark broadcasts it by size.
    """
    feed_users = user_images.where(F.col("table_name") == "user_info").select(
        F.col("pk").try_cast("bigint").alias("user_id"),
        F.get_json_object("value", "$.user_level").alias("f_level"),
        F.get_json_object("value", "$.gender").alias("f_gender"), F.lit(True).alias("in_feed"))
    table_users = users.select(F.col("id").alias("user_id"), F.col("user_level").alias("t_level"),
                               F.col("gender").alias("t_gender"))
    live = orders.where(~F.col("deleted"))
    j = (live.join(feed_users, "user_id", "left").join(table_users, "user_id", "left")
         .join(provinces.select(F.col("id").alias("province_id"), F.col("name").alias("province_name")),
               "province_id", "left"))
    return j.select("order_id", "order_status", "total_amount", "user_id",
                    F.when(F.col("in_feed"), F.col("f_level")).otherwise(F.col("t_level")).alias("user_level"),
                    F.when(F.col("in_feed"), F.col("f_gender")).otherwise(F.col("t_gender")).alias("gender"),
                    "province_id", "province_name")


def daily_amounts_by_province(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    kept = orders.where(~F.col("deleted") & (F.coalesce(F.col("order_status"), F.lit("")) != CANCELLED_STATUS))
    agg = (kept.groupBy(F.substring("create_time_text", 1, 10).alias("day"), "province_id")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.count(F.when(F.col("order_status").isin(*PAID_STATUSES), 1)).alias("paid_orders"),
                F.sum("total_amount").cast("decimal(38,2)").alias("amount")))
    names = provinces.select(F.col("id").alias("province_id"), F.col("name").alias("province_name"))
    return agg.join(names, "province_id", "left").select(
        "day", "province_id", "province_name", "orders", "paid_orders", "amount")
