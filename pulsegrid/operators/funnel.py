"""Daily shopping funnel: accounts that viewed products, filled the cart, ordered and paid.

Each feed is read once and reduced to flags per day and account; one grouped pass over the flags of both counts the steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.functions.pagelog import is_valid, parse_page_log
from pulsegrid.functions.timefmt import local_day
from pulsegrid.operators import cdc

STEPS = ["viewed", "carted", "ordered", "paid"]
PAID = "1002"


def view_flags(page_log: DataFrame) -> DataFrame:
    """Product views, and whether the view put the product in the cart."""
    j = parse_page_log(page_log, T.StructField("actions", T.VariantType())).where(is_valid() & F.col("j.common.uid").isNotNull() & (F.col("j.page.page_id") == "good_detail"))
    actions = F.try_variant_get("j.actions", "$", "array<variant>")
    carted = F.exists(actions, lambda a: F.coalesce(F.try_variant_get(a, "$.action_id", "string") == "cart_add", F.lit(False)))
    return j.select(local_day(F.col("ts")).alias("dt"), F.col("j.common.uid").alias("account"), F.lit(True).alias("viewed"), F.coalesce(carted, F.lit(False)).alias("carted"))


def order_flags(change_log: DataFrame) -> DataFrame:
    """Orders by the day and account of their insert, and whether a later update ever had them paid."""
    e = cdc.parsed_envelopes_with_copies(change_log).where(F.col("is_object") & (F.lower("table_name") == "order_info") & F.col("op_type").isin("INSERT", "UPDATE"))
    text = {c: F.try_variant_get("image", f"$.{c}", "string") for c in ("id", "user_id", "create_time", "order_status")}
    rows = cdc.explode_images(e).select(
        text["id"].alias("id"), F.when(text["id"].isNull(), F.struct("partition", "offset", "row_pos")).alias("unnamed"),
        F.when(F.col("op_type") == "INSERT", F.struct(F.substring(text["create_time"], 1, 10).alias("dt"), text["user_id"].alias("account"))).alias("placed"),
        ((F.col("op_type") == "UPDATE") & F.col("id").isNotNull() & (text["order_status"] == PAID)).alias("paid"))
    orders = rows.groupBy("id", "unnamed").agg(F.collect_set("placed").alias("placed"), F.coalesce(F.max("paid"), F.lit(False)).alias("paid"))
    return orders.select(F.explode("placed").alias("placed"), "paid").select("placed.dt", "placed.account", F.lit(True).alias("ordered"), "paid")


def daily_funnel(page_log: DataFrame, change_log: DataFrame) -> DataFrame:
    """Per day with views, the distinct accounts that viewed, and how many of these took each further step that day."""
    flags = view_flags(page_log).unionByName(order_flags(change_log), allowMissingColumns=True)
    accounts = flags.groupBy("dt", "account").agg(*[F.coalesce(F.max(s), F.lit(False)).alias(s) for s in STEPS]).where("viewed")
    return accounts.groupBy("dt").agg(*[F.count_if(F.col(s)).alias(s) for s in STEPS])
