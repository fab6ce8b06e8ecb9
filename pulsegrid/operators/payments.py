"""Reconciliation of orders with their payments, both rebuilt from the change feed in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions import envelope as env
from pulsegrid.operators import cdc

PAYMENT_SUCCEEDED = "1602"
PAID_ORDER = ("1002", "1004")


def current_rows(change_log: DataFrame, tables: tuple[str, ...]) -> DataFrame:
    """The last image of each table and id (any letter case), without rows whose last change is a delete."""
    e = cdc.parsed_envelopes_with_copies(change_log).where(F.col("is_object") & F.lower("table_name").isin(*tables) & env.op_code().isNotNull())
    text = {c: F.try_variant_get("image", f"$.{c}", "string") for c in ("id", "order_id", "order_status", "payment_status")}
    rows = cdc.explode_images(e).select(
        F.lower("table_name").alias("table_name"), text["id"].try_cast("bigint").alias("id"), "partition", "offset", "row_pos", "op_type",
        text["order_id"].try_cast("bigint").alias("order_id"), text["order_status"].alias("order_status"), text["payment_status"].alias("payment_status"),
        F.try_variant_get("image", "$.total_amount", "decimal(38,2)").alias("amount")).where("id is not null")
    fields = ["op_type", "order_id", "order_status", "payment_status", "amount"]
    last = rows.groupBy("table_name", "id").agg(F.max(F.struct("partition", "offset", "row_pos", *fields)).alias("last"))
    return last.select("table_name", "id", *[f"last.{c}" for c in fields]).where("op_type <> 'DELETE'")


def reconcile_payments(change_log: DataFrame) -> DataFrame:
    """One row per order that exists or has a successful payment, with what is wrong about it, if anything."""
    rows = current_rows(change_log, ("order_info", "payment_info"))
    is_order = F.col("table_name") == "order_info"
    sides = rows.where(is_order | (F.col("payment_status") == PAYMENT_SUCCEEDED)).select(
        F.when(is_order, F.col("id")).otherwise(F.col("order_id")).alias("order_id"), is_order.alias("is_order"), "order_status", "amount")
    both = sides.where("order_id is not null").groupBy("order_id").agg(
        F.max("is_order").alias("exists"), F.max(F.when(F.col("is_order"), F.col("order_status"))).alias("order_status"),
        F.max(F.when(F.col("is_order"), F.col("amount"))).alias("order_amount"), F.count_if(~F.col("is_order")).alias("payments"),
        F.sum(F.when(~F.col("is_order"), F.col("amount"))).cast("decimal(38,2)").alias("paid_amount"))
    due, paid = F.coalesce(F.col("order_status").isin(*PAID_ORDER), F.lit(False)), F.col("payments") > 0
    equal = F.coalesce(F.col("order_amount") == F.col("paid_amount"), F.lit(False))
    result = (F.when(~F.col("exists"), "no_order").when(due & ~paid, "not_paid").when(~due & paid, "unexpected_payment")
              .when(paid & ~equal, "amount_differs").otherwise("ok"))
    return both.select("order_id", "order_status", "order_amount", "payments", "paid_amount", result.alias("result"))
