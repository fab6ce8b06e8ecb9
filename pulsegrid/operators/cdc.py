"""Change-data-capture routing.

Dimension envelopes (tables ``user_info``, ``sku_info``, ``base_province``)
reduce to the latest image per key for a key-value store under
``MID:<TABLE>:<pk>``; every other table is a fact, whose DML rows fan out to
one topic per table and operation.

Order of changes is ``(partition, offset, row_pos)``: messages of one table
stay in one partition in change order, and ``row_pos`` is an image's position
in its envelope. Latest-per-key is a grouped ``max`` over a struct led by that
order, combined map-side, so a key changed millions of times never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions import envelope as env
from pulsegrid.sources.topics import distinct_messages


def envelopes(messages: DataFrame) -> DataFrame:
    """One parsed envelope per distinct message."""
    msgs = messages.select("topic", "partition", "offset", "timestamp", "value")
    return env.envelope_columns(distinct_messages(msgs))


def parsed_envelopes_with_copies(messages: DataFrame) -> DataFrame:
    """Parsed envelopes keeping copies; for order-idempotent reductions (latest image)."""
    return env.envelope_columns(messages)


def ingest(messages: DataFrame) -> DataFrame:
    e = envelopes(messages).where(F.col("is_object") & env.has_table() & F.col("op_type").isNotNull())
    return e.select(
        "partition", "offset", "arrival", "table_name", "op_type", "is_ddl", "pk_names",
        F.when(F.col("data").isNull(), F.lit(0)).otherwise(F.size("data")).cast("int").alias("row_count"),
        "es", "ts",
        F.transform("data", lambda x: F.to_json(x)).alias("images"))


def dim_fact_split(messages: DataFrame, dim_tables: tuple[str, ...] = env.DIM_TABLES) -> DataFrame:
    e = envelopes(messages)
    return e.select("partition", "offset", "table_name", "op_type", env.branch(dim_tables).alias("branch"))


def dml_filter(messages: DataFrame, dim_tables: tuple[str, ...] = env.DIM_TABLES) -> DataFrame:
    """Fact envelopes of exactly INSERT, UPDATE or DELETE, with code and topic."""
    e = envelopes(messages).where(env.branch(dim_tables) == "fact")
    e = e.withColumn("op_code", env.op_code()).where(F.col("op_code").isNotNull())
    return e.select(
        "partition", "offset", "table_name", "op_type", "op_code",
        env.fact_topic(F.col("table_name"), F.col("op_type"), F.col("op_code")).alias("topic"),
        F.when(F.col("data").isNull(), F.lit(0)).otherwise(F.size("data")).cast("int").alias("row_count"))


def explode_images(e: DataFrame) -> DataFrame:
    """One row per element of ``data`` with its 0-based ``row_pos``, in array order."""
    return e.select("*", F.posexplode("data").alias("row_pos", "image")).drop("data")


def explode_rows(messages: DataFrame) -> DataFrame:
    x = explode_images(envelopes(messages).where(F.col("is_object")))
    return x.select("partition", "offset", F.col("row_pos").cast("int").alias("row_pos"),
                    "table_name", "op_type", "pk_names", env.image_json(F.col("image")).alias("image"))


def with_pk(images: DataFrame) -> DataFrame:
    """Adds ``pk`` (value of the first key column, as text) and ``store_key``."""
    pk = F.when(F.size(F.coalesce("pk_names", F.array())) > 0,
                env.image_value_as_text(F.col("image"), env.first_pk_name()))
    return (images.withColumn("pk", pk)
            .withColumn("store_key", env.store_key(F.col("table_name"), F.col("pk"))))


def dim_images(e: DataFrame, dim_tables: tuple[str, ...] = env.DIM_TABLES) -> DataFrame:
    return with_pk(explode_images(e.where(env.branch(dim_tables) == "dim")))


def dim_store_keys(messages: DataFrame) -> DataFrame:
    x = dim_images(envelopes(messages))
    return x.select("partition", "offset", F.col("row_pos").cast("int").alias("row_pos"), "pk", "store_key")


def latest_images(images: DataFrame) -> DataFrame:
    """Per ``store_key`` the image with the greatest (partition, offset, row_pos)."""
    keyed = images.where(F.col("pk").isNotNull())
    last = keyed.groupBy("store_key").agg(F.max(F.struct(
        "partition", "offset", "row_pos", "table_name", "pk", "op_type",
        env.image_json(F.col("image")).alias("value"))).alias("_last"))
    return last.select(
        "store_key", F.col("_last.table_name").alias("table_name"), F.col("_last.pk").alias("pk"),
        F.col("_last.op_type").alias("op_type"), F.col("_last.value").alias("value"),
        F.col("_last.partition").alias("src_partition"), F.col("_last.offset").alias("src_offset"),
        F.col("_last.row_pos").cast("int").alias("row_pos"))


def dim_latest_state(messages: DataFrame, dim_tables: tuple[str, ...] = env.DIM_TABLES) -> DataFrame:
    """Last image per dimension key over every operation type (a delete stores its image).

    ``dim_tables`` narrows the tables reduced, so a caller that needs one
    dimension shuffles only that table's images.
    """
    out = latest_images(dim_images(parsed_envelopes_with_copies(messages), dim_tables))
    return out.select("table_name", "pk", "store_key", "op_type", "value",
                      "src_partition", "src_offset", "row_pos")


def dim_latest_state_with_deletes(messages: DataFrame) -> DataFrame:
    """Last DML image per key; a key whose last change is a DELETE is absent."""
    e = parsed_envelopes_with_copies(messages).where(env.op_code().isNotNull())
    out = latest_images(dim_images(e)).where(F.col("op_type") != "DELETE")
    return out.select("store_key", "table_name", "pk", "value")


def fact_rows(e: DataFrame, dim_tables: tuple[str, ...] = env.DIM_TABLES) -> DataFrame:
    """Images of fact envelopes of exactly INSERT, UPDATE or DELETE, with their topic."""
    f = e.where(env.branch(dim_tables) == "fact").withColumn("op_code", env.op_code()).where(F.col("op_code").isNotNull())
    x = explode_images(f)
    return x.select(
        env.fact_topic(F.col("table_name"), F.col("op_type"), F.col("op_code")).alias("topic"),
        env.image_json(F.col("image")).alias("value"),
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
        F.col("row_pos").cast("int").alias("row_pos"),
        "table_name", "op_type", "op_code", "arrival", "ts")


def fact_routing(messages: DataFrame) -> DataFrame:
    return fact_rows(envelopes(messages)).select("topic", "value", "src_partition", "src_offset", "row_pos")


def store_refresh(store: DataFrame, latest: DataFrame) -> DataFrame:
    """The key-value store after upserting the latest images: whole values replace.

    Stored and new rows are unioned with a source rank and grouped by key, so
    the change feed behind ``latest`` is evaluated once and each key (unique on
    either side) meets at most two rows in one shuffle.
    """
    new = latest.select(F.col("store_key").alias("key"), "value", F.lit(1).alias("_src"))
    both = store.select("key", "value", F.lit(0).alias("_src")).unionByName(new)
    merged = both.groupBy("key").agg(F.max(F.struct("_src", "value")).alias("_w"))
    return merged.select("key", F.col("_w.value").alias("value"))


def route_changes(messages: DataFrame, dim_tables: tuple[str, ...] = env.DIM_TABLES) -> DataFrame:
    """Both outputs of the router: latest dimension images and routed fact rows."""
    return routed(envelopes(messages), dim_tables)


def routed(e: DataFrame, dim_tables: tuple[str, ...] = env.DIM_TABLES) -> DataFrame:
    """The router's outputs for parsed envelopes."""
    e = e.where(F.col("is_object") & env.has_table())
    dims = latest_images(dim_images(e, dim_tables)).select(
        F.lit("dim").alias("kind"), F.col("store_key").alias("target"), "value",
        "src_partition", "src_offset", "row_pos")
    facts = fact_rows(e, dim_tables).select(F.lit("fact").alias("kind"), F.col("topic").alias("target"), "value",
                                "src_partition", "src_offset", "row_pos")
    return dims.unionByName(facts)


def rejects(messages: DataFrame, dim_tables: tuple[str, ...] = env.DIM_TABLES) -> DataFrame:
    """Envelopes and dimension images the router cannot use, with a reason."""
    return rejected(envelopes(messages), dim_tables)


def rejected(e: DataFrame, dim_tables: tuple[str, ...] = env.DIM_TABLES) -> DataFrame:
    """The rejects among parsed envelopes."""
    is_dim = env.is_dim_table(dim_tables=dim_tables)
    is_dml = env.op_code().isNotNull()
    pk_missing = F.coalesce(F.size("pk_names"), F.lit(0)) <= 0
    reason = (F.when(~F.col("is_object"), F.lit("malformed_json"))
              .when(~env.has_table(), F.lit("missing_table"))
              .when(F.col("op_type").isNull(), F.lit("missing_type"))
              .when(F.col("data").isNull() & (is_dim | is_dml), F.lit("missing_data"))
              .when(is_dim & pk_missing, F.lit("missing_pk")))
    r = e.withColumn("reason", reason)
    msg_level = r.where(F.col("reason").isNotNull()).select(
        "partition", "offset", F.lit(None).cast("int").alias("row_pos"), "reason", "value")
    rows = with_pk(explode_images(r.where(F.col("reason").isNull() & is_dim)))
    row_level = rows.where(F.col("pk").isNull()).select(
        "partition", "offset", F.col("row_pos").cast("int").alias("row_pos"),
        F.lit("missing_key_value").alias("reason"), "value")
    return msg_level.unionByName(row_level)
