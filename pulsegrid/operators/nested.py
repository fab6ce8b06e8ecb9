"""Nested records: encode a struct with an array of structs, read and decode nested JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.nested_json import encode, parse_object, path_text, typed

FILM_TYPE = {
    "id": "string",
    "name": "string",
    "rating": "double",
    "director": "struct<id:string,name:string>",
    "actors": "array<struct<id:string,name:string>>",
}


def nation_documents(nation: DataFrame, region: DataFrame, supplier: DataFrame) -> DataFrame:
    """One JSON document per nation with its region and its suppliers in key order.

    Suppliers are grouped per nation with a hash aggregate (partial lists are
    built map-side); the document itself holds every supplier of the nation.
    """
    sups = (supplier.groupBy("s_nationkey")
            .agg(F.array_sort(F.collect_list(F.struct(
                F.col("s_suppkey").alias("k"),
                F.col("s_suppkey").cast("string").alias("id"),
                F.col("s_name").alias("name")))).alias("sups")))
    reg = region.select(F.col("r_regionkey"), F.struct(F.col("r_regionkey").cast("string").alias("id"),
                                                       F.col("r_name").alias("name")).alias("region"))
    j = (nation.join(reg, nation.n_regionkey == reg.r_regionkey, "left")
         .join(sups, nation.n_nationkey == sups.s_nationkey, "left"))
    suppliers = F.coalesce(F.transform("sups", lambda s: F.struct(s["id"].alias("id"), s["name"].alias("name"))),
                           F.array().cast("array<struct<id:string,name:string>>"))
    return j.select(F.col("n_nationkey").cast("int").alias("nation_key"),
                    encode(F.col("n_nationkey").cast("string").alias("id"), F.col("n_name").alias("name"),
                           F.col("region"), suppliers.alias("suppliers")).alias("json"))


def extract_path(docs: DataFrame, id_col: str, text_col: str, path: str) -> DataFrame:
    return docs.select(id_col, path_text(parse_object(F.col(text_col)), path).alias("value"))


def decode_films(films: DataFrame) -> DataFrame:
    v = films.select("doc_id", parse_object(F.col("body")).alias("v")).where(F.col("v").isNotNull())
    return v.select("doc_id", *[typed(F.col("v"), f"$.{k}", t).alias(k) for k, t in FILM_TYPE.items()])


def film_actors(films: DataFrame) -> DataFrame:
    """One row per element of a film's actor list, with its 0-based position."""
    v = films.select("doc_id", parse_object(F.col("body")).alias("v"))
    x = v.select("doc_id", path_text(F.col("v"), "$.name").alias("film_name"),
                 F.posexplode(typed(F.col("v"), "$.actors", "array<variant>")).alias("position", "a"))
    return x.select("doc_id", F.col("position").cast("int").alias("position"),
                    path_text(F.col("a"), "$.id").alias("actor_id"),
                    path_text(F.col("a"), "$.name").alias("actor_name"), "film_name")
