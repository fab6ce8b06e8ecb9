"""Nested-JSON queries: nation documents and film records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators import nested
from pulsegrid.sources.tables import read_table


def nested_json_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    return nested.nation_documents(read_table(spark, base_dir, "nation"), read_table(spark, base_dir, "region"),
                                   read_table(spark, base_dir, "supplier"))


def nested_json_extract(spark: SparkSession, base_dir: str, path: str = "$.actors[1].name") -> DataFrame:
    return nested.extract_path(read_table(spark, base_dir, "film_json"), "doc_id", "body", path)


def nested_json_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return nested.decode_films(read_table(spark, base_dir, "film_json"))


def film_actor_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return nested.film_actors(read_table(spark, base_dir, "film_json"))
