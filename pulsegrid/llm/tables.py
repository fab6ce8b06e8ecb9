"""Helpers for document tables: content keys and intermediate results on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.session import scratch_path


def content_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of a row's id and whole text, so repeated ids with other texts stay apart."""
    return F.xxhash64(F.col(doc_id).cast("string"), F.col(doc_id).isNull(), F.col(text), F.col(text).isNull())


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the cluster's shared checkpoint folder and read back.

    A later stage, or a stage run again after a lost executor, reads the files
    instead of computing the rows anew.
    """
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose content key is in ``dropped.key``, with the columns unchanged."""
    rows = docs.select(F.struct("*").alias("row"), content_key().alias("key"))
    return rows.join(dropped.select("key"), "key", "left_anti").select("row.*")
