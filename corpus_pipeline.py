"""Training-corpus pipeline: from raw documents to a deduplicated, decontaminated mixture.

Every stage takes the documents its predecessor kept and is written to
shared storage before the next one starts. All stages but the last return the
columns of ``documents``; the last one returns them once per copy taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm import decontaminate, language_id, near_dedup, sentence_dedup, source_mix
from pulsegrid.llm.tables import content_key, stored, without_rows
from pulsegrid.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents whose language can be told; texts without letters, or without any part known to the model, go."""
    found = language_id.identify(docs.select("doc_id", content_key().alias("key"), "text"), language_id.fit(docs))
    return without_rows(docs, found.where((F.col("lang_pred") == language_id.UNDETERMINED) | ~F.col("known")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates (five-word shingles, similarity 0.8 or more)."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts sentences of passages that occur in an earlier document."""
    return sentence_dedup.without_repeated_sentences(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a window of a benchmark item."""
    return decontaminate.without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or thins out each source's documents to its share of the mixture."""
    return source_mix.mixed_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
