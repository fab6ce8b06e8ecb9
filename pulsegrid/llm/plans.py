"""One function per text-preparation job, taking ``(spark, data_folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm import (context_tree, decontaminate, hard_negatives, language_id, license_scan, near_dedup, piece_codec, quality_rules,
                           sentence_dedup, source_mix, suffix_dedup, token_alignment, url_filter)
from pulsegrid.llm.tables import content_key
from pulsegrid.sources.tables import read_table


URL_RULES = [url_filter.Rule("net/", "block"), url_filter.Rule("example.net/en/", "allow"),
             url_filter.Rule("example.com/de/", "block"), url_filter.Rule("org/fr/", "allow")]


def id_remainder(divisor: int) -> Column:
    """The remainder of the id's CRC-32, which splits documents into fixed folds."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text less the passages that occur earlier in the corpus."""
    cut = sentence_dedup.drop_repeated_sentences(read_table(spark, data_dir, "documents"))
    return cut.select("row.doc_id", "text", "removed_words")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document repeats ten-word windows of benchmark items, and which items."""
    found = decontaminate.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = decontaminate.hit_words()
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
                        "items", "near_items")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder(4) == 2, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", content_key().alias("key"), "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mixture by source weights takes from each document."""
    mixed = source_mix.mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on two-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page's URL: by rule, else by a model that learnt from URLs the rules decide."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    ruled = url_filter.with_rule(url_filter.with_parts(pages), URL_RULES).where("rule is not null")
    model = url_filter.fit(ruled.select("host", "path", F.col("rule_verdict").alias("verdict")))
    return url_filter.judge(pages, URL_RULES, model)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text less the passages of 50 words or more that occur earlier in the corpus."""
    cut = suffix_dedup.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("row.doc_id", "text", "removed_words")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of all documents, with where they stand and how their wording differs."""
    return license_scan.scan(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a context-tree model and a word-level baseline."""
    docs = read_table(spark, data_dir, "documents")
    return context_tree.score(docs.select("doc_id", "text", F.coalesce(id_remainder(10) == 0, F.lit(False)).alias("held_out")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    judged = quality_rules.judge(read_table(spark, data_dir, "documents"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), (F.col("kept") & ~base_failed).alias("kept"), "failed_rules")


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; one label in seven is moved on, so that some neighbours have another label."""
    rows = read_table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)


def piece_encoding(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every text encoded with a SentencePiece vocabulary and decoded again, as counts and digests."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = piece_codec.decode(piece_codec.encode(read_table(spark, data_dir, "documents"), model), model)
    return texts.select("doc_id", piece_codec.id_count().alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every text, and how common its token pairs are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                    os.path.join(folder, "piece_bpe_32k.model"), digest=True)
    found = token_alignment.with_pair_counts(aligned)
    return found.select("doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))
