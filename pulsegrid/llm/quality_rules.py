"""Quality rules as one Spark projection: measures of a text against a table of thresholds.

Everything is built from Spark's own functions. Repeated wording is found by
sorting a text's three-word windows by hash and comparing neighbours, so the
work grows with the text's length, not its square.

Defined results: a null or wordless text has every count 0 and fails the base
rule; ratios over nothing are 0.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.projection import evaluate_once
from pulsegrid.llm.source_mix import WORD

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = ("the of to and in is that for with this are was on by it as be not at from "
              "de la le les et des en un une du que est pour dans qui par sur au pas plus "
              "der die und den von zu das mit sich des auf ist im dem nicht ein eine als auch "
              "el los las del se por con una para su al lo como más o").split()


class Threshold(NamedTuple):
    """A text fails the rule if ``measure`` is below ``least`` or above ``most``."""

    rule: str
    measure: str
    least: float | None = None
    most: float | None = None


THRESHOLDS = (
    Threshold("length", "n_words", 50, 1_000_000),
    Threshold("word_length", "word_chars / n_words", 2, 15),
    Threshold("symbols", "n_symbols / n_words", None, 0.1),
    Threshold("stop_words", "n_stop_words", 2),
    Threshold("repeated_lines", "n_dup_lines / n_lines", None, 0.3),
    Threshold("repeated_wording", "n_repeat_words / n_words", None, 0.5),
)


def _repeat_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside three-word windows that occur twice or more in ``words``."""
    window = lambda word, at: F.struct(
        F.xxhash64(word, F.get("words", at + 1), F.get("words", at + 2)).alias("hash"), at.alias("at"))
    docs = evaluate_once(docs.withColumn("windows", F.sort_array(F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))), window))), ["windows"])
    same = lambda w, at: F.coalesce(F.get("windows", at)["hash"] == w["hash"], F.lit(False))
    places = F.transform(F.filter("windows", lambda w, at: same(w, at - 1) | same(w, at + 1)), lambda w: w["at"])
    docs = evaluate_once(docs.withColumn("places", F.sort_array(places)), ["places"])
    fresh = F.transform("places", lambda p, at: F.coalesce(F.least(p - F.get("places", at - 1), F.lit(3)), F.lit(3)))
    return docs.withColumn("n_repeat_words", F.aggregate(fresh, F.lit(0).cast("long"), lambda total, n: total + n))


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts the rules use, for every row of ``docs`` (doc_id, text)."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    docs = _repeat_words(evaluate_once(docs, ["words"]))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = evaluate_once(docs.withColumn("lines", lines), ["lines"])
    counts = {
        "n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")), "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_stop_words": F.size(F.array_intersect("words", F.array(*map(F.lit, STOP_WORDS)))),
        "n_repeat_words": F.col("n_repeat_words")}
    return evaluate_once(docs.select("doc_id", *[c.cast("long").alias(name) for name, c in counts.items()]), list(counts))


def failures(thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """The names of the rules a row of measures fails, compiled from the threshold table."""
    def failed(t: Threshold) -> Column:
        value = F.expr(t.measure.replace(" / ", " / nullif(") + ", 0)" * (" / " in t.measure))
        value = F.coalesce(value.cast("double"), F.lit(0.0))
        bounds = [value < t.least] * (t.least is not None) + [value > t.most] * (t.most is not None)
        return F.when(bounds[0] if len(bounds) == 1 else bounds[0] | bounds[1], F.lit(t.rule))
    return F.array_compact(F.array(*map(failed, thresholds)))


def judge(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """The measures of every row of ``docs`` with ``failed_rules`` and ``kept``."""
    judged = measures(docs).withColumn("failed_rules", failures(thresholds))
    return judged.withColumn("kept", F.size("failed_rules") == 0)
