"""URL filtering: rules for known hosts and paths, a linear model for all other URLs.

The model is a logistic regression on hashed character n-grams of host and
path. It learns from a small labelled URL table; URLs that the rules decide can
serve as one, so that the model carries the rules' pattern over to URLs without a
rule.

Defined results: a null URL or one without ``://`` has an empty host and path;
if no label, or only one, was learnt, every URL without a rule gets that label, or
``allow``.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``pattern`` is a host and the start of a path, as in ``example.net/en/``."""

    pattern: str
    verdict: str


def with_parts(urls: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path`` of the column ``url``."""
    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return urls.withColumns({"host": F.translate(part(1), _UPPER, _LOWER), "path": part(2)})


def _fits(rule: Rule) -> Column:
    host, slash, path = rule.pattern.partition("/")
    own = (F.col("host") == host) | F.col("host").endswith(f".{host}")
    return own & F.col("path").startswith(slash + path)


def with_rule(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds ``rule``, the longest pattern that fits host and path, and ``rule_verdict``; both null if none fits."""
    ordered = sorted(rules, key=lambda r: len(r.pattern))
    pick = lambda value: reduce(lambda rest, r: F.when(_fits(r), F.lit(value(r))).otherwise(rest), ordered,
                                F.lit(None).cast("string"))
    return urls.withColumns({"rule": pick(lambda r: r.pattern), "rule_verdict": pick(lambda r: r.verdict)})


def with_grams(urls: DataFrame, lengths: tuple[int, ...] = (3, 4, 5)) -> DataFrame:
    """Adds ``grams``: character n-grams of host and path, each marked with the part it comes from."""
    def of(column: str) -> list[Column]:
        text = F.concat(F.lit("^"), F.col(column), F.lit("$"))
        starts = lambda n: F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1)))
        return [F.transform(starts(n), lambda at: F.concat(F.lit(f"{column}:"), F.substring(text, at, F.lit(n)))) for n in lengths]
    return urls.withColumn("grams", F.concat(*of("host"), *of("path")))


def fit(labelled: DataFrame, max_rows: int = 20_000, features: int = 1 << 14) -> PipelineModel | str:
    """A model from ``labelled`` (host, path, verdict), on about ``max_rows`` of its distinct URLs, each verdict alike; one verdict alone is returned as it is."""
    labelled = labelled.select("host", "path", "verdict").distinct()
    counts = {r["verdict"]: r["count"] for r in labelled.groupBy("verdict").count().collect()}
    if len(counts) < 2:
        return next(iter(counts), "allow")
    share = F.create_map(*[F.lit(x) for verdict, n in counts.items() for x in (verdict, max_rows / len(counts) / n)])[F.col("verdict")]
    draw = F.pmod(F.xxhash64("host", "path"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = with_grams(labelled.where(draw < share)).withColumn("label", (F.col("verdict") == "block").cast("double"))
    stages = [HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True),
              LogisticRegression(regParam=0.001, maxIter=25)]
    return Pipeline(stages=stages).fit(sample.select("grams", "label").coalesce(4).cache())


def judge(urls: DataFrame, rules: list[Rule], model: PipelineModel | str) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``urls`` (page_id, url)."""
    ruled = with_rule(with_parts(urls.select("page_id", "url")), rules)
    if isinstance(model, str):
        guess = ruled.withColumn("guess", F.lit(model))
    else:
        guess = model.transform(with_grams(ruled)).withColumn("guess", F.when(F.col("prediction") > 0.5, "block").otherwise("allow"))
    return guess.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", "guess").alias("verdict"))
