import random

from pyspark.sql import functions as F

from pulsegrid.llm.url_filter import Rule, fit, judge, with_parts

RULES = [Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("org/fr/", "allow")]


def table(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' as host", "'y' as rule")


def test_longest_rule_decides_on_host_and_path(spark):
    urls = ["http://A.Example.NET/en/1?x", "https://example.net/de/", "http://anet/", "ftp://sub.org/fr/a#b", "http://x.net?q=/en/",
            None, "no scheme/net/", "http://É.org/FR/", "http://notexample.net/en/"]
    rows = judge(table(spark, urls), RULES, "allow").orderBy("page_id").collect()
    assert [(r["host"], r["path"]) for r in rows] == [
        ("a.example.net", "/en/1"), ("example.net", "/de/"), ("anet", "/"), ("sub.org", "/fr/a"), ("x.net", ""),
        ("", ""), ("", ""), ("É.org", "/FR/"), ("notexample.net", "/en/")]
    assert [r["rule"] for r in rows] == ["example.net/en/", "net/", None, "org/fr/", None, None, None, None, "net/"]
    assert [r["verdict"] for r in rows] == ["allow", "block", "allow", "allow", "allow", "allow", "allow", "allow", "block"]


def test_model_tells_unseen_urls_apart(spark):
    rng = random.Random(1)
    # made-up hosts: the bad ones advertise, the good ones don't
    bad = lambda: f"http://{rng.choice(['cheap', 'free', 'win'])}-{rng.choice(['pills', 'casino', 'loans'])}{rng.randrange(999)}.com/buy/{rng.randrange(99)}"
    good = lambda: f"http://{rng.choice(['city', 'school', 'library'])}{rng.randrange(999)}.com/news/{rng.randrange(99)}"
    rows = [(rng.choice([(bad, "block"), (good, "allow")])) for _ in range(300)]
    urls = [make() for make, _ in rows]
    labelled = spark.createDataFrame([(u, v) for u, (_, v) in zip(urls, rows)], "url string, verdict string")
    model = fit(with_parts(labelled))
    fresh = [(make(), verdict) for make, verdict in rows]
    found = judge(table(spark, [u for u, _ in fresh]), [], model).orderBy("page_id").collect()
    assert sum(r["verdict"] == v for r, (_, v) in zip(found, fresh)) > 0.97 * len(fresh)


def test_missing_labels_and_empty_tables(spark):
    urls = with_parts(table(spark, ["http://a.b/c"])).selectExpr("host", "path", "'block' as verdict")
    assert fit(urls) == "block" and fit(urls.limit(0)) == "allow"
    assert judge(table(spark, ["x"]).limit(0), RULES, "allow").count() == 0


def test_two_urls_repeated_without_end_still_make_a_model(spark):
    urls = with_parts(spark.range(300_000).selectExpr("if(id % 2 = 0, 'http://good.com/a', 'http://bad.com/b') as url"))
    model = fit(urls.withColumn("verdict", F.when(F.col("host") == "bad.com", "block").otherwise("allow")))
    found = judge(table(spark, ["http://good.com/a", "http://bad.com/b"]), [], model).orderBy("page_id").collect()
    assert [r["verdict"] for r in found] == ["allow", "block"]
