import random
import re
from collections import Counter

from texts import ODD_TEXTS, documents, prose

from pulsegrid.llm import quality_rules


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(7)
    texts = [prose(rng, rng.randint(1, 200), v) for v in (2, 5, 400) for _ in range(8)] + ODD_TEXTS[:-1]
    texts += ["a b c a b c a b", "x\nx\n x\n\n\ny\nx", "#1 $$ <a> | 🙂🙂", "a a a a", "w1 w2 " * 10_000]
    rows = {r["doc_id"]: r for r in quality_rules.measures(documents(spark, texts)).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for i, text in enumerate(texts):
        assert tuple(rows[i][n] for n in names) == expected(text), text


def test_thresholds_decide_and_name_the_failed_rules(spark):
    good = " ".join(f"the fox{i} of hill{i} ran" for i in range(20))
    texts = [good, good + " #" * 30, "short text", None, "\n".join(["fox and the hill"] * 30), good.replace("the", "teh").replace("of", "fo")]
    rows = [r["failed_rules"] for r in quality_rules.judge(documents(spark, texts)).orderBy("doc_id").collect()]
    assert rows[0] == [] and rows[1] == ["symbols"] and "length" in rows[2] and "length" in rows[3]
    assert {"repeated_lines", "repeated_wording"} <= set(rows[4]) and rows[5] == ["stop_words"]
    assert quality_rules.judge(documents(spark, texts).limit(0)).count() == 0


def test_runs_without_python_on_the_executors(spark):
    plan = quality_rules.judge(documents(spark, ["a"]))._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan.replace("Scan ExistingRDD", ""))
