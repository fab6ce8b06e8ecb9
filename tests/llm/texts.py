"""Small made-up documents for the tests: invented words, with near copies, shared passages and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    """Sentences of invented words."""
    out = []
    while words > 0:
        n = min(words, rng.randint(4, 14))
        out.append(" ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n)).capitalize() + rng.choice([".", "!", ".\n"]))
        words -= n
    return " ".join(out)


def edited(rng: random.Random, text: str, edits: int) -> str:
    """A near copy: some words replaced."""
    words = text.split(" ")
    for at in rng.sample(range(len(words)), min(edits, len(words))):
        words[at] = f"x{rng.randrange(10 ** 6)}"
    return " ".join(words)


ODD_TEXTS = [None, "", "  \n\t ", "one", "Two words", "ß ÄÖ é 漢字 🙂", ". . .", "a\x00b\x0bc d", "w1 " * 30_000]


def documents(spark, texts, first_id=0):
    """One row per text, with extra columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"s{i % 3}", None) for i, t in enumerate(texts, first_id)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.selectExpr("*", "'mine' as key", "1 as row", "2 as node", "3 as starts", "4 as copies", "5 as `odd.name`")
