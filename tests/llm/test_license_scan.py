import random

from texts import ODD_TEXTS, documents, prose

from pulsegrid.llm import license_scan


def test_notices_are_named_and_near_misses_are_not(spark):
    rng = random.Random(3)
    notices = [(name, text) for name, texts in license_scan.TEMPLATES.items() for text in texts]
    texts = [f"{prose(rng, 40)} {text.upper() if i % 2 else text}\n{prose(rng, 60)}" for i, (_, text) in enumerate(notices)]
    texts += ["Released under the XYZ Licence.", prose(rng, 50), *ODD_TEXTS]
    rows = license_scan.scan(documents(spark, texts)).collect()
    found = {r["doc_id"]: r for r in rows}
    assert [found[i]["license"] for i in range(len(notices))] == [name for name, _ in notices]
    assert found[len(notices)]["license"] is None
    assert set(found) == set(range(len(notices) + 1))
    assert all(texts[r["doc_id"]][r["begin"]:r["end"]] for r in rows)
    assert license_scan.scan(documents(spark, texts).limit(0)).count() == 0


def test_differences_list_missing_and_inserted_words():
    wording = "released under the mit license".split()
    assert license_scan.differences(wording, "now released under the new mit license ok".split()) == ["+new"]
    assert license_scan.differences(wording, "released under the license".split()) == ["-mit"]
    assert license_scan.differences(wording, ["other"]) == [f"-{w}" for w in wording]


def test_every_template_lies_in_the_block_of_its_own_cues():
    for texts in license_scan.TEMPLATES.values():
        for text in texts:
            padded = "x " * 300 + text + " y" * 300
            assert any(a <= 600 and b >= 600 + len(text) for a, b in license_scan.blocks(padded)), text


def test_blocks_join_where_they_overlap():
    text = "license " + "x " * 50 + "license " + "y " * 400 + "license"
    assert len(list(license_scan.blocks(text))) == 2


def test_notices_that_stand_close_together_are_all_reported(spark):
    wordings = [(name, text) for name, texts in license_scan.TEMPLATES.items() for text in texts]
    listed = "\n".join(text for _, text in wordings)
    dual = "Licensed under the MIT License. Or: licensed under the Apache License, Version 2.0. Or the XYZ licence."
    found = {0: [], 1: []}
    for r in license_scan.scan(documents(spark, [listed, dual])).orderBy("begin").collect():
        found[r["doc_id"]].append((r["license"], (listed, dual)[r["doc_id"]][r["begin"]:r["end"]], r["differences"]))
    assert found[0] == [(name, text.rstrip("."), []) for name, text in wordings]
    assert [f[0] for f in found[1]] == ["MIT", "Apache-2.0", None]


def test_a_changed_word_is_listed_beside_another_notice():
    text = license_scan.TEMPLATES["BSD"][0].replace("permitted", "allowed") + ". Licensed under CC BY 4.0."
    assert [(n[2], n[4]) for n in license_scan.notices(text)] == [("BSD", ["-permitted", "+allowed"]), ("CC-BY-4.0", [])]
