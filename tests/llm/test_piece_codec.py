import os
import random

import numpy as np
import pytest
from texts import ODD_TEXTS, documents, prose

from pulsegrid.llm import piece_codec
from pulsegrid.llm.marked_words import WordTable, marked_words

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SPACES = [" ", "  ", " a", "a ", "a  b", "a\n b\t c \n", "▁", "a▁b ▁ c", "　 x  y", "<s> </s> <unk>", "a" * 5000, "\n" * 40, "é ".join("abc")]


@pytest.fixture(scope="module")
def pieces():
    with open(MODEL, "rb") as f:
        return piece_codec.load_pieces(f.read())


def test_equals_the_library(spark, pieces):
    rng = random.Random(3)
    texts = [*ODD_TEXTS, *SPACES, *(prose(rng, 80) for _ in range(40)),
             *("".join(rng.choice("ab \n▁é漢🙂 \t.'1") for _ in range(60)) for _ in range(200))]
    encoded = piece_codec.encode(documents(spark, texts + texts[-3:]), MODEL)
    got = piece_codec.decode(encoded, MODEL).collect()
    assert len(got) == len(texts) + 3
    for row in got:
        ids = pieces.encode((texts + texts[-3:])[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == pieces.decode(ids)


def test_empty_table(spark):
    assert piece_codec.decode(piece_codec.encode(documents(spark, []), MODEL), MODEL).collect() == []


def test_words_cut_only_before_spaces():
    for text in [*ODD_TEXTS[1:], *SPACES]:
        assert "".join(" " + w for w in marked_words(text)) == (" " + text if text else "")


def test_full_table_starts_anew():
    seen, kept = [], []

    def learn(words, afresh):
        seen.extend(words)
        kept[:] = words if afresh else kept + words

    table = WordTable(learn, max_words=3)
    for text in ("a b a", "b c", "d a", "e f g h"):
        numbers, bounds = table.look_up([text, None])
        assert [kept[n] for n in numbers] == text.split(" ") and bounds.tolist() == [0, len(numbers), len(numbers)]
    assert seen == list("abc" "ad" "efgh")
