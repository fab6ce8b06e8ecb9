import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from texts import ODD_TEXTS, documents, prose

from pulsegrid.llm import token_alignment

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def brute_force(texts):
    """Each text aligned whole with the libraries themselves, byte by byte."""
    first = tokenizers.Tokenizer.from_file(VOCABULARY)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    symbols = token_alignment.byte_symbols()
    out, documents_of = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(symbols[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [token_alignment.piece_bytes(second.id_to_piece(i)) for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        of_a, of_b = ([k for k, t in enumerate(side) for _ in t] for side in (a_bytes, b_bytes))
        links = Counter((a[i], b[j]) for i, j in set(zip(of_a, of_b)))
        shared = set.intersection(*(set(np.cumsum([len(t) for t in side]).tolist()) for side in (a_bytes, b_bytes)))
        groups = []
        for side, ids in ((a_bytes, a), (b_bytes, b)):
            at, cut = 0, [[]]
            for token, i in zip(side, ids):
                cut[-1].append(str(i))
                at += len(token)
                if at in shared:
                    cut.append([])
            groups.append(cut[:-1])
        documents_of.update(links.keys())
        out.append([len(a), len(b), len(groups[0]), sum(links.values()), ";".join(",".join(x) + "|" + ",".join(y) for x, y in zip(*groups)), links])
    highest = defaultdict(int)
    for (i, _), n in documents_of.items():
        highest[i] = max(highest[i], n)
    rows = [(*row, sum(n * documents_of[p] for p, n in links.items()), sum(n for p, n in links.items() if documents_of[p] == highest[p[0]]))
            for *row, links in out]
    return rows, {(*p, n, n == highest[p[0]]) for p, n in documents_of.items()}


@pytest.mark.parametrize("links_per_run", [1 << 22, 300])
def test_equals_brute_force(spark, links_per_run):
    rng = random.Random(9)
    texts = [*ODD_TEXTS, "▁", "a ▁ b", "a  b\n  c ", "<|endoftext|> </s>", "don't we'll 12345", *(prose(rng, 60) for _ in range(30)),
             *("".join(rng.choice("abthe \n é漢🙂 \t.'1") for _ in range(80)) for _ in range(60))]
    texts += texts[-20:]
    aligned = token_alignment.align(documents(spark, texts).repartition(3), VOCABULARY, MODEL, links_per_run=links_per_run)
    rows, pairs = brute_force(texts)
    got = sorted(tuple(r) for r in token_alignment.with_pair_counts(aligned).collect())
    assert got == [(i, *row) for i, row in enumerate(rows)]
    assert {tuple(r) for r in token_alignment.token_pairs(aligned).collect()} == pairs


def test_empty_table(spark):
    aligned = token_alignment.align(documents(spark, []), VOCABULARY, MODEL)
    assert token_alignment.with_pair_counts(aligned).collect() == []


def test_merge_takes_blocks_in_pair_order(monkeypatch):
    monkeypatch.setattr(token_alignment, "_BLOCK", 3)
    rng, total, tallies = random.Random(1), Counter(), []
    for _ in range(9):
        pairs = sorted(rng.sample(range(200), rng.randrange(60)))
        counts = [rng.randrange(1, 9) for _ in pairs]
        total.update(dict(zip(pairs, counts)))
        tallies.append((np.array(pairs, np.int64), np.array(counts, np.int64)))
    pairs, counts = token_alignment.merge_tallies(tallies)
    assert list(zip(pairs.tolist(), counts.tolist())) == sorted(total.items())
