import random
import re

import numpy as np
import pyarrow as pa
from texts import ODD_TEXTS, prose

from pulsegrid.llm.tokens import find_words, hash_windows, slices, text_bytes


def test_words_and_windows_equal_a_plain_split():
    rng = random.Random(1)
    texts = [prose(rng, n, 30) for n in (1, 5, 60)] + ODD_TEXTS[:-1] + ["tail"]
    data, bounds = text_bytes(pa.array(texts, pa.string()))
    words = find_words(data, bounds)
    plain = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert np.diff(words.rows).tolist() == [len(p) for p in plain]
    flat = [w for p in plain for w in p]
    assert [data[a:b].tobytes().decode() for a, b in zip(words.begins, words.ends)] == flat
    assert len(set(zip(flat, words.hashes.tolist()))) == len(set(flat)) == len(set(words.hashes.tolist()))
    starts, hashes = hash_windows(words.hashes, words.rows, 3)
    windows = [tuple(p[i:i + 3]) for p in plain for i in range(max(1, len(p) - 2)) if p]
    assert len(starts) == len(windows)
    assert len(set(zip(windows, hashes.tolist()))) == len(set(windows)) == len(set(hashes.tolist()))


def test_slices_keep_every_row_and_bound_the_text():
    batch = pa.RecordBatch.from_arrays([pa.array(["ab", None, "c" * 50, "", "de", "f"])], ["text"])
    parts = list(slices(iter([batch]), "text", 4))
    assert pa.Table.from_batches(parts).column("text").to_pylist() == batch.column("text").to_pylist()
    assert [p.num_rows for p in parts] == [2, 1, 3]
