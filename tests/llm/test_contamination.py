"""Benchmark matches against plain Python on made-up texts that repeat themselves."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tasador.llm import contamination as C


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def longest(text, item, window):
    """All runs that text and item share and that no word before or after extends."""
    t, i = words(text), words(item)
    need, found = min(window, len(i)), []
    for a in range(len(t)):
        for b in range(len(i)):
            n = 0
            while a + n < len(t) and b + n < len(i) and t[a + n] == i[b + n]:
                n += 1
            if need and n >= need and (not a or not b or t[a - 1] != i[b - 1]):
                found.append((b, a, n))
    return found


@pytest.mark.parametrize("block_words", [2_000_000, 12])
def test_matches_equal_plain_python(spark, monkeypatch, block_words):
    monkeypatch.setattr(C, "BLOCK_WORDS", block_words)
    made = random.Random(2)
    texts = [" ".join(made.choices(["a", "B", "c-", "é"], weights=[9, 3, 2, 1], k=made.randint(0, 60))) for _ in range(40)] + [None, "", "a " * 90]
    items = [" ".join(made.choices(["A", "b", "c", "é"], weights=[9, 3, 2, 1], k=made.randint(1, 14))) for _ in range(12)] + [None, " "]
    docs = spark.createDataFrame([(i, x, "kept") for i, x in enumerate(texts)], "doc_id long, text string, _found string")
    bench = spark.createDataFrame([(str(i), x) for i, x in enumerate(items)], "item_id string, text string")
    got = C.find_matches(docs, bench, window=5).select(
        "doc_id", "_found", "found", C.hit_words().alias("hit"), C.items_found().alias("items")).collect()
    assert len(got) == len(texts)
    for r in got:
        want = [(str(k), *m) for k, item in enumerate(items) for m in longest(texts[r["doc_id"]], item, 5)]
        assert sorted(map(tuple, r["found"]["matches"])) == sorted(want)
        assert r["found"]["n_words"] == len(words(texts[r["doc_id"]])) and r["items"] == sorted({x[0] for x in want})
        assert r["hit"] == len({w for _, _, a, n in want for w in range(a, a + n)})


def test_a_million_equal_words():
    queries = C.Queries([("x", "no " * 200), ("y", "no " * 12 + "yes")], 10)
    n_words, (row, item, _, word, length) = C.find(pa.array(["no " * 1_000_000]), queries)
    assert n_words.tolist() == [1_000_000] and set(item) == {0, 1}
    assert len(row) < 3_000_000 and np.max(length) == 200 and np.max(word + length) == 1_000_000
