"""Source mixing, fill-in-the-middle and the trie of conversations against plain Python on made-up rows."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tasador.llm import middle, mixture, prefix_trie

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


# ---------------------------------------------------------------- mixing sources

def wanted_targets(size: dict, weights=(5, 2, 1), most=3):
    """Raises the common level until all words are dealt; sources stop at their bound."""
    names = sorted(size, key=lambda x: (x is None, x or ""))
    weight = {x: weights[i % len(weights)] for i, x in enumerate(names)}
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(most * size[x], level * weight[x]) for x in names) < sum(size.values()) else (low, level)
    return {x: min(most * size[x], high * weight[x]) for x in names}


def test_targets_stop_at_their_bound_and_share_the_rest(spark):
    size = {"a": 10, "b": 5000, "c": 3, "d": 40, "é": 900, "z": 0, None: 70}
    rows = spark.createDataFrame([(x, n) for x, n in size.items()] + [("a", 0), ("b", 0)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixture.source_targets(rows).collect()}
    assert got == pytest.approx(wanted_targets(size), rel=1e-9)
    assert got["a"] == 30 and got["z"] == 0


def test_mix_comes_near_its_targets(spark):
    made = random.Random(5)
    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 7}", "word " * made.randint(0, 60) if i % 11 else None, i) for i in range(3000)]
    docs = spark.createDataFrame(rows + [(None, None, "one two", 1), (3, "hot", "three", 2)], "doc_id long, source string, text string, copies long")
    sizes = docs.select(F.col("doc_id").alias("id"), "source", mixture.count_words("text").alias("size"))
    plan = mixture.plan_mix(sizes)
    taken = mixture.with_copies(sizes, plan, id_col="id")
    by_source = taken.groupBy("source").agg(F.sum("size"), F.first("source_size"), F.first("target"), F.sum(F.col("copies") * F.col("size")))
    for source, size, said, target, got in by_source.collect():
        assert size == said
        if source is not None:
            assert got == pytest.approx(target, rel=0.02), source
    assert taken.count() == docs.count() and taken.where("copies > 3").count() == 0
    assert sorted(taken.collect(), key=str) == sorted(mixture.with_copies(sizes, mixture.plan_mix(sizes), id_col="id").collect(), key=str)
    mixed = mixture.mix(docs, plan)
    assert mixed.columns == docs.columns and mixed.count() == taken.agg(F.sum("copies")).first()[0]


def test_mix_of_nothing(spark):
    none = spark.createDataFrame([], "id long, source string, size long")
    assert mixture.with_copies(none, mixture.plan_mix(none), id_col="id").count() == 0
    empty = spark.createDataFrame([(1, "a", 0), (2, None, None)], "id long, source string, size long")
    assert {r["copies"] for r in mixture.with_copies(empty, mixture.plan_mix(empty), id_col="id").collect()} == {0}


def test_mix_runs_without_python_workers(spark):
    sizes = spark.createDataFrame([(1, "a", 5)], "id long, source string, size long").repartition(2)
    plan = mixture.with_copies(sizes, mixture.plan_mix(sizes), id_col="id")._jdf.queryExecution().toString()
    assert "Arrow" not in plan and "Python" not in plan


# ---------------------------------------------------------------- fill-in-the-middle

def cut(key, text):
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    parts = ["".join(x) for x in (units[:a], units[a:b], units[b:])]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return key, len(units), "plain", None, None, text, text
    form = "spm" if h[3] % 100 < 80 else "psm"
    out = "<S>{2}<P>{0}<M>{1}" if form == "spm" else "<P>{0}<S>{2}<M>{1}"
    return key, len(units), form, len(parts[0]), len(parts[1]), out.format(*parts), text


def test_fill_in_middle_equals_plain_python(spark):
    made = random.Random(7)
    signs = [" ", "\n", "\t", "a", "bc", "é", "漢", "😀", "<", "P", ">", "<S>", "\x85", "　"]
    rows = [(i, "".join(made.choices(signs, k=made.randint(0, 14))), i) for i in range(4000)]
    rows += [(-1, None, 0), (None, "a b c", 0), (None, "a b c", 0), (5000, "long word " * 300_000, 0), (5001, " " * 100, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    found = middle.fill_in_middle(docs).withColumn("restored", middle.restore(F.col("output"), F.col("form")))
    assert sorted(map(tuple, found.collect()), key=str) == sorted((cut(i, t) for i, t, _ in rows), key=str)
    assert middle.fill_in_middle(docs.limit(0)).count() == 0


# ---------------------------------------------------------------- conversations

def tree(conversations: dict):
    members, kids = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                kids[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        leaves[node] = sum(leaves[x] for x in kids[node]) or 1
        saved[node] = own + sum(saved[x] for x in kids[node])
    return sorted((min(m), len(x), min(members[x[:-1]]) if x else None, len(m), len(kids[x]), leaves[x], saved[x])
                  for x, m in members.items())


@pytest.mark.parametrize("container, span", [(100_000, 1024), (10, 1024), (1, 3), (30, 5)])
def test_trie_equals_plain_python(spark, container, span):
    """A hot first turn, a large group of copies, a long conversation and one without turns."""
    made = random.Random(container)
    talks = {i: tuple((made.choice("ua"), made.choice(["é", "yes", "", "no"])) for _ in range(made.randint(1, 6))) for i in range(80)}
    talks |= {i: (("u", "hello"),) * 4 for i in range(80, 130)}
    talks |= {130: (("u", "hello"),) * 40, 131: (("u", "hello"),) * 40 + (("a", "bye"),), 132: ()}
    rows = [(c, i, r or None, t or None, 0) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "u", "lost", 0)], "conv_id long, turn long, role string, text string, depth long")
    ids = spark.createDataFrame([(x,) for x in talks], "conv_id long")
    nodes, ends = prefix_trie.build(turns, ids, container=container, span=span)
    got = nodes.select("conv", "depth", "parent_conv", "n_convs", "n_children", "n_leaves", "saved").collect()
    assert sorted(map(tuple, got)) == tree(talks)
    groups = defaultdict(list)
    for conv, turns in sorted(talks.items()):
        groups[turns].append(str(conv))
    want = sorted(hashlib.sha256(",".join(x).encode()).hexdigest() for x in groups.values())
    assert sorted(r["digest"] for r in prefix_trie.digest_ends(ends).collect()) == want


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    nodes, ends = prefix_trie.build(none)
    assert nodes.count() == 0 and prefix_trie.digest_ends(ends).count() == 0


def test_repeated_turn_numbers_and_null_ones(spark):
    rows = [(1, None, "u", "first"), (1, 2, "b", "x"), (1, 2, "a", "y"), (1, 2, "a", "y"), (2, 0, "u", "first"), (2, 1, "a", "y")]
    nodes, _ = prefix_trie.build(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = sorted((r["conv"], r["depth"], r["n_convs"]) for r in nodes.collect())
    assert got == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (1, 3, 1), (1, 4, 1)]
