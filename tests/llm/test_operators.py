"""Each corpus operator against brute force on small made-up rows, odd ones included."""

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tasador.llm import chat, contamination, packing, quality, secrets, simhash, toxicity, warc, wavelet

SCHEMA = "doc_id long, text string, row string, ledger string, fp long"  # names that operators use themselves
PROSE = [" ".join(f"w{zlib.crc32(b'%d %d' % (i, j)) % 5000}x{i}" for j in range(130)) for i in range(4)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n\t ", PROSE[0], PROSE[0], PROSE[0] + " end", "x " + PROSE[1], PROSE[1] + " é ñ", PROSE[2],
             "one two", "word " * 9000, PROSE[3] + " " + PROSE[2]]
    rows = [(i, t, "r", "l", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, PROSE[2], None, None, None), (3, PROSE[0], None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(1).integers(0, 50, 3000).astype(np.uint16)
    m = wavelet.WaveletMatrix.build(ids, 6)
    assert (m.decode() == ids).all()
    for i in (0, 1, 511, 512, 2999):
        assert m.access(i) == ids[i]
        assert m.rank(7, i) == (ids[:i] == 7).sum()
    places = np.flatnonzero(ids == 7)
    assert [m.select(7, k) for k in range(len(places) + 1)] == [*places, -1]
    assert m.rank(63, 3000) == 0 and m.rank(99, 3000) == 0


def test_token_shards_round_trip(spark, docs, empty, scratch):
    wavelet.write_shards(docs, f"{scratch}/a", file("byte_bpe_50k.json"), 2)
    got = sorted((r["start"], r["n_tokens"], r["ids_crc32"]) for r in wavelet.read_documents(spark, f"{scratch}/a").collect())
    encode = Tokenizer.from_file(file("byte_bpe_50k.json")).encode
    want, at = [], 0
    for r in sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"])):
        ids = encode(r["text"] or "", add_special_tokens=False).ids + [2]
        want.append((at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert got == want
    wavelet.write_shards(empty, f"{scratch}/b", file("byte_bpe_50k.json"), 2)
    assert wavelet.read_documents(spark, f"{scratch}/b").count() == 0


def fewest(items, capacity):
    """The least number of sequences, by trying all ways."""
    best = [len(items)]

    def go(i, rooms):
        if len(rooms) >= best[0] and i < len(items):
            return
        if i == len(items):
            best[0] = min(best[0], len(rooms))
            return
        for k in {r: k for k, r in enumerate(rooms) if r >= items[i]}.values():
            go(i + 1, rooms[:k] + [rooms[k] - items[i]] + rooms[k + 1:])
        go(i + 1, rooms + [capacity - items[i]])

    go(0, [])
    return best[0]


def test_dominance_keeps_a_best_packing():
    rng = np.random.default_rng(2)
    for _ in range(150):
        items = sorted(rng.integers(1, 11, rng.integers(1, 9)).tolist(), reverse=True)
        counts = {x: items.count(x) for x in items}
        fixed, left = packing.fix_dominating(counts, 10)
        rest = [x for x, n in left.items() for _ in range(n)]
        assert sum(n for _, n in fixed) + (fewest(rest, 10) if rest else 0) == fewest(items, 10)
        assert all(sum(x * n for x, n in c.items()) <= 10 for c, _ in packing.best_fit(counts, 10))


def test_packing_has_no_gaps(docs, empty):
    rows = packing.pack(docs, file("word_bpe_49k.json"), 0, 256).collect()
    by = {}
    for r in rows:
        by.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by.values():
        ends = list(itertools.accumulate(n for _, n in sorted(places)))
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len({(r["doc_id"], r["piece"]) for r in rows if r["doc_id"] is not None}) == len(rows) - sum(
        r["doc_id"] is None for r in rows) - sum(r["doc_id"] == 3 for r in rows) // 2
    assert packing.pack(empty, file("word_bpe_49k.json"), 0).count() == 0


def test_contamination_of_short_and_long_items(spark, docs, empty):
    items = spark.createDataFrame([(1, "One, TWO!"), (2, " ".join(PROSE[1].split()[5:40])), (3, None), (4, "...")],
                                  "item_id int, text string")
    for block in (2_000_000, 1):  # all at once, and an item at a time
        contamination.BLOCK_WORDS, before = block, contamination.BLOCK_WORDS
        found = contamination.find_matches(docs, items)
        rows = {r["doc_id"]: r for r in found.select("doc_id", contamination.items_found().alias("items"),
                                                     contamination.hit_words().alias("n")).collect()}
        contamination.BLOCK_WORDS = before
        assert {i for i, r in rows.items() if r["items"]} == {6, 7, 9}
        assert rows[9]["n"] == 2 and rows[6]["n"] == rows[7]["n"] == 35 and rows[6]["items"] == ["2"]
    assert contamination.find_matches(empty, items).count() == 0
    assert contamination.find_matches(docs, items.limit(0)).where(contamination.is_contaminated()).count() == 0


def test_quality_ledger_and_ablation(docs, empty):
    rows = quality.ledger(docs)
    assert rows.count() == docs.count() and rows.columns == docs.columns
    kept = {r["doc_id"] for r in rows.where(quality.keeps("standard")).collect()}
    assert kept == {None, 3, 4, 5, 6, 7, 8, 11}
    effect = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality.ablation(rows, "base").collect()}
    assert effect == {"few_words": (4, 4), "repeated_phrases": (1, 1)}
    assert quality.ledger(empty).count() == 0


def test_repeated_phrases_end_with_their_text():
    texts = ["a b c d a b", "c d e f", "x y z x y z", None, "a b", "c a b c"]
    assert quality.measure(pa.array(texts))["n_repeat_words"].tolist() == [0, 0, 6, 0, 0, 0]
    assert quality.measure(pa.array([], pa.string()))["n_repeat_words"].tolist() == []


def test_capitals_are_measured_in_every_script():
    texts = ["слово и дело " * 30 + "NATO", "λόγος " * 30 + "NATO", "كلمة " * 30 + "NATO", "СЛОВО И ДЕЛО", "ÉTÉ été", "𐐀𐐨 字 — “x” 😀", "ABC d"]
    found = quality.measure(pa.array(texts))
    assert found["n_letters"].tolist() == [sum(c.isalpha() for c in t) for t in texts]
    assert found["n_capitals"].tolist() == [sum(c.isupper() for c in t) for t in texts]
    assert quality.RULES["capitals"](found).tolist() == [False, False, False, True, True, False, True]


def test_covering_masks_miss_no_pair():
    for turn in (0, 1):
        masks = simhash.covering_masks(3, turn)
        assert all(any(not m & d for m in masks) for d in (
            1 << a | 1 << b | 1 << c for a, b, c in itertools.combinations(range(64), 3)))


def test_near_duplicates_by_split_keys(spark, docs, empty, monkeypatch):
    whole = {tuple(r) for r in simhash.near_duplicates(docs).collect()}
    monkeypatch.setattr(simhash, "WIDE_KEY", 1)
    assert {tuple(r) for r in simhash.near_duplicates(docs).collect()} == whole
    of = {r[0]: r[2] for r in whole}
    assert of[4] == 3 and of[1] == of[2] == 0 and of[None] == 8
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.keep_first(docs).columns == docs.columns


def test_toxicity_on_held_out_rows(spark, docs, empty):
    def text(i):
        return " ".join(["grumblish" if i % 4 == 0 and j % 3 == 0 else f"calm{(i * j) % 13}" for j in range(12)])

    rows = spark.createDataFrame([(i, text(i)) for i in range(200)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(None, 1)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.score(rows, labels).collect()}
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(100, 200)) and got[900] == got[901] < 0.5
    assert {r["score"] for r in toxicity.score(docs, labels.where("toxic = 0")).collect()} == {0.0}
    assert toxicity.score(empty, labels).count() == 0


def test_toxicity_learns_from_texts_without_a_label(spark):
    rows = [(i, f"grumblish murkle w{i}" if i < 40 else f"calm words w{i}") for i in range(200)]
    more = [(1000 + i, f"murkle calm w{i}") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(0, 200, 4)], "doc_id long, toxic int")
    few, many = ({r["doc_id"]: r["score"] for r in toxicity.score(
        spark.createDataFrame(x, "doc_id long, text string"), labels).collect()} for x in (rows, rows + more))
    assert few[1] > 0.5 > few[101] and many[1] > 0.5 > many[101]
    assert abs(few[1] - many[1]) > 1e-3  # the labelled texts are the same


def test_short_words_are_stems_of_their_own():
    row, stem, times = toxicity.stems(pa.array(["ugh it is", "UGH", "ughs"]))
    assert len(times) == len(stem) and (times == 1).all()
    assert np.isin(stem[row == 1], stem[row == 0]).all() and (row == 1).sum() == 1
    assert (row == 0).sum() == 3 and not np.isin(stem[row == 2], stem[row < 2]).any()


def test_secrets_are_masked_and_numbers_kept(spark, empty):
    # All credentials are made up for the test.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'é say token = "{key(i)}" here' if i % 2 else f"call {4_000_000_000_000 + i * 7919} or write", "src") for i in range(60)]
    data = spark.createDataFrame([*rows, (None, None, None), (99, "", "")], "doc_id long, text string, source string")
    found = secrets.first_findings(data, path_col="source")
    forest = secrets.train(found.withColumn("label", secrets.label_by_format()))
    hits = secrets.scan(data, forest, path_col="source").where("is_secret").collect()
    assert sorted((r["doc_id"], r["value"], r["start"]) for r in hits) == [(i, key(i), 15) for i in range(1, 60, 2)]
    masked = {r["doc_id"]: r["text"] for r in secrets.redact(data, forest, path_col="source").collect()}
    assert masked[1] == 'é say token = "<SECRET>" here' and masked[2] == rows[2][1] and masked[None] is None
    assert secrets.scan(empty, secrets.train(secrets.first_findings(empty).withColumn("label", secrets.label_by_format()))).count() == 0


def test_assigned_secrets_of_any_form_are_found_whole(spark):
    # All credentials are made up for the test.
    given = {"password: hunter2abc": "hunter2abc", "pwd = abcd1234": "abcd1234", "api_key: ABCDEFGHIJKLMNOP": "ABCDEFGHIJKLMNOP",
             "my password: P@ssw0rd!2024, yes": "P@ssw0rd!2024", "PASSWORD='a b\"1$'": 'a b"1$', '{"token":"x7","user":"joe"}': "x7",
             "?token=ab12&user=joe": "ab12", "secret => `q#9`": "q#9", "é pwd=z9": "z9"}
    rows = [(i, text) for i, text in enumerate(given)]
    rows += [(100 + i, f"call {4_000_000_000_000 + i * 7919} or write") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secrets.first_findings(docs)
    assert {r["doc_id"]: r["value"] for r in found.where("doc_id < 100").collect()} == dict(enumerate(given.values()))
    forest = secrets.train(found.withColumn("label", secrets.label_by_format()))
    masked = {r["doc_id"]: r["text"] for r in secrets.redact(docs, forest).collect()}
    assert [masked[i] for i in range(len(given))] == [t.replace(v, "<SECRET>") for t, v in given.items()]
    assert masked[100] == rows[len(given)][1]


def test_archive_round_trip_with_marks_in_payloads(spark, scratch, monkeypatch):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(i, None if i % 3 else "http://é.example/\r\n", (inner * (i % 4) + "é" * 60 * (i % 5)) or None) for i in range(40)]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), f"{scratch}/w")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    got = {int(r["record_id"].removeprefix("urn:page:")): r for r in warc.read_archive(spark, f"{scratch}/w").collect()}
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    first = {}
    for i, _, html in pages:
        data = (html or "").encode()
        owner = first.setdefault(data, i) if len(data) >= 100 else i
        want = ("response", None) if owner == i else ("revisit", f"urn:page:{owner}")
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"]) == want
    assert len(got) == len(pages)


def test_archives_of_other_writers(spark, scratch):
    """Mixed versions and ids are read; a chain that breaks is an error."""
    def record(version, key, payload):
        block = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n{payload}"
        return f"WARC/{version}\r\nWARC-Type: response\r\nWARC-Record-ID: <{key}>\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"

    records = [("1.0", "urn:uuid:a", "one WARC/1.1\r\n"), ("1.1", "urn:uuid:b", "two"), ("1.0", "urn:page:7", ""), ("1.1", "urn:uuid:b", "two")]
    os.makedirs(f"{scratch}/good")
    os.makedirs(f"{scratch}/bad")
    text = "".join(record(*x) for x in records)
    for name, content in (("good", text), ("bad", text.replace("Content-Length: 3", "Content-Length: 2", 1).replace("WARC/1.1", "WARC-1.1", 2))):
        with open(f"{scratch}/{name}/a.warc", "w", newline="") as f:
            f.write(content)
    got = sorted((r["record_id"], r["payload_bytes"], r["payload_digest"]) for r in warc.read_archive(spark, f"{scratch}/good").collect())
    assert got == sorted((key, len(x), hashlib.sha256(x.encode()).hexdigest()) for _, key, x in records)
    with pytest.raises(ValueError, match="a.warc"):
        warc.read_archive(spark, f"{scratch}/bad")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.read_archive(spark, f"{scratch}/none").count() == 0


def test_role_repair_is_cheapest_and_whole(spark, monkeypatch):
    # The conversations are made up for the test.
    given = [None, "system", "user", "assistant", "tool"]
    for roles in itertools.product(given, repeat=4):
        def cost(chosen):
            steps = zip((0, *chosen), chosen, roles)
            return sum(chat.step(r)[a, b] for a, b, r in steps)
        assert cost(chat.repair(list(roles))) == min(map(cost, itertools.product((1, 2, 3), repeat=4)))
    rows = [(i // 50, i % 50, given[(i * i + i // 3) % 5], f"t{i}") for i in range(150)] + [(None, None, "user", None)] * 2
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    one = {(r["conversation"], r["place"]): r for r in chat.format_conversations(turns).collect()}
    monkeypatch.setattr(chat, "TASK_BYTES", 400)  # conversations now lie in several partitions
    many = chat.format_conversations(turns).collect()
    join = lambda rows: {c: "".join(r["rendered"] for r in sorted(g, key=lambda r: r["place"])) for c, g in itertools.groupby(
        sorted((r for r in rows if r["conversation"] is not None), key=lambda r: r["conversation"]), lambda r: r["conversation"])}
    legal = re.compile(r"(<\|im_start\|>system\n.*?<\|im_end\|>\n)?(<\|im_start\|>user\n.*?<\|im_end\|>\n"
                       r"(<\|im_start\|>assistant\n.*?<\|im_end\|>\n|$))*", re.S)
    assert len(many) == len(rows)
    for text in (*join(one.values()).values(), *join(many).values()):
        assert legal.fullmatch(text) and text.count("<|im_start|>") == text.count("<|im_end|>")
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_conversations_inside_a_partition_keep_their_own_roles(spark, monkeypatch):
    # The conversations are made up for the test.
    kinds = [["user", "assistant"], ["system", "user", "assistant", "user"], ["user"], ["assistant", "user", "user"]]
    rows = [(i, j, role, f"t{i}.{j}") for i in range(300) for j, role in enumerate(kinds[i * i % 7 % 4])]
    rows += [(i, j, ("user", "assistant")[j % 2], "long") for i in (60, 150, 240) for j in range(10, 160)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    one = sorted(map(tuple, chat.format_conversations(turns).collect()))
    monkeypatch.setattr(chat, "TASK_BYTES", 6000)
    many = chat.format_conversations(turns)
    assert 2 < many.rdd.getNumPartitions() < 10
    assert sorted(map(tuple, many.collect())) == one


def test_pipeline_runs_on_a_folder(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    assert 0 < packed.select("doc_id").distinct().count() < 1000
