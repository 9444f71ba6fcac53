"""Finds passwords, keys and tokens in texts; a random forest removes the false findings.

Any long run of key characters with a digit, any run of eight that is assigned or
quoted, the whole value after a word such as "password", a bearer token with all
its parts and a private key block are findings at first.  The forest then judges
them by their length, their character transitions, how much of them the other
words of the text cover, the path of the text and the words beside them.  It
learns from labelled findings: a reviewed table if there is one, else those whose
format settles the matter, and in any case from made-up lines of both kinds.
Spark trains the forest; the tasks hold its nodes as arrays and judge a text's
findings where they find them, so texts are neither shuffled nor joined.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.llm import arrow_text as A

#: Labelled findings that the forest learns from, at most.
LABELLED_ROWS = 50_000
TREES, DEPTH = 30, 8
#: What a secret is replaced by.
MASK = b"<SECRET>"

_KEY_BYTE = A.byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A)) | np.isin(np.arange(256), list(b"_+/-"))
_DIGIT = A.byte_class((0x30, 0x39))
_OPENS = np.isin(np.arange(256), list(b"=\"'`"))

_SECRET_WORD = r"(?:passw(?:or)?d|passphrase|pwd|secret|token|credential|(?:api|access|private|secret|auth)[_-]?key)"
_NAMED = re.compile(_SECRET_WORD.encode() + rb"""["'`]?[ \t]*\Z""", re.I)
_SIGN = re.compile(rb"[:=]+")
#: A value after : or =, up to its closing quote, or else to a space, the next field or a tag.
_VALUE = re.compile(rb"""[:=]+>?[ \t]*(?:"((?:\\.|[^"\\\n])+)"|'((?:\\.|[^'\\\n])+)'"""
                    rb"""|`([^`\n]+)`|["'`]?((?:(?!,["']|&[\w.-]+=|</)[^\s])+))""")
#: A private key block, and a token of several parts.
_WHOLE = re.compile(rb"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]|-(?!----))*(?:-----END [A-Z ]*PRIVATE KEY-----)?"
                    rb"|eyJ[\w-]{8,}(?:\.[\w-]+){1,4}|(?i:(?<=bearer )[\w~+/-]{8,}(?:\.[\w~+/-]+)*=*)")
#: What closes the sentence or bracket around a value without quotes.
_CLOSING = b".,;:)]}>\"'`"

_CREDENTIAL = re.compile(rb"passw|pwd|secret|token|key|credential|auth|bearer", re.I)
_IDENTIFIER = re.compile(rb"commit|sha\d*|md5|digest|checksum|uuid|isbn|phone|tel|order|invoice|version", re.I)
_EXAMPLE = re.compile(rb"example|sample|dummy|placeholder|fake|changeme|xxxx", re.I)
_TEST_PATH = re.compile(r"test|example|fixture|sample|docs?/|\.lock|\.min\.", re.I)

#: What the forest looks at, in the order of its feature vector.
FEATURES = ("length", "transitions", "digits", "capitals", "distinct", "dictionary", "pairs_known",
            "credential_before", "identifier_before", "example_near", "assigned", "address", "test_path")

FINDING = T.StructType([
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("value", T.StringType()),
    T.StructField("before", T.StringType()), T.StructField("after", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType()))])


def assigned_values(data: bytes):
    """Yields start and end of every value that a credential word names, whatever its length and characters."""
    done = 0
    for sign in _SIGN.finditer(data):  # signs are rare, so few places are searched for a word
        at = sign.start()
        found = at >= done and _NAMED.search(data[max(0, at - 40):at]) and _VALUE.match(data, at)
        if not found:
            continue
        done = found.end()
        start, end = found.span(found.lastindex)
        if found.lastindex == 4:
            end = start + len(found[4].rstrip(_CLOSING))
        if end > start:
            yield start, end


def whole_values(data: bytes, bounds: np.ndarray):
    """Yields start and end of key blocks and of tokens with all their parts; none reaches beyond its text."""
    for found in _WHOLE.finditer(data):
        last = int(bounds[np.searchsorted(bounds, found.start(), "right")]) - 1
        yield found.start(), min(found.end(), last)


def locate(column: pa.Array):
    """Yields row, start byte and end byte of every first finding."""
    for first, stop in A.text_slices(column):
        data, bounds = A.text_bytes(column.slice(first, stop - first))
        start, end = A.spans(_KEY_BYTE[data])
        start, end = start[end - start >= 8], end[end - start >= 8]
        digits = np.zeros(len(data) + 1, np.int64)
        np.cumsum(_DIGIT[data], out=digits[1:])
        opened = _OPENS[data[np.maximum(start - 1, 0)]] & (start > 0)
        found = opened | ((end - start >= 12) & (digits[end] > digits[start]))
        start, end = start[found], end[found]
        text = data.tobytes()
        whole = np.array(list(whole_values(text, bounds)), np.int64).reshape(-1, 2)
        values = np.array(list(assigned_values(text)), np.int64).reshape(-1, 2)
        if len(whole) and len(values):  # a value inside a block or token is part of it
            at = np.searchsorted(whole[:, 0], values[:, 0], "right") - 1
            values = values[(at < 0) | (values[:, 0] >= whole[at, 1])]
            at = np.searchsorted(values[:, 0], whole[:, 0], "right") - 1
            inside = (at >= 0) & (whole[:, 1] <= values[at, 1]) if len(values) else np.zeros(len(whole), bool)
            whole = whole[~inside]
        values = np.concatenate([values, whole])
        values = values[np.argsort(values[:, 0], kind="stable")]
        if len(values):
            # A run inside a value is part of it, unless the value is a phrase that may hold a key.
            one = values[[text.startswith(b"-----", a) or not re.search(rb"\s", text[a:b]) for a, b in values]]
            at = np.searchsorted(one[:, 0], start, "right") - 1
            alone = (at < 0) | (end > one[at, 1]) if len(one) else np.ones(len(start), bool)
            start, end = np.unique(np.concatenate([np.stack([start[alone], end[alone]], 1), values]), axis=0).T
        row = np.searchsorted(bounds, start, "right") - 1
        yield from zip(row + first, start - bounds[row], end - bounds[row])


class Dictionary:
    """The words of a text, and in how many of them each pair of letters occurs."""

    def __init__(self, text: bytes):
        self.words = Counter(re.findall(rb"(?<![\w])[a-z]+(?![\w])", text.lower()))
        self.pairs = Counter(p for w in self.words for p in self._pairs(w))

    @staticmethod
    def _pairs(word: bytes) -> set[bytes]:
        return {word[i:i + 2] for i in range(len(word) - 1)}

    def coverage(self, value: bytes) -> tuple[float, float]:
        """The share of ``value`` that the words outside it cover, and of its letter pairs that they have."""
        value = value.lower()
        own = Counter(re.findall(rb"(?<![\w])[a-z]+(?![\w])", value))
        alone = [w for w, n in own.items() if self.words[w] <= n]
        lost = Counter(p for w in alone for p in self._pairs(w))
        pairs = re.findall(rb"(?=([a-z]{2}))", value)
        known = sum(len(x) for x in re.findall(rb"[a-z]{3,}", value) if self.words[x] > own[x])
        return known / len(value), sum(self.pairs[p] > lost[p] for p in pairs) / max(1, len(pairs))


def features(text: bytes, start: int, end: int, words: Dictionary, path: str) -> list[float]:
    """The measurements of one finding; ``words`` are those of its text."""
    value = np.frombuffer(text[start:end], np.uint8)
    digit, capital = _DIGIT[value], (value >= 0x41) & (value <= 0x5A)
    kind = digit + 2 * capital
    before, after = text[max(0, start - 40):start], text[end:end + 40]
    return [float(x) for x in (
        end - start, (np.diff(kind) != 0).sum() / max(1, len(kind) - 1), digit.mean(), capital.mean(), len(np.unique(value)) / len(value),
        *words.coverage(text[start:end]),
        bool(_CREDENTIAL.search(before)), bool(_IDENTIFIER.search(before)),
        bool(_EXAMPLE.search(before + text[start:end][:200] + after)), before.rstrip(b"\"'`> \t")[-1:] in (b"=", b":"),
        after[:1] == b"@" or before[-1:] in (b"@", b"."), bool(_TEST_PATH.search(path)))]


def findings_of(texts: pa.Array, paths: pa.Array):
    """Yields row, text, start, end and features of every first finding."""
    held, text, words = -1, b"", None
    for row, start, end in locate(texts):
        if row != held:
            held, text = row, texts[int(row)].as_py().encode()
            words = Dictionary(text)
        yield row, text, start, end, features(text, start, end, words, paths[int(row)].as_py() or "")


@F.arrow_udf(T.ArrayType(FINDING))
def _findings(texts: pa.Array, paths: pa.Array) -> pa.Array:
    out: list[list] = [[] for _ in range(len(texts))]
    show = lambda x: x.decode("utf-8", "ignore")
    held, done, chars = -1, 0, 0
    for row, text, start, end, measured in findings_of(texts, paths):
        if row != held:
            held, done, chars = row, 0, 0
        done, chars = start, chars + len(show(text[done:start]))  # findings come in order
        out[row].append({
            "start": chars, "length": int(end - start), "value": show(text[start:end]),
            "before": show(text[max(0, start - 40):start]), "after": show(text[end:end + 40]), "features": measured})
    return pa.array(out, pa.list_(pa.struct([
        ("start", pa.int64()), ("length", pa.int64()), ("value", pa.string()), ("before", pa.string()),
        ("after", pa.string()), ("features", pa.list_(pa.float64()))])))


def _texts(text_col: str, path_col: str | None) -> tuple[Column, Column]:
    return F.col(text_col).cast("string"), (F.col(path_col) if path_col else F.lit("")).cast("string")


def first_findings(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   path_col: str | None = None) -> DataFrame:
    """One row per first finding: the id and the fields of :data:`FINDING`."""
    found = _findings.asNondeterministic()(*_texts(text_col, path_col))
    return docs.select(F.col(id_col), F.explode(found).alias("f")).select(id_col, "f.*")


def label_by_format() -> Column:
    """1 for findings in a provider's format or assigned to a password, 0 for plain numbers and addresses, else null."""
    value, before = F.col("value"), F.col("before")
    issued = value.rlike(r"^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_\w{30,}$|^xox[abp]-|^sk-\w{20,}|^AIza[\w-]{35}$")
    assigned = before.rlike(rf"(?i){_SECRET_WORD}[\"'`]?\s*[:=]+>?\s*[\"'`]?$")
    harmless = value.rlike(r"^[\d/+-]+$|^[A-Za-z]+$") | F.col("after").startswith("@")
    return F.when(issued | (assigned & value.rlike(r"^\S*\d\S*$|^[A-Z]{12,}$")), 1.0).when(harmless, 0.0)


class Forest:
    """The nodes of a trained forest as arrays, a row per tree."""

    def __init__(self, model=None, constant: float = 1.0):
        self.constant, self.trees = constant, []
        for tree in model.trees if model is not None else []:
            nodes: list[list] = []
            waiting = [(tree._call_java("rootNode"), None, 0)]
            while waiting:
                node, parent, side = waiting.pop()
                if parent is not None:
                    nodes[parent][side] = len(nodes)
                if node.getClass().getSimpleName() == "LeafNode":
                    nodes.append([-1, 0.0, len(nodes), len(nodes), node.prediction()])
                else:
                    waiting += [(node.leftChild(), len(nodes), 2), (node.rightChild(), len(nodes), 3)]
                    nodes.append([node.split().featureIndex(), node.split().threshold(), 0, 0, 0.0])
            self.trees.append(np.array(nodes))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The share of trees that take each finding for a secret."""
        if not self.trees:
            return np.full(len(rows), self.constant)
        total = np.zeros(len(rows))
        for tree in self.trees:
            at = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                split, limit, left, right = tree[at, :4].T
                at = np.where(rows[np.arange(len(rows)), split.astype(np.int64)] <= limit, left, right).astype(np.int64)
            total += tree[at, 4]
        return total / len(self.trees)


def examples() -> list[tuple[list[float], float]]:
    """Features and labels of made-up lines: forms of secrets, and of harmless values, that a corpus may lack."""
    names = ("password", "passwd", "pwd", "secret", "token", "api_key")
    words = ("economy", "kindness", "garden", "future", "patience", "harbour", "silence", "machine", "courage", "weather",
             "library", "of", "the", "is", "Mercury", "tradition")
    lines = []
    for i in range(160):
        name, word, other = names[i % 6], words[i % 16], words[(i * 7 + 3) % 16]
        digest = hashlib.sha256(str(i).encode())
        code, number = digest.hexdigest(), str(int(digest.hexdigest()[:12], 16))
        mixed = base64.b64encode(digest.digest()).decode().rstrip("=")
        lines += [(f"{x} {word}", 1.0) for x in (
            f"{names[i % 3]}: {number[:6 + i % 5]}", f'{name} = "{code[:16 + i % 48]}"', f"{name}: {mixed[:8 + i % 30]}", f"{name}={word}{number[:2 + i % 4]}!",
            f"Authorization: Bearer {mixed[:20]}.{mixed[5:40]}.{mixed[9:30]}", f"-----BEGIN PRIVATE KEY-----\n{mixed}\n{mixed}\n-----END PRIVATE KEY-----")]
        lines += [(f"{x} {other}", 0.0) for x in (
            f"The {name}: {word} and", f"the {name}: {word}", f"{name} = {word}", f"see commit {code[:40]} for", f"commit: {code[:40]}", f"sha256 {code}", f"md5: {code[:32]}",
            f"order {number[:10]} of", f"a {name} is needed, call {number[:3]}-{number[3:6]}-{number[6:10]}", f"the {name} of {word} no. {number[:9]}", f'title="{word}-{other}"', f"version {number[:4]}-{number[4:6]}-{number[6:12]}")]
    found = findings_of(pa.array([x for x, _ in lines]), pa.array([""] * len(lines)))
    return [(measured, lines[int(row)][1]) for row, _, _, _, measured in found]


def train(labelled: DataFrame) -> Forest:
    """A forest from findings with a ``label`` of 0 or 1; at most :data:`LABELLED_ROWS`, drawn by a hash.

    The made-up examples weigh as much as all labelled findings together, so
    forms that the corpus lacks are judged too; without labelled findings they
    are all that it learns from.
    """
    rows = labelled.select(F.col("label").cast("double").alias("label"), "features").where("label is not null")
    drawn = rows.orderBy(F.xxhash64("features")).limit(LABELLED_ROWS).persist()
    made = examples()
    weight = max(1.0, drawn.count() / len(made))
    known = labelled.sparkSession.createDataFrame([(y, x, weight) for x, y in made], "label double, features array<double>, weight double")
    model = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, weightCol="weight").fit(
        drawn.withColumn("weight", F.lit(1.0)).unionByName(known).select("label", "weight", array_to_vector("features").alias("features")))
    drawn.unpersist()
    return Forest(model)


def scan(docs: DataFrame, forest: Forest, *, id_col: str = "doc_id", text_col: str = "text",
         path_col: str | None = None) -> DataFrame:
    """Every first finding with the forest's ``score`` and ``is_secret``, true from a score of 0.5.

    Null and empty texts have no findings.  Rows with equal or null ids are
    scanned each for itself; other columns are not read.  ``start`` counts
    characters from 0.
    """

    @F.arrow_udf(T.DoubleType())
    def score(measured: pa.Array) -> pa.Array:
        return pa.array(forest.score(measured.flatten().to_numpy().reshape(-1, len(FEATURES))))

    found = first_findings(docs, id_col=id_col, text_col=text_col, path_col=path_col)
    return found.withColumn("score", score.asNondeterministic()("features")).select(
        id_col, "start", "length", "value", "score", (F.col("score") >= 0.5).alias("is_secret"))


def redact(docs: DataFrame, forest: Forest, *, text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by a mark; other texts, rows and columns stay as they are."""

    @F.arrow_udf(T.StringType())
    def masked(texts: pa.Array, paths: pa.Array) -> pa.Array:
        found = list(findings_of(texts, paths))
        if not found:
            return texts
        secret = forest.score(np.array([x[4] for x in found])) >= 0.5
        spans: list[list] = []
        for (row, text, start, end, _), yes in zip(found, secret):
            if yes and spans and spans[-1][0] == row and start < spans[-1][3]:
                spans[-1][3] = max(end, spans[-1][3])  # a key inside a secret phrase
            elif yes:
                spans.append([row, text, start, end])
        parts: dict[int, list[bytes]] = {}
        for i, (row, text, start, end) in enumerate(spans):
            done = spans[i - 1][3] if i and spans[i - 1][0] == row else 0
            parts.setdefault(row, []).extend((text[done:start], MASK))
            if i + 1 == len(spans) or spans[i + 1][0] != row:
                parts[row].append(text[end:])
        changed = {row: b"".join(x) for row, x in parts.items()}
        if not changed:
            return texts
        rows = np.array(sorted(changed))
        hit = np.zeros(len(texts), bool)
        hit[rows] = True
        return pa.compute.replace_with_mask(
            texts, pa.array(hit), pa.array([changed[x].decode() for x in rows], texts.type))

    return docs.withColumn(text_col, masked.asNondeterministic()(*_texts(text_col, path_col)))
