"""A ledger of quality rules: every rule is evaluated once per text and kept as a bit.

:func:`ledger` adds the measurements and the bits of all failed rules.  A
policy is a named set of rules; :func:`keeps` applies one to a stored ledger
with a single bitwise operation, and :func:`ablation` tells from the same bits
what each rule removes alone, without reading a text again.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.llm import arrow_text as A

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_letters", "n_capitals", "n_exclaims")

#: Each rule is true where a text fails; a rule's place is its bit and never changes.
RULES = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_phrases": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "capitals": lambda m: 10 * m["n_capitals"] > 4 * m["n_letters"],
    "exclamations": lambda m: 10 * m["n_exclaims"] > 2 * m["n_words"],
    "word_length": lambda m: (m["word_chars"] > 14 * m["n_words"]) | (m["word_chars"] < 2 * m["n_words"]),
}
BIT = {name: 1 << i for i, name in enumerate(RULES)}

#: Versions of the verdict; old ones stay so that earlier corpora can be explained.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "standard": tuple(RULES),
}

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = A.byte_class((0x41, 0x5A))
_LETTER = _CAPITAL | A.byte_class((0x61, 0x7A))
_CHARACTER = ~A.byte_class((0x80, 0xBF))
_WINDOW = 3


def _counts(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return A.per_text(flags, bounds)


@cache
def _cases() -> np.ndarray:
    """For each code point 2 if it is a capital, 1 if another letter, else 0."""
    kinds = (unicodedata.category(chr(i)) for i in range(0x110000))
    return np.fromiter((2 if k in ("Lu", "Lt") else k[0] == "L" for k in kinds), np.uint8, 0x110000)


def letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes begin a letter, and which a capital, in any script."""
    letter, capital = _LETTER[data], _CAPITAL[data]
    at = np.flatnonzero(data >= 0xC0)
    if len(at):
        first = data[at].astype(np.int64)
        more = 1 + (first >= 0xE0) + (first >= 0xF0)
        point = first & (0x3F >> more)
        for i in (1, 2, 3):
            byte = data[np.minimum(at + i, len(data) - 1)] & 0x3F
            point = np.where(i <= more, point << 6 | byte, point)
        case = _cases()[np.minimum(point, 0x10FFFF)]
        letter[at], capital[at] = case > 0, case == 2
    return letter, capital


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of each text; a null text measures as an empty one."""
    data, bounds = A.text_bytes(column)
    solid = A.NOT_SPACE[data]
    start, end = A.spans(solid)
    first = np.searchsorted(start, bounds)
    letter, capital = letters(data)
    out = {"n_words": np.diff(first), "word_chars": _counts(solid & _CHARACTER[data], bounds),
           "n_symbols": _counts(_SYMBOL[data], bounds), "n_letters": _counts(letter, bounds),
           "n_capitals": _counts(capital, bounds), "n_exclaims": _counts(data == 0x21, bounds)}

    line_end = np.flatnonzero(data == 0x0A)
    line_start = np.concatenate([np.zeros(min(1, len(line_end)), np.int64), line_end[:-1] + 1])
    worded = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end = line_start[worded], line_end[worded]
    lines = np.searchsorted(line_start, bounds)
    text = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(lines))
    key = A.span_hashes(data, line_start, line_end) ^ A.mix(text + np.uint64(1))
    again = np.ones(len(key), bool)
    again[np.unique(key, return_index=True)[1]] = False
    out |= {"n_lines": np.diff(lines), "n_dup_lines": _counts(again, lines)}

    windows = A.window_hashes(A.span_hashes(data, start, end), _WINDOW)
    inside = A.window_inside(first, _WINDOW, len(start))
    text = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(first))[:len(windows)]
    own = np.flatnonzero(inside)  # a window that runs on into the next text repeats nothing
    _, back, times = np.unique((windows ^ A.mix(text + np.uint64(1)))[own], return_inverse=True, return_counts=True)
    repeated = np.zeros(len(windows), bool)
    repeated[own] = times[back] > 1
    out["n_repeat_words"] = _counts(A.cover(repeated, _WINDOW, len(start)), first)
    return out


_LEDGER = T.StructType([T.StructField(x, T.LongType()) for x in (*MEASURES, "failed")])


@F.arrow_udf(_LEDGER)
def _measure_all(texts: pa.Array) -> pa.Array:
    parts = [measure(texts.slice(start, stop - start)) for start, stop in A.text_slices(texts)]
    if not parts:
        parts = [measure(texts)]
    found = {x: np.concatenate([p[x] for p in parts]) for x in MEASURES}
    failed = sum(BIT[name] * rule(found).astype(np.int64) for name, rule in RULES.items())
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (*found.values(), failed)],
                                      [*found, "failed"])


_measure_all = _measure_all.asNondeterministic()  # else a filter on the ledger measures each text twice


def ledger(docs: DataFrame, text_col: str = "text", column: str = "ledger") -> DataFrame:
    """``docs`` with one struct column of measurements and the bit mask ``failed``.

    Null, empty and blank texts have no words and fail ``few_words``.  Every
    other column and every row stays; a column already named ``column`` is
    replaced.
    """
    return docs.withColumn(column, _measure_all(F.col(text_col).cast("string")))


def mask(policy: str) -> int:
    return sum(BIT[x] for x in POLICIES[policy])


def keeps(policy: str, column: str = "ledger") -> Column:
    """Whether a text passes every rule of ``policy``."""
    return F.col(f"{column}.failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(ledgers: DataFrame, policy: str, column: str = "ledger") -> DataFrame:
    """Per rule of ``policy``: the texts that fail it, and those that no other rule removes."""
    failed = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    masks = ledgers.select(F.col(f"{column}.failed").alias("failed")).groupBy(failed.alias("failed")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(x).alias("rule"), F.lit(BIT[x]).cast("long").alias("bit"))
                                for x in POLICIES[policy]))).alias("r")
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return masks.select("*", rules).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("n_only"))
