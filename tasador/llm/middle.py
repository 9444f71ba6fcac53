"""Fill-in-the-middle: cuts texts into prefix, middle and suffix at the ends of words and reorders them.

A unit is a word with the white space before it, or the white space that ends a
text.  Where units end follows from the class of each byte: whether it is white
space, whether it opens a character, and whether a unit ends with it.  A wavelet
matrix holds the classes of all texts of a slice; its ranks count units and
characters before any position, and bisection on them finds every cut at once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.llm import arrow_text as A

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bits of a byte's class.
OPENS, WHITE, ENDS = 1, 2, 4


class ClassMatrix:
    """Ranks of 3-bit classes, for many positions at once."""

    def __init__(self, classes: np.ndarray):
        self.planes = []
        for bit in (4, 2, 1):
            one = (classes & bit).astype(bool)
            packed = np.append(np.packbits(one, bitorder="little"), np.uint8(0))
            before = np.zeros(len(packed) + 1, np.int64)
            np.cumsum(np.bitwise_count(packed), out=before[1:])
            low = classes[~one]
            classes = np.concatenate([low, classes[one]])
            self.planes.append((bit, packed, before, len(low)))

    def rank(self, value: int, ends: np.ndarray) -> np.ndarray:
        """How often class ``value`` occurs before each of ``ends``."""
        start, ends = np.zeros(1, np.int64), ends
        for bit, packed, before, zeros in self.planes:
            ones = [before[x >> 3] + np.bitwise_count(packed[x >> 3] & ((1 << (x & 7)) - 1).astype(np.uint8))
                    for x in (start, ends)]
            start, ends = (zeros + x for x in ones) if value & bit else (start - ones[0], ends - ones[1])
        return ends - start

    def with_bit(self, bit: int, ends: np.ndarray) -> np.ndarray:
        """How many classes that have ``bit`` stand before each of ``ends``."""
        return sum(self.rank(value, ends) for value in range(8) if value & bit)

    def cut(self, start: np.ndarray, end: np.ndarray, units: np.ndarray) -> np.ndarray:
        """The first position in each range from ``start`` to ``end`` that has ``units`` unit ends before it."""
        wanted = self.with_bit(ENDS, start) + units
        low, high = start.copy(), end.copy()
        while (low < high).any():
            middle = (low + high) // 2
            reached = self.with_bit(ENDS, middle) >= wanted
            low, high = np.where(reached, low, np.minimum(middle + 1, high)), np.where(reached, middle, high)
        return low


def byte_classes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The class of every byte of texts that each end with a line break; that break has class ``WHITE``."""
    solid = A.NOT_SPACE[data]
    ends = np.zeros(len(data), bool)
    ends[:-1] = solid[:-1] & ~solid[1:]
    filled = np.diff(bounds) > 1
    ends[bounds[1:][filled] - 2] = True  # the last byte of a text ends a word or its closing white space
    opens = (data & 0xC0) != 0x80
    opens[bounds[1:] - 1] = False
    return (opens * OPENS + ~solid * WHITE + ends * ENDS).astype(np.uint8)


def draws(seed: int, key) -> list[int]:
    """Four numbers below 2 ** 32 that depend on the seed and the id alone; a null id counts as an empty one."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def fill_in_middle(docs: DataFrame, *, seed: int = 42, percent: int = 50, suffix_first: int = 80,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: its id, ``n, form, prefix_chars, middle_chars, output``.

    ``percent`` of the texts are cut at two random unit ends; ``suffix_first``
    per cent of these come as suffix, prefix, middle (``spm``), the others as
    prefix, suffix, middle (``psm``).  A text that is empty, null or holds a mark
    stays as it is (``plain``).  ``n`` counts units, the lengths count
    characters.  Rows with equal ids are cut by the same draws, texts of any
    length are read whole, and other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    marks = [x.encode() for x in (PREFIX, SUFFIX, MIDDLE)]

    def convert(batches):
        for batch in batches:
            for start, stop in A.text_slices(batch.column("text")):
                yield reorder(batch.slice(start, stop - start))

    def reorder(part: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = A.text_bytes(part.column("text"))
        matrix = ClassMatrix(byte_classes(data, bounds))
        start, end = bounds[:-1], bounds[1:] - 1
        n = matrix.with_bit(ENDS, end) - matrix.with_bit(ENDS, start)
        drawn = np.array([draws(seed, x) for x in part.column("id").to_pylist()], np.int64).reshape(-1, 4)
        units = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
        cuts = [matrix.cut(start, end, units[:, i]) for i in (0, 1)]
        chars = [matrix.with_bit(OPENS, x) for x in (start, *cuts)]
        forms, out = [], []
        for a, b, c, d, (_, _, h3, h4) in zip(start, *cuts, end, drawn):
            text = data[a:d].tobytes()
            if h3 % 100 >= percent or not text or any(x in text for x in marks):
                forms.append("plain")
                out.append(text)
                continue
            prefix, middle, suffix = (m + data[i:j].tobytes() for m, i, j in zip((marks[0], marks[2], marks[1]), (a, b, c), (b, c, d)))
            forms.append("spm" if h4 % 100 < suffix_first else "psm")
            out.append(suffix + prefix + middle if forms[-1] == "spm" else prefix + suffix + middle)
        plain = np.array([x == "plain" for x in forms], bool)
        return pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(n), pa.array(forms, pa.string()), pa.array(chars[1] - chars[0], mask=plain),
             pa.array(chars[2] - chars[1], mask=plain), pa.array(out, pa.binary()).cast(pa.string())], schema.names)

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n", T.LongType()),
        T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
        T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType())])
    return rows.mapInArrow(convert, schema)


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` was given, from its output and form."""
    def after(mark: str, text: Column) -> Column:
        return F.split_part(text, F.lit(mark), F.lit(2))

    def before(mark: str, text: Column) -> Column:
        return F.split_part(text, F.lit(mark), F.lit(1))

    middle = after(MIDDLE, output)
    prefix = before(MIDDLE, before(SUFFIX, after(PREFIX, output)))
    suffix = before(MIDDLE, before(PREFIX, after(SUFFIX, output)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, middle, suffix))
