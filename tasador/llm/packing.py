"""Packs documents into training sequences of a fixed length, cutting as few as possible.

Only pieces of equal length matter for packing, so the whole table is reduced
to a histogram with one count per length.  On it runs the dominance reduction
of Martello and Toth: where a set of pieces beside a given piece is provably at
least as good as every alternative, all sequences of that kind are fixed at
once, and the rest is packed best-fit in order of descending length.  The plan
follows the sequence length, not the number of documents.  Spark then ranks the
pieces of each length and gives every piece the place of its rank.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.llm import arrow_text as A
from tasador.llm.tokens import word_encoder
from tasador.session import reliable_checkpoint

#: Pieces ranked by one task.
RANKED_ROWS = 100_000


def fix_dominating(counts: dict[int, int], capacity: int) -> tuple[list[tuple[Counter, int]], dict[int, int]]:
    """Fixes sequences that some best packing contains; returns them and the counts that are left.

    For a piece of length a, the longest partner b that fits dominates every
    other set beside a if a + b fills the sequence, or if no two pieces fit
    beside a.  Without any partner, a stands alone.
    """
    left, fixed = {k: v for k, v in counts.items() if v}, []
    lengths = sorted(left)

    def use(*pieces: int) -> None:
        need = Counter(pieces)
        times = min(left[x] // n for x, n in need.items())
        fixed.append((need, times))
        for x, n in need.items():
            left[x] -= n * times
            if not left[x]:
                del left[x]
                lengths.remove(x)

    for a in sorted(left, reverse=True):
        while a in left:
            room = capacity - a
            fits = [x for x in lengths[:bisect_left(lengths, room + 1)] if x != a or left[a] > 1]
            if not fits:
                use(a)
                continue
            b = fits[-1]
            smallest = sorted(x for x in fits[:3] for _ in range(min(3, left[x] - (x == a))))[:2]
            if a + b == capacity or len(smallest) < 2 or sum(smallest) > room:
                use(a, b)
            else:
                break
    return fixed, left


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Best-fit in order of descending length, for all pieces of a length and all like sequences at once."""
    rooms: list[int] = []
    open_: dict[int, list[tuple[Counter, int]]] = defaultdict(list)

    def put(contents: Counter, times: int) -> None:
        room = capacity - sum(x * n for x, n in contents.items())
        if not open_[room]:
            insort(rooms, room)
        open_[room].append((contents, times))

    for length in sorted(counts, reverse=True):
        count = counts[length]
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                contents, times, room = Counter(), count, capacity
            else:
                room = rooms[at]
                contents, times = open_[room].pop()
                if not open_[room]:
                    rooms.pop(at)
            each = room // length
            full = min(times, count // each)
            if full:
                put(contents + Counter({length: each}), full)
                count -= full * each
                times -= full
            if times and count:  # fewer are left than one sequence takes
                put(contents + Counter({length: count}), 1)
                count, times = 0, times - 1
            if times and contents:
                put(contents, times)
    return [x for same in open_.values() for x in same]


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows of length, first rank, pieces per sequence, first sequence, offset.

    The rows are sorted by length and first rank; a row holds until the next one.
    """
    fixed, left = fix_dominating(counts, capacity)
    rows, ranks, sequence = [], Counter(), 0
    for contents, times in fixed + best_fit(left, capacity):
        offset = 0
        for length, each in sorted(contents.items(), reverse=True):
            rows.append((length, ranks[length], each, sequence, offset))
            ranks[length] += each * times
            offset += each * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, *, keep_spaces: bool = False,
        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: documents longer than ``capacity`` ids are cut, the others are whole."""

    def pieces(batches):
        encoder = word_encoder(tokenizer, keep_spaces)
        for batch in batches:
            for start, stop in A.text_slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                ids, bounds = encoder.encode(part.column("text"))
                ids = np.insert(ids.astype("<u4"), bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                size = np.diff(bounds)
                number = -(-size // capacity)
                row = np.repeat(np.arange(len(size)), number)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
                at = piece * capacity
                length = np.minimum(capacity, size[row] - at)
                crc = [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(bounds[row] + at, length)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(at),
                     pa.array(length), pa.array(crc, pa.int64())],
                    [id_col, "piece", "start", "length", "ids_crc32"])

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
        *(T.StructField(x, T.LongType()) for x in ("start", "length", "ids_crc32"))])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        pieces, schema)


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, *, keep_spaces: bool = False,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Gives every piece of every document a place in a sequence of at most ``capacity`` ids.

    Each text is followed by ``end_id``; a null or empty text is that id alone.
    Rows with equal or null ids are documents of their own.  Other columns are
    not read.  The pieces of a sequence stand without gaps from offset 0.
    """
    pieces = reliable_checkpoint(cut(docs, tokenizer, end_id, capacity, keep_spaces=keep_spaces,
                                     id_col=id_col, text_col=text_col))
    counts = {x["length"]: x["count"] for x in pieces.groupBy("length").count().collect()}  # at most capacity rows
    places = plan(counts, capacity)

    # Ranks within a length: in parts of bounded size, then shifted by the parts before.
    parts = max(1, math.ceil(sum(counts.values()) / RANKED_ROWS))
    dealt = reliable_checkpoint(pieces.withColumn("part", F.pmod(F.xxhash64(id_col, "start"), F.lit(parts))).withColumn(
        "rank", F.row_number().over(Window.partitionBy("length", "part").orderBy(id_col, "start")) - 1))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = dealt.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))

    @F.arrow_udf(T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        low, high = np.searchsorted(places[:, 0], length), np.searchsorted(places[:, 0], length, "right")
        while (high - low > 1).any():  # the last row of this length that begins at or before the rank
            middle = (low + high) // 2
            after = places[middle, 1] > rank
            wide = high - low > 1
            high = np.where(wide & after, middle, high)
            low = np.where(wide & ~after, middle, low)
        _, first, each, sequence, offset = places[low].T
        return pa.StructArray.from_arrays(
            [pa.array(sequence + (rank - first) // each), pa.array(offset + (rank - first) % each * length)],
            ["sequence_id", "offset"])

    placed = dealt.join(shift, ["length", "part"]).withColumn(
        "place", place("length", (F.col("rank") + F.col("shift")).cast("long")))
    return placed.select(id_col, "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
