"""Token ids in a searchable binary form: one wavelet matrix per shard.

A wavelet matrix stores n token ids of b bits as b bit-planes of n bits, each
plane holding one bit of every id, with the ids stably sorted by the bits
above it.  With the number of ones before every 512th bit, it answers three
questions without decoding the rest: which id stands at a position, how often
an id occurs before a position, and where its k-th occurrence is.

:func:`write_shards` cuts the documents into ranges of ascending id and writes
one Parquet row per shard through Spark's writer, so a lost executor leaves no
half-written shard and any file system that Spark knows will do.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.llm import arrow_text as A
from tasador.llm.tokens import word_encoder

#: Ids in a shard, and bytes of text dealt to one task.
SHARD_TOKENS = 4 << 20
TASK_BYTES = 32 << 20
BLOCK = 512


class WaveletMatrix:
    """Rank, select and access over a sequence of token ids."""

    def __init__(self, size: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.size, self.zeros = size, zeros
        self.planes = [np.frombuffer(x, np.uint8) for x in planes]
        self.ranks = [np.frombuffer(x, np.uint32) for x in ranks]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> "WaveletMatrix":
        zeros, planes, ranks, rest = [], [], [], ids
        for level in reversed(range(bits)):
            one = (rest >> level & 1).view(bool) if rest.dtype == np.uint8 else (rest >> level & 1).astype(bool)
            plane = np.packbits(one, bitorder="little")
            block = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), BLOCK // 8),
                                    dtype=np.uint32) if len(plane) else np.empty(0, np.uint32)
            before = np.zeros(len(block) + 1, np.uint32)
            np.cumsum(block, out=before[1:])
            low = rest[~one]
            rest = np.concatenate([low, rest[one]])
            zeros.append(len(low))
            planes.append(plane.tobytes())
            ranks.append(before.tobytes())
        return cls(len(ids), zeros, planes, ranks)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block = end // BLOCK
        part = self.planes[level][block * BLOCK // 8:(end + 7) // 8]
        bits = np.unpackbits(part, bitorder="little")[:end - block * BLOCK]
        return int(self.ranks[level][block]) + int(bits.sum())

    def access(self, position: int) -> int:
        """The id at ``position``."""
        value = 0
        for level in range(len(self.planes)):
            one = self.planes[level][position // 8] >> (position % 8) & 1
            ones = self._ones(level, position)
            position = self.zeros[level] + ones if one else position - ones
            value = value << 1 | int(one)
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie below the last plane."""
        start, bits = 0, len(self.planes)
        if value < 0 or value >> bits:
            return 0, 0
        for level in range(bits):
            low, high = self._ones(level, start), self._ones(level, end)
            if value >> (bits - 1 - level) & 1:
                start, end = self.zeros[level] + low, self.zeros[level] + high
            else:
                start, end = start - low, end - high
        return start, end

    def rank(self, value: int, end: int) -> int:
        """How often ``value`` occurs before position ``end``."""
        start, stop = self._range(value, end)
        return stop - start

    def select(self, value: int, k: int) -> int:
        """The position of the k-th occurrence of ``value``, from 0; -1 if there are fewer."""
        start, stop = self._range(value, self.size)
        if not 0 <= k < stop - start:
            return -1
        position = start + k
        for level in reversed(range(len(self.planes))):
            one = position >= self.zeros[level]
            wanted = position - self.zeros[level] if one else position
            position = self._find(level, wanted, one)
        return position

    def _find(self, level: int, k: int, one: bool) -> int:
        """The position of the k-th one, or zero, of a plane."""
        before = self.ranks[level].astype(np.int64)
        if not one:
            before = np.minimum(np.arange(len(before)) * BLOCK, self.size) - before
        block = int(np.searchsorted(before, k, "right")) - 1
        part = self.planes[level][block * BLOCK // 8:(block + 1) * BLOCK // 8]
        bits = np.unpackbits(part, bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == one)[k - before[block]])

    def decode(self) -> np.ndarray:
        """All ids in order."""
        bits = len(self.planes)
        rest = np.zeros(self.size, np.uint16 if bits <= 16 else np.uint32)
        for level in reversed(range(bits)):
            one = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            up = np.empty_like(rest)
            up[~one] = rest[:self.zeros[level]]
            up[one] = rest[self.zeros[level]:] | rest.dtype.type(1 << (bits - 1 - level))
            rest = up
        return rest


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, *, keep_spaces: bool = True,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes the token ids of every text, each followed by ``end_id``, in ascending id order.

    A null or empty text is the end id alone.  Rows with equal ids stand side
    by side in no set order, rows with a null id come first.  Other columns are
    not read.  ``path`` must not exist.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(1, math.ceil(total / TASK_BYTES))

    def shards(batches):
        encoder = word_encoder(tokenizer, keep_spaces)
        bits = max(encoder.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        kind = np.uint16 if bits <= 16 else np.uint32
        held, count, number = [], 0, TaskContext.get().partitionId() << 32

        def shard():
            matrix = WaveletMatrix.build(np.concatenate([x for x, _, _ in held]), bits)
            return pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()),
                pa.array([matrix.size], pa.int64()),
                pa.array([pa.concat_arrays([x for _, x, _ in held])], pa.list_(held[0][1].type)),
                pa.array([np.concatenate([x for _, _, x in held])], pa.list_(pa.int64())),
                pa.array([matrix.zeros], pa.list_(pa.int64())),
                pa.array([[x.tobytes() for x in matrix.planes]], pa.list_(pa.binary())),
                pa.array([[x.tobytes() for x in matrix.ranks]], pa.list_(pa.binary())),
            ], ["shard", "n_tokens", "ids", "lengths", "zeros", "planes", "ranks"])

        for batch in batches:
            for start, stop in A.text_slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                ids, bounds = encoder.encode(part.column("text"))
                closed = np.insert(ids.astype(kind), bounds[1:], end_id)
                held.append((closed, part.column("id"), np.diff(bounds) + 1))
                count += len(closed)
                if count >= SHARD_TOKENS:
                    yield shard()
                    held, count, number = [], 0, number + 1
        if held:
            yield shard()

    kind = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("shard", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.ArrayType(kind)), T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("zeros", T.ArrayType(T.LongType())),
        T.StructField("planes", T.ArrayType(T.BinaryType())), T.StructField("ranks", T.ArrayType(T.BinaryType())),
    ])
    (texts.repartitionByRange(tasks, "id").sortWithinPartitions("id")
     .mapInArrow(shards, schema).write.option("compression", "zstd").parquet(path))


def read_matrices(rows):
    """The wavelet matrix, document ids and document lengths of each row of a shard file."""
    for row in rows:
        matrix = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"])
        yield matrix, row["ids"], np.array(row["lengths"], np.int64)


def read_documents(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of the shard files: its place among all ids, its length and a checksum.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)

    def documents(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                matrix = WaveletMatrix(*(row.column(x)[0].as_py() for x in ("n_tokens", "zeros", "planes", "ranks")))
                ids = matrix.decode()
                lengths = row.column("lengths")[0].values.to_numpy()
                ends = np.cumsum(lengths)
                crc = [zlib.crc32(ids[e - n:e].astype("<u4").tobytes()) for e, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [row.column("ids")[0].values, pa.array(np.full(len(crc), row.column("shard")[0].as_py())),
                     pa.array(ends - lengths), pa.array(lengths), pa.array(crc, pa.int64())],
                    [id_col, "shard", "inside", "n_tokens", "ids_crc32"])

    schema = T.StructType([T.StructField(id_col, shards.schema["ids"].dataType.elementType)] + [
        T.StructField(x, T.LongType()) for x in ("shard", "inside", "n_tokens", "ids_crc32")])
    read = shards.select("shard", "n_tokens", "ids", "lengths", "zeros", "planes", "ranks")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard
    starts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    return (read.mapInArrow(documents, schema).join(starts, "shard")
            .select(id_col, (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))
