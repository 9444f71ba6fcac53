"""Near-duplicate documents by 64-bit SimHash, found with covering locality-sensitive hashing.

A fingerprint bit is set where more than half of a text's shingle hashes have
it set.  To find all pairs of fingerprints that differ in at most r bits, every
bit position gets a non-zero vector of r + 1 bits, and every non-zero vector v
a table that keys a fingerprint by the positions not orthogonal to v (Pagh,
2016).  Some v is orthogonal to any r positions, so a pair that differs only
there shares a key in the table of v: none is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.llm.graph import components
from tasador.session import reliable_checkpoint

BITS = 64
#: Fingerprints under one key above which the key is split by a second family of tables.
WIDE_KEY = 20_000


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles; ASCII capitals count as small letters."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(x), seed) for x in parts], np.uint64)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(over, bitorder="little").view("<u8")[0])


def covering_masks(radius: int, turn: int = 0) -> list[int]:
    """One bit mask per table; fingerprints that differ in at most ``radius`` bits agree under one of them."""
    vectors = (1 << radius + 1) - 1
    vector = [(i * (7 if turn else 1) + i // vectors * turn) % vectors + 1 for i in range(BITS)]
    return [sum(1 << i for i, u in enumerate(vector) if (u & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def near_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join distinct fingerprints exactly as all pairs within ``radius`` would.

    Each fingerprint is compared only with those that nothing has reached yet,
    so a dense group takes few passes and gives fewer links than members.
    """
    rest, roots, members = np.sort(prints), [], []
    while len(rest) > 1:
        root, rest, reached = rest[0], rest[1:], [rest[0]]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                reached.extend(found)
                members.append(found)
                roots.append(np.full(len(found), root))
    if not members:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return np.concatenate(roots), np.concatenate(members)


def _keyed(prints: DataFrame, masks: list[int], held: list[int] | None = None) -> DataFrame:
    """A row per fingerprint and table; ``held`` has the mask that each present table already keeps."""
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    tables = F.explode(F.array(*(F.struct(F.lit(i).alias("sub"), F.lit(m).cast("long").alias("mask"))
                                 for i, m in enumerate(signed)))).alias("t")
    if held is None:
        return prints.select("fp", tables).select(
            "fp", F.col("t.sub").alias("table"), F.col("fp").bitwiseAND(F.col("t.mask")).alias("key"))
    kept = F.element_at(F.array(*(F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in held)),
                        F.col("table") + 1)
    return prints.select("fp", "table", tables).select(
        "fp", ((F.col("t.sub") + 1) * len(held) + F.col("table")).alias("table"),
        F.col("fp").bitwiseAND(kept.bitwiseOR(F.col("t.mask"))).alias("key"))


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect the distinct fingerprints ``fp`` as all pairs within ``radius`` bits do."""
    masks = covering_masks(radius)
    keyed = _keyed(prints, masks)
    wide = reliable_checkpoint(keyed.groupBy("table", "key").count().where(F.col("count") > WIDE_KEY).drop("count"))
    if not wide.isEmpty():
        # Under a key about half the bits are free; a second family halves them again, which bounds each group.
        deeper = _keyed(keyed.join(wide, ["table", "key"], "left_semi"), covering_masks(radius, 1), masks)
        keyed = keyed.join(wide, ["table", "key"], "left_anti").unionByName(deeper)

    def links(batches):
        held = None

        def flush(table):
            fp = table.column("fp").to_numpy().view(np.uint64)
            edge = np.flatnonzero(table.column("first").to_numpy(zero_copy_only=False))
            found = [near_links(fp[s:e], radius) for s, e in zip(edge, np.append(edge[1:], len(fp))) if e - s > 1]
            roots, members = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.uint64),) * 2
            return pa.RecordBatch.from_arrays(
                [pa.array(roots.view(np.int64)), pa.array(members.view(np.int64))], ["a", "b"])

        for batch in batches:  # a key may go on in the next batch
            held = pa.concat_batches([held, batch]) if held is not None else batch
            last = pc.index_in(pa.scalar(True), held.column("first").slice(1)).as_py()
            if last is None:
                continue
            cut = int(np.flatnonzero(held.column("first").to_numpy(zero_copy_only=False))[-1])
            yield flush(held.slice(0, cut))
            held = held.slice(cut)
        if held is not None and held.num_rows:
            yield flush(held)

    by_key = Window.partitionBy("table", "key").orderBy("fp")
    first = F.lag("fp").over(by_key).isNull().alias("first")
    return keyed.select("fp", first).mapInArrow(links, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, *, shingle: int = 3, radius: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its fingerprint and the smallest id that links of at most ``radius`` bits reach.

    Returns ``id_col``, ``fingerprint`` (long) and ``component_id``, one row per
    input row.  Null, empty and blank texts have fingerprint zero and link like
    any other.  Null ids are never the smallest unless a group has no other.
    Other columns are not read.
    """

    @F.arrow_udf(T.LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        found = [fingerprint(x.as_py() or b"", shingle) for x in texts.cast(pa.large_binary())]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    prints = reliable_checkpoint(docs.select(
        F.col(id_col), simhash.asNondeterministic()(F.col(text_col).cast("string")).alias("fp")))
    distinct = reliable_checkpoint(prints.groupBy("fp").agg(F.min(id_col).alias("least")))
    roots = components(link_fingerprints(distinct, radius))
    joined = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    least = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    known = joined.join(least, "root").select("fp", "component_id")
    return prints.join(known, "fp").select(id_col, F.col("fp").alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, *, shingle: int = 3, radius: int = 3,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that a near duplicate with a smaller id stands for.

    Rows that share an id stay or go together; rows with a null id stay.
    """
    found = near_duplicates(docs, shingle=shingle, radius=radius, id_col=id_col, text_col=text_col)
    dropped = reliable_checkpoint(found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct())
    return docs.join(dropped, id_col, "left_anti")
