"""Finds benchmark passages in training documents with suffix arrays over the training text.

Every task builds suffix arrays over its shard of documents and binary-searches
the suffixes of all benchmark items in them, which gives every place where a
run of item words stands verbatim.  Only places where a match begins are listed,
those where the word before differs, and each match is then followed to its end;
so a text that repeats itself costs no more than its matches.  A word that no
item has ends every match, so it also ends a suffix, and runs too short for a
match are not indexed.

The benchmark is read in blocks of a bounded number of words; each block goes to
all tasks.  After every few blocks the result is stored, so a benchmark of any
size is searched whole while few blocks are held at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.llm import arrow_text as A
from tasador.session import reliable_checkpoint

#: Words of benchmark text sent to the tasks at once.
BLOCK_WORDS = 2_000_000
#: Blocks that a task searches before the result is stored.
BLOCKS_AT_ONCE = 3

MATCH = T.StructType([T.StructField("item_id", T.StringType()), T.StructField("item_word", T.LongType()),
                      T.StructField("word", T.LongType()), T.StructField("n_words", T.LongType())])


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text, and where each text's words begin."""
    data, bounds = A.text_bytes(column)
    data = A.TO_LOWER[data]
    start, end = A.spans(A.LOWER_ALNUM[data])
    return A.span_hashes(data, start, end), np.searchsorted(start, bounds)


class Queries:
    """The suffixes of a block of benchmark items, by the length that a match needs."""

    def __init__(self, items: list[tuple], window: int):
        hashes, first = words_of(pa.array([x[1] for x in items], pa.string()))
        self.names = np.array([None if x[0] is None else str(x[0]) for x in items], object)
        self.vocabulary, words = np.unique(hashes, return_inverse=True)
        self.words = words.astype(np.int32) + 1
        size = np.diff(first)
        need = np.minimum(window, size)
        number = np.where(size > 0, size - need + 1, 0)
        self.item = np.repeat(np.arange(len(items)), number)
        self.at = np.arange(len(self.item)) - np.repeat(np.cumsum(number) - number, number)
        self.place = first[self.item] + self.at
        self.need = need[self.item]
        self.left = size[self.item] - self.at  # words from here to the end of the item
        self.shortest = int(self.need.min()) if len(self.need) else 0
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.vocabulary & np.uint64((1 << 20) - 1)] = True

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word in the block's vocabulary, 0 for others."""
        out = np.zeros(len(hashes), np.int32)
        at = np.flatnonzero(self.maybe[hashes & np.uint64((1 << 20) - 1)])
        near = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), len(self.vocabulary) - 1)
        out[at] = np.where(self.vocabulary[near] == hashes[at], near + 1, 0)
        return out


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` words or more, by prefix doubling."""
    rank, step = words.astype(np.int64), 1
    while step < depth and len(words):
        after = np.zeros(len(rank), np.int64)
        after[:-step] = rank[step:] + 1
        _, fresh = np.unique(rank * (len(words) + int(words.max()) + 2) + after, return_inverse=True)
        rank, step = fresh, 2 * step
    return np.argsort(rank, kind="stable")


def search(text: np.ndarray, order: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``wanted``, the range of ``order`` whose suffixes begin with it."""
    width = wanted.shape[1]
    padded = np.concatenate([text, np.zeros(width, text.dtype)])
    ends = []
    for upper in (False, True):
        low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order))
        while (open_ := low < high).any():
            middle = np.where(open_, (low + high) // 2, 0)
            found = padded[order[middle][:, None] + np.arange(width)]
            differs = found != wanted
            at = differs.argmax(axis=1)
            row = np.arange(len(wanted))
            less = np.where(differs[row, at], found[row, at] < wanted[row, at], upper)
            low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
        ends.append(low)
    return ends[0], ends[1]


def beginnings(text: np.ndarray, places: np.ndarray, queries: Queries, asked: np.ndarray, low: np.ndarray,
               high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The asked suffixes and text places of all matches that the word before does not extend.

    ``places`` from ``low`` to ``high`` are those where each suffix stands.  They
    are sorted by the word before, so those to leave out are neighbours.
    """
    some = high > low
    asked, low, high = asked[some], low[some], high[some]
    ranges, group = np.unique(low, return_inverse=True)  # equal windows share their range
    size = np.zeros(len(ranges), np.int64)
    size[group] = high - low
    first = np.cumsum(size) - size
    held = places[np.repeat(ranges - first, size) + np.arange(size.sum())]
    before = np.where(held > 0, text[held - 1], 0).astype(np.int64)
    kinds = len(queries.vocabulary) + 2
    key = np.repeat(np.arange(len(ranges)), size) * kinds + before
    order = np.argsort(key, kind="stable")
    held, key = held[order], key[order]
    word = np.where(queries.at[asked] > 0, queries.words[queries.place[asked] - 1], kinds - 1)  # no text has the last kind
    cut = [np.searchsorted(key, group * kinds + word, side) for side in ("left", "right")]
    starts = np.concatenate([first[group], cut[1]])
    times = np.concatenate([cut[0] - first[group], first[group] + size[group] - cut[1]])
    return np.repeat(np.concatenate([asked, asked]), times), held[
        np.repeat(starts - np.cumsum(times) + times, times) + np.arange(times.sum())]


def follow(text: np.ndarray, queries: Queries, which: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many words each match has, from suffix ``which`` at text place ``at`` on."""
    length, open_ = queries.need[which].copy(), np.arange(len(which))
    while len(open_):
        width = max(16, min(1 << 16, (1 << 20) // len(open_)))
        going = []
        for part in np.array_split(open_, 1 + len(open_) * width // (1 << 22)):
            done = length[part][:, None] + np.arange(width)
            ours = queries.words[np.minimum(queries.place[which[part]][:, None] + done, len(queries.words) - 1)]
            same = (ours == text[np.minimum(at[part][:, None] + done, len(text) - 1)]) & (done < queries.left[which[part]][:, None])
            whole = same.all(axis=1)
            length[part] += np.where(whole, width, same.argmin(axis=1))
            going.append(part[whole])
        open_ = np.concatenate(going)
    return length


def find(column: pa.Array, queries: Queries) -> tuple[np.ndarray, list[np.ndarray]]:
    """Words of each text, and all longest matches as columns text, item, item word, word, length."""
    counts, texts, rows, places = [], [], [], []
    for start, stop in A.text_slices(column):
        hashes, first = words_of(column.slice(start, stop - start))
        counts.append(np.diff(first))
        if not queries.shortest:
            continue
        known = queries.known(hashes)
        row = np.repeat(np.arange(start, stop), np.diff(first))
        cut = np.zeros(len(known) + 1, bool)
        cut[first] = True
        begin, end = A.spans(known > 0)
        inner = np.flatnonzero(cut[:-1] & (known > 0))  # a run ends with its text
        begin, end = np.union1d(begin, inner), np.union1d(end, inner[~np.isin(inner, begin)])
        long = end - begin >= queries.shortest
        for b, e in zip(begin[long], end[long]):
            texts += [known[b:e], np.zeros(1, np.int32)]
            rows.append(np.full(e - b + 1, row[b]))
            places.append(np.arange(b, e + 1) - first[row[b] - start])
    n_words = np.concatenate(counts) if counts else np.empty(0, np.int64)
    if not texts:
        return n_words, [np.empty(0, np.int64)] * 5
    text, rows, places = np.concatenate(texts), np.concatenate(rows), np.concatenate(places)
    order = suffix_array(text, int(queries.need.max()))
    hits = []
    for need in np.unique(queries.need):
        asked = np.flatnonzero(queries.need == need)
        low, high = search(text, order, queries.words[queries.place[asked][:, None] + np.arange(need)])
        which, at = beginnings(text, order, queries, asked, low, high)
        hits.append((rows[at], queries.item[which], queries.at[which], places[at], follow(text, queries, which, at)))
    row, item, item_word, word, length = (np.concatenate(x) for x in zip(*hits))
    sort = np.lexsort((word, word - item_word, item, row))
    return n_words, [x[sort] for x in (row, item, item_word, word, length)]


def _matcher(queries: Queries):
    @F.arrow_udf(T.StructType([T.StructField("n_words", T.LongType()), T.StructField("matches", T.ArrayType(MATCH))]))
    def matches(texts: pa.Array) -> pa.Array:
        n_words, (row, item, item_word, word, length) = find(texts, queries)
        found = pa.StructArray.from_arrays(
            [pa.array(queries.names[item], pa.string()), *(pa.array(x, pa.int64()) for x in (item_word, word, length))],
            MATCH.names)
        offsets = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32())
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.ListArray.from_arrays(offsets, found)],
                                          ["n_words", "matches"])

    return matches.asNondeterministic()


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int):
    """The benchmark as queries, a bounded number of words at a time."""
    block, size = [], 0
    for row in benchmark.select(id_col, F.col(text_col).cast("string")).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "") // 2
        if size > BLOCK_WORDS:
            yield Queries(block, window)
            block, size = [], 0
    yield Queries(block, window)


def find_matches(docs: DataFrame, benchmark: DataFrame, *, window: int = 10, text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", column: str = "found") -> DataFrame:
    """``docs`` with a struct column: ``n_words`` and all ``matches`` with benchmark items.

    A match is a run of words that stands in an item and in the document, as
    long as it can be, of at least ``window`` words or a whole shorter item.
    Words are runs of digits, letters and characters beyond ASCII; capitals A-Z
    count as small.  Null and blank texts and items have no words and match
    nothing.  Texts of any length are searched whole, and rows with equal ids each
    for itself.  All rows and columns stay; a column named ``column`` is replaced.
    """
    out, text, kept = docs, F.col(text_col).cast("string"), [F.col(f"`{x}`") for x in docs.columns if x != column]
    for number, queries in enumerate(benchmark_blocks(benchmark, item_id_col, item_text_col, window)):
        if number and number % BLOCKS_AT_ONCE == 0:
            out = reliable_checkpoint(out)  # lets go of the blocks before
        more = _matcher(queries)(text)
        if number:
            out = out.withColumn("_more", more).select(*kept, F.struct(
                F.col(column)["n_words"].alias("n_words"), F.concat(F.col(column)["matches"], F.col("_more.matches")).alias("matches")).alias(column))
        else:
            out = out.withColumn(column, more)
    return out


def is_contaminated(column: str = "found") -> Column:
    return F.size(F.col(column)["matches"]) > 0


def hit_words(column: str = "found") -> Column:
    """How many words of a document lie in any match."""
    spans = F.array_sort(F.transform(F.col(column)["matches"], lambda m: F.struct(
        m["word"].alias("s"), (m["word"] + m["n_words"]).alias("e"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(spans, start, lambda a, m: F.struct(
        (a["n"] + F.greatest(F.lit(0).cast("long"), m["e"] - F.greatest(m["s"], a["end"]))).alias("n"),
        F.greatest(a["end"], m["e"]).alias("end")), lambda a: a["n"])


def items_found(column: str = "found") -> Column:
    """The ids of all items with a match, as text, sorted, each once."""
    return F.array_sort(F.array_distinct(F.filter(
        F.transform(F.col(column)["matches"], lambda m: m["item_id"]), lambda x: x.isNotNull())))
