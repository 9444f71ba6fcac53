"""The tree of shared beginnings of conversations, built as a burst trie.

A node stands for the first d turns of one or more conversations.  All
conversations start in one container.  A container with too many turns bursts:
its head becomes a node of the trie, and its conversations move on to a container
for each next turn, past all turns that they share.  The containers left are small.  They are dealt to tasks,
sorted, and each is swept once, which yields its nodes with the sums over their
subtrees.  Heads then add up what lies below them.

A turn is known by a 128-bit hash of its place, role and text, and a node by the
exclusive or of its turns.  Equal conversations are counted before anything is
gathered.  Turns beyond the first ``SPAN`` of a conversation never stand in an
array; their nodes are grouped and summed by pointer doubling.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.session import reliable_checkpoint

#: Turns in a container that is not burst, and turns of a conversation that are held together.
CONTAINER_TURNS = 100_000
SPAN = 1024


def numbered_turns(turns: DataFrame, conv: str, order: list) -> DataFrame:
    """Adds each turn's ``place`` in its conversation, from 1; a conversation may lie in many tasks."""
    ranged = reliable_checkpoint(turns.repartitionByRange(conv, *order).withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy(conv).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first conversation of a partition can have begun in an earlier one.
    begun = (ranged.groupBy("part", conv).count().select("part", conv, F.sum("count").over(earlier).alias("before"))
             .where("before is not null"))
    inside = F.row_number().over(Window.partitionBy("part", conv).orderBy(*order))
    return (ranged.withColumn("inside", inside).join(F.broadcast(begun), ["part", conv], "left")
            .withColumn("place", F.col("inside") + F.coalesce("before", F.lit(0))).drop("part", "inside", "before"))


def _key(a: Column, b: Column) -> Column:
    return F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))


def _xor(x: Column, y: Column) -> Column:
    return _key(x["a"].bitwiseXOR(y["a"]), x["b"].bitwiseXOR(y["b"]))


def _root() -> Column:
    return _key(F.lit(0), F.lit(0))


def _stretches(turns: DataFrame, span: int) -> DataFrame:
    """``conv, part, turns``: up to ``span`` consecutive turns, each with its key since the stretch began."""
    one, two = (F.xxhash64(F.lit(seed), "place", "first", "second") for seed in (3, 4))
    part = F.floor((F.col("place") - 1) / span).alias("part")
    so_far = Window.partitionBy("conv", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = turns.select("conv", "place", part, "size", one.alias("one"), two.alias("two"))
    keyed = rows.select("conv", "part", F.struct(
        "place", _key(F.bit_xor("one").over(so_far), F.bit_xor("two").over(so_far)).alias("key"), "size").alias("turn"))
    return keyed.groupBy("conv", "part").agg(F.sort_array(F.collect_list("turn")).alias("turns"))


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """For nodes ``key, up, leaves, saved``: both values summed over each node's subtree.

    After k passes a node holds the sums of all within 2 ** k levels below it and
    points 2 ** k levels up, so a chain of a million nodes takes twenty passes.
    """
    state = reliable_checkpoint(nodes.select("key", "up", "leaves", "saved"))
    while True:
        below = state.where("up is not null").groupBy(F.col("up").alias("key")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        above = state.select(F.col("key").alias("up"), F.col("up").alias("next"))
        state = reliable_checkpoint(state.join(below, "key", "left").join(above, "up", "left").select(
            "key", F.col("next").alias("up"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")))
        if state.where("up is not null").isEmpty():
            return state.select("key", "leaves", "saved")


NODE = "key struct<a:long,b:long>, conv {kind}, depth long, parent_conv {kind}, n_convs long, n_children long, n_leaves long, saved long"
_FIELDS = [x.split()[0] for x in NODE.split(", ")]


def _deep_nodes(stretches: DataFrame) -> DataFrame:
    """The nodes of all turns beyond the first stretch of their conversation."""
    last = F.element_at("turns", -1)["key"]
    before = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    long = stretches.join(stretches.where("part = 1").select("conv"), "conv", "left_semi")
    head = _key(F.bit_xor(last["a"]).over(before), F.bit_xor(last["b"]).over(before))
    rows = long.withColumn("head", head).where("part > 0").select("conv", "head", "turns", F.posexplode("turns").alias("i", "turn"))
    up = F.when(F.col("i") == 0, F.col("head")).otherwise(_xor(F.get("turns", F.col("i") - 1)["key"], F.col("head")))
    nodes = reliable_checkpoint(
        rows.select(_xor(F.col("turn.key"), F.col("head")).alias("key"), up.alias("up"), "conv", "turn.place", "turn.size")
        .groupBy("key", "up").agg(F.min("conv").alias("conv"), F.first("place").alias("depth"), F.first("size").alias("size"),
                                  F.count("*").alias("n_convs")))
    children = nodes.groupBy(F.col("up").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = reliable_checkpoint(nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    own = nodes.select("key", "up", (F.col("n_children") == 0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    parents = nodes.select(F.col("key").alias("up"), F.col("conv").alias("parent_conv"))
    return nodes.join(subtree_sums(own), "key").join(parents, "up", "left")


def _burst(held: DataFrame) -> DataFrame:
    """The nodes from the head of each container down to the last one that all its conversations share."""
    found = held.groupBy("head").agg(
        F.min("conv").alias("conv"), F.sum("n").alias("n_convs"), F.first("cut").alias("cut"), F.first("up").alias("up"),
        F.first("parent_conv").alias("parent_conv"), F.min("turns").alias("low"), F.max("turns").alias("high"))
    # What the first and the last sequence in order share, all of them share.
    same = F.zip_with("low", "high", lambda x, y: F.coalesce(x["key"] == y["key"], F.lit(False)))
    shared = F.array_position(F.array_append(same, F.lit(False)), F.lit(False)) - 1
    branch = F.greatest(F.col("cut"), F.least(shared, F.size("low") - 1).cast("int"))
    chain = found.withColumn("branch", branch).withColumn("depth", F.explode(F.sequence("cut", "branch")))

    def key(depth: Column) -> Column:
        return F.coalesce(F.get("low", depth - 1)["key"], _root())

    first = F.col("depth") == F.col("cut")
    return chain.select(
        key(F.col("depth")).alias("key"), F.when(first, F.col("up")).otherwise(key(F.col("depth") - 1)).alias("up"), "conv", "depth",
        F.when(first, F.col("parent_conv")).otherwise(F.col("conv")).alias("parent_conv"), "n_convs",
        F.coalesce(F.get("low", F.col("depth") - 1)["size"], F.lit(0)).alias("size"), F.col("head").alias("first_head"), "branch")


def _sweep(rows: DataFrame, kind: T.DataType) -> DataFrame:
    """The nodes of all containers; each is read in order, and a node is done when no sequence can reach it any more."""
    schema = T._parse_datatype_string(NODE.format(kind=kind.simpleString()) + ", up struct<a:long,b:long>")

    def nodes(batches):
        path, done, head = [], [], None  # a node: key, conv, depth, n, children, leaves, saved, size, finished children

        def close(depth: int) -> None:
            while len(path) > depth:
                node = path.pop()
                node[5] += not node[4]
                node[6] += (node[3] - 1) * node[7]
                done.extend((*x[:3], node[1], *x[3:7], None) for x in node[8])
                node[8] = None
                if path:
                    above = path[-1]
                    above[1] = min(above[1], node[1])
                    above[3:7] = above[3] + node[3], above[4] + 1, above[5] + node[5], above[6] + node[6]
                    above[8].append(node)
                else:
                    done.append((*node[:3], head[2], *node[3:7], head[1]))

        def batch():
            columns = list(zip(*done))
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], schema.names)

        types = None
        for part in batches:
            key = part.schema.field("head").type
            whole, number = part.schema.field("conv").type, pa.int64()
            types = [key, whole, number, whole, number, number, number, number, key]
            for row in part.to_pylist():
                if head is None or row["head"] != head[0]:
                    close(0)
                    head = row["head"], row["up"], row["parent_conv"]
                    path.append([row["head"], row["conv"], row["cut"], 0, 0, 0, 0, row["head_size"], []])
                same, rest = 1, row["rest"]
                while same < len(path) and same <= len(rest) and path[same][0] == rest[same - 1]["key"]:
                    same += 1
                close(same)
                for turn in rest[same - 1:]:
                    path.append([turn["key"], row["conv"], turn["place"], 0, 0, 0, 0, turn["size"], []])
                end, below = path[-1], row["below"]
                end[1], end[3] = min(end[1], row["conv"]), end[3] + row["n"]
                if below:
                    end[4:7] = end[4] + below["n_children"], end[5] + below["leaves"], end[6] + below["saved"]
                if len(done) > 20_000:
                    yield batch()
        close(0)
        if done:
            yield batch()

    return rows.repartition("head").sortWithinPartitions("head", "rest").mapInArrow(nodes, schema)


def build(turns: DataFrame, conversations: DataFrame | None = None, *, conv_col: str = "conv_id", turn_col: str = "turn",
          role_col: str = "role", text_col: str = "text", container: int = CONTAINER_TURNS,
          span: int = SPAN) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    Nodes have ``key``, ``conv`` (their smallest conversation), ``depth``,
    ``parent_conv``, ``n_convs``, ``n_children``, and over their subtree
    ``n_leaves`` and ``saved``: the bytes of text that need no second reading
    because conversations share them.  The second table has ``conv, key``.

    Turns are ordered by number, those without one first, then by role and text;
    a null role or text is empty.  ``conversations`` may name conversations
    without turns, which end at the root.  Turns without a conversation are left
    out.  Without any conversation there is no node.
    """
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in (role_col, text_col))
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), F.octet_length(text).cast("long").alias("size"),
        F.substring(text, 1, 64).alias("opening"), F.xxhash64(F.lit(1), role, text).alias("first"), F.xxhash64(F.lit(2), role, text).alias("second"))
    kind = rows.schema["conv"].dataType
    stretches = reliable_checkpoint(_stretches(numbered_turns(rows, "conv", ["turn", "role", "opening", "first"]), span))
    last = F.element_at("turns", -1)["key"]
    ends = stretches.groupBy("conv").agg(F.bit_xor(last["a"]).alias("a"), F.bit_xor(last["b"]).alias("b")).select(
        "conv", _key(F.col("a"), F.col("b")).alias("key"))
    short = stretches.where("part = 0").select("conv", "turns", last.alias("end"))
    if conversations is not None:
        silent = conversations.select(F.col(conv_col).alias("conv")).where("conv is not null").distinct().join(ends, "conv", "left_anti")
        ends = ends.unionByName(silent.withColumn("key", _root()))
        short = short.unionByName(silent.select("conv", F.array().cast(short.schema["turns"].dataType).alias("turns"), _root().alias("end")))
    below = "struct<n_children:long,leaves:long,saved:long>"
    open_ = short.groupBy("end").agg(F.min("conv").alias("conv"), F.count("*").alias("n"), F.first("turns").alias("turns"))
    deep = None
    if stretches.where("part > 0").isEmpty():
        open_ = open_.withColumn("below", F.lit(None).cast(below))
    else:
        deep = reliable_checkpoint(_deep_nodes(stretches))
        tops = deep.where(F.col("depth") == span + 1).groupBy(F.col("up").alias("end")).agg(
            F.struct(F.count("*").alias("n_children"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).cast(below).alias("below"))
        open_ = open_.join(tops, "end", "left")
    open_ = reliable_checkpoint(open_.drop("end").withColumns({
        "up": F.lit(None).cast("struct<a:long,b:long>"), "parent_conv": F.lit(None).cast(kind), "cut": F.lit(0)}))

    closed, heads = [], []
    while True:
        top = F.get("turns", F.col("cut") - 1)
        held = open_.withColumns({"head": F.coalesce(top["key"], _root()), "head_size": F.coalesce(top["size"], F.lit(0))})
        # A container that bursts holds more than `container` turns, so there are few of them.
        full = reliable_checkpoint(held.groupBy("head").agg(F.sum(F.size("turns") - F.col("cut")).alias("held"))
                                   .where(F.col("held") > container).select("head"))
        if full.isEmpty():
            closed.append(held)
            break
        closed.append(reliable_checkpoint(held.join(F.broadcast(full), "head", "left_anti")))
        burst = reliable_checkpoint(_burst(held.join(F.broadcast(full), "head", "left_semi")))
        heads.append(burst)
        passed = burst.where("depth = branch").select(F.col("first_head").alias("head"), F.col("key").alias("up"),
                                                      F.col("conv").alias("parent_conv"), "branch")
        open_ = reliable_checkpoint(
            held.drop("up", "parent_conv").join(F.broadcast(passed), "head").where(F.size("turns") > F.col("branch"))
            .select("conv", "n", "turns", "below", "up", "parent_conv", (F.col("branch") + 1).alias("cut")))

    columns = ["head", "up", "parent_conv", "cut", "head_size", "rest", "conv", "n", "below"]
    nodes = reliable_checkpoint(_sweep(reduce(DataFrame.unionByName, [
        x.withColumn("rest", F.slice("turns", F.col("cut") + 1, F.greatest(F.size("turns") - F.col("cut"), F.lit(0)))).select(columns)
        for x in closed]), kind))
    found = nodes.select(_FIELDS)
    if heads:
        heads = reliable_checkpoint(reduce(DataFrame.unionByName, heads))
        tops = nodes.where("up is not null").groupBy(F.col("up").alias("key")).agg(
            F.count("*").alias("n_children"), F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("saved"))
        inner = heads.where("up is not null").groupBy(F.col("up").alias("key")).agg(F.count("*").alias("n_heads"))
        value = lambda x: F.coalesce(x, F.lit(0))
        known = reliable_checkpoint(heads.join(tops, "key", "left").join(inner, "key", "left").select(
            "key", "up", "conv", F.col("depth").cast("long").alias("depth"), "parent_conv", "n_convs",
            (value("n_children") + value("n_heads")).alias("n_children"), value("leaves").alias("leaves"),
            (value("saved") + (F.col("n_convs") - 1) * F.col("size")).alias("saved")))
        sums = subtree_sums(known).withColumnRenamed("leaves", "n_leaves")
        found = found.unionByName(known.drop("leaves", "saved", "up").join(sums, "key").select(_FIELDS))
    if deep is not None:
        # The highest of the deep nodes hang on nodes that were swept.
        hooks = nodes.where(F.col("depth") == span).select(F.col("key").alias("up"), F.col("conv").alias("hook"))
        found = found.unionByName(deep.join(hooks, "up", "left").withColumns({
            "parent_conv": F.coalesce("parent_conv", "hook"), "n_leaves": F.col("leaves")}).select(_FIELDS))
    return found, ends


def digest_ends(ends: DataFrame) -> DataFrame:
    """``key, digest``: the SHA-256 of the ids of all conversations that end at a node, ascending, joined by commas.

    The ids of a node pass through its task one by one; they are never held together.
    """
    def digests(batches):
        key, state = None, None
        for batch in batches:
            done = []
            for now, conv in zip(batch.column("key").to_pylist(), batch.column("conv").to_pylist()):
                if state is None or now != key:
                    done += [(key, state.hexdigest())] if state else []
                    key, state = now, hashlib.sha256(str(conv).encode())
                else:
                    state.update(f",{conv}".encode())
            kind = batch.column("key").type
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], t) for i, t in enumerate((kind, pa.string()))], ["key", "digest"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([key], kind), pa.array([state.hexdigest()])], ["key", "digest"])

    return ends.repartition("key").sortWithinPartitions("key", "conv").select("key", "conv").mapInArrow(
        digests, "key struct<a:long,b:long>, digest string")
