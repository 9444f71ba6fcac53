"""Repairs the roles of conversations at minimum cost and renders them for training.

In a legal conversation an optional system turn opens, then user and assistant
take turns, the user first.  For any other sequence, dynamic programming over
that automaton chooses the cheapest mix of merging a turn into the one before,
giving it another role, and inserting an empty turn.

The cost of a stretch of turns is a small matrix from the role before it to the
role at its end, and such matrices combine.  So a conversation may lie in many
partitions: each gives its matrix, the driver picks the roles at the borders,
and each partition settles its own turns.
"""

from __future__ import annotations

import math
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.session import reliable_checkpoint

ROLES = ("start", "system", "user", "assistant")
#: What it costs to merge a turn, to insert an empty one, and to change a known or an unknown role.
MERGE, INSERT, RELABEL, NAME = 1.0, 2.0, 3.0, 1.0
TASK_BYTES = 32 << 20

_NEXT = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}


def _links() -> np.ndarray:
    """The cost of a turn of one role after another; infinite where no single repair will do."""
    cost = np.full((4, 4), np.inf)
    for a, b in ((a, b) for a in range(4) for b in range(1, 4)):
        if ROLES[b] in _NEXT[ROLES[a]]:
            cost[a, b] = 0
        elif a == b:
            cost[a, b] = MERGE
        elif between(a, b) is not None:
            cost[a, b] = INSERT
    return cost


def between(a: int, b: int) -> int | None:
    """The role of an empty turn that makes ``b`` legal after ``a``."""
    return next((ROLES.index(x) for x in _NEXT[ROLES[a]] if ROLES[b] in _NEXT[x]), None)


LINKS = _links()


def step(role: str | None) -> np.ndarray:
    """The cost matrix of one turn whose given role is ``role``."""
    given = (role or "").strip().lower()
    change = np.array([0.0 if given == x else RELABEL if given in ROLES[1:] else NAME for x in ROLES])
    return LINKS + change


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cost matrix of two stretches of turns, one after the other."""
    return (a[:, :, None] + b[None]).min(axis=1)


def repair(roles: list[str | None], before: int = 0, last: int | None = None) -> list[int]:
    """The cheapest legal roles after role ``before``, ending with ``last`` if given."""
    cost = np.full(4, np.inf)
    cost[before] = 0
    came = []
    for role in roles:
        total = cost[:, None] + step(role)
        came.append(total.argmin(axis=0))
        cost = total.min(axis=0)
    at = int(cost.argmin()) if last is None else last
    out = []
    for back in reversed(came):
        out.append(at)
        at = int(back[at])
    return out[::-1]


def render(before: int, role: int, text: str, merged: bool) -> str:
    """What a turn adds to the rendered conversation; the close of a turn comes with what follows it."""
    text = text.replace("<|im_", "<| im_")  # a text can't open or close a turn
    if merged:
        return "\n\n" + text
    empty = [] if ROLES[role] in _NEXT[ROLES[before]] else [between(before, role)]
    opened = "<|im_end|>\n".join(f"<|im_start|>{ROLES[x]}\n" for x in (*empty, role))
    return ("<|im_end|>\n" if before else "") + opened + text


class Border:
    """What a stretch of turns must know of the rest of its conversation."""

    def __init__(self, before: int = 0, last: int | None = None, closes: bool = True, place: int = 0):
        self.before, self.last, self.closes, self.place = before, last, closes, place


def settle_borders(stretches: list[tuple]) -> dict[tuple[int, int], Border]:
    """The cheapest roles at the borders of conversations that lie in several partitions.

    ``stretches`` has partition, side, conversation, turns and cost matrix, in order.
    """
    out: dict[tuple[int, int], Border] = {}
    for conversation, chain in groupby(stretches, lambda x: x[2]):
        chain = list(chain)
        if conversation is None or len(chain) < 2:
            continue
        costs = [np.array([0, np.inf, np.inf, np.inf])]
        for *_, matrix in chain:
            costs.append((costs[-1][:, None] + matrix).min(axis=0))
        last, place = int(costs[-1].argmin()), sum(x[3] for x in chain)
        for i in reversed(range(len(chain))):
            part, side, _, turns, matrix = chain[i]
            before, place = int((costs[i] + matrix[:, last]).argmin()), place - turns
            out[part, side] = Border(before, last, i == len(chain) - 1, place)
            last = before
    return out


def format_conversations(turns: DataFrame, *, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per turn: ``conversation, turn, place, given_role, role, action, rendered``.

    ``rendered`` of all turns of a conversation, joined by ``place``, is the
    repaired conversation; ``action`` is keep, merge, relabel or insert (an
    empty turn stands before this one).  Turns with equal numbers are ordered by
    role and text, those without a number come first, and a turn without a
    conversation is one by itself.  Unknown roles take the role that fits; null
    texts are empty.  Other columns are not read.
    """
    rows = turns.select(F.col(conv_col).alias("conversation"), F.col(turn_col).alias("turn"),
                        F.col(role_col).cast("string").alias("given_role"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    order = ["conversation", "turn", "given_role", F.xxhash64("text")]
    dealt = reliable_checkpoint(
        rows.repartitionByRange(max(1, math.ceil(total / TASK_BYTES)), *order).sortWithinPartitions(*order, "text"))

    kind = turns.schema[conv_col].dataType
    border = T.StructType([
        T.StructField("part", T.LongType()), T.StructField("side", T.LongType()), T.StructField("conversation", kind),
        T.StructField("turns", T.LongType()), T.StructField("matrix", T.ArrayType(T.DoubleType()))])

    def ends(batches):
        """The cost matrices of a partition's first and last conversation."""
        found: list[list] = []
        for batch in batches:
            for conversation, role in zip(*(x.to_pylist() for x in batch.columns)):
                if found and conversation is not None and conversation == found[-1][0]:
                    found[-1][1:] = found[-1][1] + 1, combine(found[-1][2], step(role))
                else:
                    found = [*found[:1], [conversation, 1, step(role)]]
        if found:
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(found)), pa.array(range(len(found)), pa.int64()),
                 pa.array([x[0] for x in found], batch.column(0).type), pa.array([x[1] for x in found]),
                 pa.array([x[2].ravel() for x in found], pa.list_(pa.float64()))], border.names)

    found = dealt.select("conversation", "given_role").mapInArrow(ends, border).collect()  # two rows per partition
    borders = settle_borders([(*x[:4], np.array(x["matrix"]).reshape(4, 4)) for x in sorted(found, key=lambda x: x[:2])])

    def settle(batches):
        part, side, held = TaskContext.get().partitionId(), 0, []
        for batch in batches:
            for turn in zip(*(x.to_pylist() for x in batch.columns)):
                if held and (turn[0] is None or turn[0] != held[0][0]):
                    # Only the first and the last conversation of a partition can run on into another one.
                    yield finish(held, Border() if side else borders.get((part, 0), Border()), batch.schema)
                    side, held = 1, []
                held.append(turn)
        if held:
            yield finish(held, borders.get((part, side), Border()), batch.schema)

    def finish(held: list[tuple], border: Border, schema: pa.Schema) -> pa.RecordBatch:
        roles = repair([x[2] for x in held], border.before, border.last)
        actions, rendered, before = [], [], border.before
        for (_, _, given, text), role in zip(held, roles):
            merged, legal = role == before, ROLES[role] in _NEXT[ROLES[before]]
            same = (given or "").strip().lower() == ROLES[role]
            actions.append("merge" if merged else "insert" if not legal else "keep" if same else "relabel")
            rendered.append(render(before, role, text, merged))
            before = role
        if border.closes:
            rendered[-1] += "<|im_end|>\n"
        return pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in held], schema.field(0).type), pa.array([x[1] for x in held], schema.field(1).type),
             pa.array(range(border.place, border.place + len(held)), pa.int64()),
             pa.array([x[2] for x in held], pa.string()), pa.array([ROLES[x] for x in roles]), pa.array(actions),
             pa.array(rendered, pa.string())], out.names)

    out = T.StructType([
        T.StructField("conversation", kind), T.StructField("turn", turns.schema[turn_col].dataType),
        T.StructField("place", T.LongType()), *(T.StructField(x, T.StringType()) for x in (
            "given_role", "role", "action", "rendered"))])
    return dealt.mapInArrow(settle, out)
