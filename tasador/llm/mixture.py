"""Mixes the sources of a corpus to target weights by repeating or dropping whole documents.

A source is to give a share of the mix in proportion to its weight, but no more
than ``most`` times what it has.  Its target over its size is its repetition
rate r: every document comes floor(r) times, and once more with probability
r - floor(r), drawn from a hash of its id.

Everything runs on DataFrame functions.  Documents meet their source through a
table with a row per source; sizes are summed on the map side first, so a source
that holds a third of the corpus is one row per task when it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.session import reliable_checkpoint

#: Shares of the sources in the order of their names, repeated from the start.
WEIGHTS = (5, 2, 1)
#: Draws tried per source; the one that comes nearest to the target counts.
DRAWS = 32
#: Sources that are sent to every task; a larger table is joined by a shuffle.
BROADCAST_SOURCES = 100_000


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def numbered(sources: DataFrame, name: str) -> DataFrame:
    """Adds each row's ``place`` from 0 in the order of ``name``, nulls last, without one task holding all rows."""
    order = F.col(name).asc_nulls_last()
    ranged = reliable_checkpoint(sources.repartitionByRange(order).withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per partition
    parts = ranged.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    return ranged.withColumn("inside", inside).join(parts, "part").select(
        *sources.columns, (F.col("before") + F.col("inside")).alias("place"))


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: float = 3.0) -> DataFrame:
    """One row per source: ``source, source_size, target``, from rows of ``source, size``.

    The targets add up to all sizes.  They are in proportion to the weights,
    which go round in the order of the names (a null name last), except where a
    target stops at ``most`` times its source; the others share what is left over.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*(F.lit(float(x)) for x in weights))
    rows = reliable_checkpoint(numbered(totals, "source").select(
        "source", "source_size", cycle[(F.col("place") % len(weights)).cast("int")].alias("weight")))
    bound = F.col("source_size") * F.lit(float(most))
    level, full = 0.0, -1
    while True:
        # Each pass sees more sources stop at their bound, which raises the level for the rest.
        stopped = bound <= F.col("weight") * level
        left = rows.agg(
            F.sum("source_size").alias("all"), F.count_if(stopped).alias("full"),
            F.sum(F.when(stopped, bound)).alias("taken"), F.sum(F.when(~stopped, F.col("weight"))).alias("open")).first()
        if left["full"] == full or not left["open"]:
            return rows.select("source", "source_size", F.least(bound, F.col("weight") * level).alias("target"))
        level, full = ((left["all"] or 0) - (left["taken"] or 0)) / left["open"], left["full"]


def _draw(seed: Column, key: Column) -> Column:
    """A number from 0 to 1 that depends on the seed and the key alone."""
    return F.shiftrightunsigned(F.xxhash64(seed, key), 11) * F.lit(2.0 ** -53)


def _copies(seed: Column, key: Column, rate: Column) -> Column:
    return F.floor(rate) + (_draw(seed, key) < rate - F.floor(rate)).cast("long")


def _with_plan(rows: DataFrame, plan: DataFrame, source: str) -> DataFrame:
    """Adds the plan of each row's source as one column ``_plan``."""
    named = plan.select(F.col("source").alias("_source"), F.struct(*plan.columns).alias("_plan"))
    if plan.count() <= BROADCAST_SOURCES:
        named = F.broadcast(named)
    return rows.join(named, F.col(source).eqNullSafe(F.col("_source"))).drop("_source")


def plan_mix(sizes: DataFrame, weights=WEIGHTS, most: float = 3.0) -> DataFrame:
    """One row per source: ``source, source_size, target, rate, seed``.

    ``sizes`` has a row ``id, source, size`` per document and is read several
    times.  Of ``DRAWS`` seeds, each source uses the one whose copies come
    nearest to its target, so a few long documents do not decide how much of a
    source is taken.  A null size counts as 0; without rows there is no source.
    """
    rows = sizes.select("id", "source", F.coalesce("size", F.lit(0)).alias("size"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = reliable_checkpoint(source_targets(rows, weights, most).withColumn("rate", rate))
    taken = [F.sum(_copies(F.lit(i), F.col("id"), F.col("_plan.rate")) * F.col("size")) for i in range(DRAWS)]
    missed = [F.struct(F.abs(x - F.first("_plan.target")).alias("by"), F.lit(i).alias("seed")) for i, x in enumerate(taken)]
    tried = _with_plan(rows, plan, "source").groupBy(F.col("_plan").alias("plan")).agg(F.least(*missed).alias("best"))
    return reliable_checkpoint(tried.select("plan.*", F.col("best.seed").alias("seed")))


def with_copies(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies``, how often the mix takes each row; reruns agree.

    Rows with equal ids in one source share their draw, and a null id is an id
    like any other.  Rows of a source that the plan does not know are left out.
    """
    number = _copies(F.col("_plan.seed"), F.col(id_col), F.col("_plan.rate"))
    return _with_plan(docs, plan, source_col).withColumns(
        {"source_size": F.col("_plan.source_size"), "target": F.col("_plan.target"), "copies": number}).drop("_plan")


def mix(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the plan takes it, its columns unchanged."""
    number = _copies(F.col("_plan.seed"), F.col(id_col), F.col("_plan.rate")).cast("int")
    return (_with_plan(docs, plan, source_col).withColumn("_copy", F.explode(F.array_repeat(F.lit(1), number)))
            .select(docs.columns))
