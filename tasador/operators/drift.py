"""How far two tables differ in what their shared columns hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.session import reliable_checkpoint


def column_drift(left: DataFrame, right: DataFrame, cols) -> DataFrame:
    """Per column: ``column, left_null_pct, right_null_pct, distance``.

    ``distance`` runs from 0 for equal distributions of the non-null values to 1
    for disjoint ones.  For numbers it is the largest gap between the two shares
    of values at or below any value, for text and booleans half the sum of the
    gaps between each value's shares.  It is NULL if a side has no value, and a
    percentage is NULL if a side has no row.  NaN counts as the largest number.

    Both tables are reduced to counts of distinct values in one shuffle.  The
    counts are range-partitioned, and running totals per partition are shifted
    by the partitions before, so no column is gathered in one task.
    """
    numeric = {c: isinstance(left.schema[c].dataType, T.NumericType) for c in cols}

    def stacked(df: DataFrame, a: int, b: int) -> DataFrame:
        items = [F.struct(F.lit(c).alias("column"),
                          (F.col(f"`{c}`") if numeric[c] else F.lit(None)).cast("double").alias("v"),
                          (F.lit(None) if numeric[c] else F.col(f"`{c}`")).cast("string").alias("t")) for c in cols]
        return df.select(F.explode(F.array(*items)).alias("x")).select(
            "x.*", F.lit(a).alias("a"), F.lit(b).alias("b"))

    counts = stacked(left, 1, 0).unionByName(stacked(right, 0, 1)).groupBy("column", "v", "t").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b"))
    counts = reliable_checkpoint(counts.repartitionByRange("column", "v", "t").withColumn("part", F.spark_partition_id()))

    known = F.col("v").isNotNull() | F.col("t").isNotNull()
    sizes = counts.groupBy("column").agg(
        F.sum("a").alias("rows_a"), F.sum("b").alias("rows_b"),
        F.sum(F.when(known, F.col("a"))).alias("n_a"), F.sum(F.when(known, F.col("b"))).alias("n_b"))
    values = counts.where(known)
    before = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = values.groupBy("column", "part").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).select(
        "column", "part", *(F.coalesce(F.sum(x).over(before), F.lit(0)).alias(f"shift_{x}") for x in "ab"))
    upto = Window.partitionBy("column", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.withColumns({f"upto_{x}": F.sum(x).over(upto) for x in "ab"}).join(
        shifts, ["column", "part"]).join(sizes, "column")

    def gap(a, b):
        return F.abs(F.try_divide(a, F.col("n_a")) - F.try_divide(b, F.col("n_b")))

    distance = ranked.groupBy("column").agg(F.coalesce(
        F.max(F.when(F.col("v").isNotNull(), gap(F.col("upto_a") + F.col("shift_a"), F.col("upto_b") + F.col("shift_b")))),
        F.sum(F.when(F.col("t").isNotNull(), gap(F.col("a"), F.col("b")))) / 2).alias("distance"))
    names = left.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    missing = [F.try_divide(F.lit(100.0) * (F.col(f"rows_{x}") - F.coalesce(f"n_{x}", F.lit(0))), F.col(f"rows_{x}"))
               for x in "ab"]
    return names.join(sizes, "column", "left").join(distance, "column", "left").select(
        "column", missing[0].alias("left_null_pct"), missing[1].alias("right_null_pct"),
        F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance")).alias("distance"))
