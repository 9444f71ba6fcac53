"""Turns names into numbers for models: one-hot lists, and mean targets of earlier rows.

The mean target of a name uses only rows of earlier months, so no row sees its
own target.  What is learned is one small table, which encodes new rows later.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.session import reliable_checkpoint

#: Names whose histories are sent to every task; a larger table is joined by a shuffle.
BROADCAST_NAMES = 50_000


@dataclass
class Encodings:
    """What was learned of names: ``column, name, history``.

    ``history`` lists the months of a name with the sum and number of targets up
    to and including each.  Columns that are listed one-hot have none.
    """

    table: DataFrame

    @classmethod
    def fit(cls, rows: DataFrame, listed: list[str], levelled: list[str], month: str, target: str) -> "Encodings":
        """Learns from rows with a target; a null name is no name, and a null month teaches nothing.

        Rows are summed by their names and month first, so the histories come
        from a table that does not grow with the number of rows.
        """
        cells = reliable_checkpoint(rows.where(F.col(target).isNotNull()).groupBy(*listed, *levelled, month).agg(
            F.sum(target).alias("total"), F.count("*").alias("n")))
        found = None
        for column in listed:
            names = cells.select(F.lit(column).alias("column"), F.col(column).alias("name")).where("name is not null").distinct()
            part = names.withColumn("history", F.lit(None).cast("array<struct<month:double,total:double,n:bigint>>"))
            found = part if found is None else found.unionByName(part)
        for column in levelled:
            so_far = Window.partitionBy("name").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
            months = cells.select(F.col(column).alias("name"), F.col(month).cast("double").alias("month"), "total", "n").where(
                "name is not null and month is not null").groupBy("name", "month").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
            past = F.struct("month", F.sum("total").over(so_far).alias("total"), F.sum("n").over(so_far).alias("n"))
            part = months.select("name", past.alias("past")).groupBy("name").agg(F.sort_array(F.collect_list("past")).alias("history"))
            part = part.select(F.lit(column).alias("column"), "name", "history")
            found = part if found is None else found.unionByName(part)
        return cls(reliable_checkpoint(found))

    def save(self, path: str) -> None:
        """Writes the encodings as Parquet to the new folder ``path``."""
        self.table.write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encodings":
        return cls(spark.read.parquet(path))

    def one_hot(self, column: str) -> Column:
        """A list with 1 for the row's own name and 0 for every other, in code point order of the names."""
        names = [r["name"] for r in self.table.where(F.col("column") == column).orderBy("name").select("name").collect()]
        own = F.col(column)
        return F.array(*(F.coalesce((own == x).cast("int"), F.lit(0)) for x in names)).cast("array<int>")

    def with_level(self, rows: DataFrame, column: str, month: str, name: str) -> DataFrame:
        """Adds ``name``: the mean target of the same ``column`` in earlier months, NULL if there is none."""
        known = self.table.where(F.col("column") == column).select(F.col("name").alias("_name"), F.col("history").alias("_history"))
        if known.count() <= BROADCAST_NAMES:
            known = F.broadcast(known)
        earlier = F.filter("_history", lambda x: x["month"] < F.col(month))
        last = F.get(earlier, F.size(earlier) - 1)
        return rows.join(known, F.col(column) == F.col("_name"), "left").withColumn(
            name, last["total"] / last["n"]).drop("_name", "_history")
