"""Connected components of a link table that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.session import reliable_checkpoint


def components(links: DataFrame) -> DataFrame:
    """For links between nodes ``a`` and ``b``: each node and the smallest node it can reach, as ``node, root``.

    Every round links the larger neighbours of a node to its smallest one, then
    the smaller ones, until all links are stars (Kiveris et al., 2014).  Both
    steps take one minimum per node, combined before the shuffle, so a node with
    very many neighbours is never gathered.
    """
    links = reliable_checkpoint(links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        lowest = links.groupBy("a").agg(F.min("b").alias("m"))
        links = reliable_checkpoint(
            links.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(lowest.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
        state = now
