"""Tables that are replaced as a whole: each run writes a new version, and readers take the latest.

A name is a folder with the versions and a log.  A run writes its version to a
folder of its own and then appends one line to the log, with the path and what
the run has to report.  So a reader never meets half a table, a failed run
changes nothing, and nothing is deleted; old versions stay for their owner to
clear.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from tasador.session import path_exists

_LOG = "number long, published_at timestamp, path string, report array<struct<measure:string,column:string,value:long>>"


def latest(spark: SparkSession, name: str) -> Row | None:
    """The log's last line: ``number, published_at, path, report``; None if nothing was published."""
    log = f"{name}/log"
    if not path_exists(spark, log):
        return None
    return spark.read.schema(_LOG).parquet(log).orderBy(F.desc("number"), F.desc("published_at"), F.desc("path")).first()


def publish(spark: SparkSession, name: str, write: Callable[[str], list[tuple[str, str | None, int]]]) -> Row:
    """Lets ``write`` fill a new folder and makes it the latest version of ``name``.

    ``write`` takes the path and returns the report: (measure, column, value) each.
    """
    path = f"{name}/versions/{uuid.uuid4().hex}"
    report = write(path)
    before = latest(spark, name)
    line = spark.createDataFrame([((before["number"] if before else 0) + 1, None, path, report)], _LOG)
    line.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{name}/log")
    return latest(spark, name)
