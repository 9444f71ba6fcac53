"""Session-level helpers: where shared intermediate data lives.

Jobs that cut lineage (``DataFrame.checkpoint``) or keep state between runs
(streaming checkpoints, fitted parameters, written tables) need a folder that
every executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a fresh folder under the system temporary directory, so tests and laptops work
without extra configuration; a cluster session without it is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    # The setting comes first: Spark's own answer is a subfolder that only this session uses.
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on first use.

    It reads ``spark.checkpoint.dir``.  When the setting is missing and the
    session runs in local mode, a new folder is made under the temporary
    directory and registered as the checkpoint folder of the session.
    """
    found = _configured_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return found.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="tasador-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared folder; ``unique`` appends a fresh run id."""
    root = shared_dir(spark)
    tail = list(parts)
    if unique:
        tail.append(uuid.uuid4().hex[:12])
    return "/".join([root, "tasador", *tail])


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` exists, through the session's Hadoop file system; None if unknown."""
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
    except Exception:
        return None


def read_table(spark: SparkSession, folder: str, name: str):
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several branches that must see
    exactly the same rows (for example a range partitioning whose partition
    ids are used as ranks), and to make long jobs survive executor loss.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """``df`` computed once, written as Parquet to the shared folder and read back.

    For tables that grow with the input: compressed by column they take a small
    part of what a checkpoint does, and later passes read only the columns they
    need.  Unlike a checkpoint, the copy keeps neither partitions nor their order.
    """
    path = work_path(df.sparkSession, "stored", unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
