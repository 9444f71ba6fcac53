"""Web archives (WARC) written and read by Spark, with every record boundary verified.

Pages become records of type response; a page whose payload another page has
already becomes a revisit without it.  To read, Spark splits the files at the
mark that opens a record.  A payload may hold that mark too, so each place is
only a candidate: its header tells where its successor must stand, and pointer
jumping from the start of the file keeps the candidates that the chain reaches.

All work is on DataFrame expressions; archives may lie on any file system of Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.session import reliable_checkpoint, work_path

#: Every record opens with this and a version.
MARK = "WARC/"
VERSION = "1.0"
#: Payloads shorter than this, in bytes, are always stored.
SHARED_BYTES = 100
_GAP = "\r\n\r\n"


def write_archive(pages: DataFrame, path: str, *, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> None:
    """Writes one record per row, the HTML as payload of an HTTP response.

    A null payload is empty, a null address becomes ``urn:page:ID``.  Of equal
    payloads of 100 bytes or more, those of the smallest id are responses.
    Rows with a null id are always responses.  ``path`` must not exist.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("key"),
                        F.regexp_replace(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"[\r\n]+", "").alias("url"),
                        html.alias("html"), F.octet_length(html).alias("size"), F.sha2(html, 256).alias("digest"))
    groups = rows.where(F.col("size") >= SHARED_BYTES).groupBy("digest").agg(
        F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    shared = work_path(pages.sparkSession, "shared-payloads", unique=True)
    groups.write.parquet(shared)  # as a table its size is known, so Spark broadcasts it only if it is small
    joined = rows.join(pages.sparkSession.read.parquet(shared), "digest", "left")

    again = F.col("first").isNotNull() & (F.col("key") != F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(_GAP))
    block = F.when(F.coalesce(again, F.lit(False)), http).otherwise(F.concat(http, "html"))
    name = F.coalesce("id", F.lit(""))
    head = F.concat(
        F.lit(f"{MARK}{VERSION}\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), name, F.lit(">\r\nWARC-Target-URI: "),
        F.when(F.col("url") == "", F.concat(F.lit("urn:page:"), name)).otherwise(F.col("url")),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(again, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "))
    record = F.concat(head, F.octet_length(block).cast("string"), F.lit(_GAP), block, F.lit("\r\n"))
    joined.select(record.alias("value")).write.option("lineSep", "\r\n").text(path)


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """What follows each mark, in its order within a split of a file."""
    return spark.read.option("lineSep", MARK).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("n"), "value")


def _field(name: str) -> Column:
    found = F.regexp_extract("head", rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _payload(body: Column) -> Column:
    """The bytes after the HTTP header of a record's block."""
    head = F.octet_length(F.substring_index(body.cast("string"), _GAP, 1))
    return F.substring(body, head + 5, F.octet_length(body))


def reachable(marks: DataFrame) -> DataFrame:
    """The candidates ``file, block, at`` that the chain of successors reaches from the start of their file.

    Neighbours within a split that follow each other without a gap form a run,
    and only runs take part in pointer jumping: its rounds grow with the
    logarithm of the splits and of the marks inside payloads.
    """
    inside = Window.partitionBy("file", "block").orderBy("at")
    linked = marks.withColumn("broken", F.coalesce(F.lag("successor").over(inside) != F.col("at"), F.lit(True)))
    linked = reliable_checkpoint(linked.withColumn("run", F.sum(F.col("broken").cast("long")).over(inside)))
    runs = linked.groupBy("file", "block", "run").agg(F.min("at").alias("start"), F.max_by("successor", "at").alias("exit"))
    entered = linked.select("file", F.col("at").alias("exit"), F.col("block").alias("to_block"), F.col("run").alias("to_run"))
    keyed = runs.join(entered, ["file", "exit"], "left")
    name = lambda block, run: F.when(F.col(run).isNotNull(), F.struct(F.col(block).alias("block"), F.col(run).alias("run")))
    jumps = reliable_checkpoint(keyed.select("file", name("block", "run").alias("node"), name("to_block", "to_run").alias("to"), "exit", "start"))
    begun = jumps.where("start = 0").select("file", "node", F.lit(0).cast("long").alias("entry"))
    first = jumps.select("file", "node", "to", "exit")
    reached, hop = begun.select("file", "node"), jumps.where("to is not null").select("file", "node", "to")
    count = reached.count()
    while True:
        reached = reliable_checkpoint(reached.unionByName(
            reached.join(hop, ["file", "node"]).select("file", F.col("to").alias("node"))).distinct())
        now = reached.count()
        if now == count:
            break
        count = now
        onward = hop.select("file", F.col("node").alias("to"), F.col("to").alias("far"))
        hop = reliable_checkpoint(hop.join(onward, ["file", "to"]).select("file", "node", F.col("far").alias("to")))
    entries = begun.unionByName(first.where("to is not null").join(reached, ["file", "node"]).select(
        "file", F.col("to").alias("node"), F.col("exit").alias("entry")))
    return linked.join(entries.select("file", F.col("node.block").alias("block"), F.col("node.run").alias("run"), "entry"),
                       ["file", "block", "run"]).where("at >= entry").drop("entry", "run", "broken")


def _check_ends(marks: DataFrame, records: DataFrame) -> None:
    """Raises ValueError unless the last record of each file ends with the file, give or take its closing line breaks."""
    sizes = marks.groupBy("file").agg((F.sum(F.col("size") + len(MARK)) - len(MARK)).alias("end"))
    last = records.groupBy("file").agg(F.max("successor").alias("reached"))
    short = sizes.join(last, "file", "left").where(
        (F.col("end") > 0) & ~F.coalesce((F.col("reached") - F.col("end")).between(0, len(_GAP)), F.lit(False))).first()
    if short:
        raise ValueError(f"{short['file']}: the records end at byte {short['reached'] or 0} of {short['end']}")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``, whatever their version.

    ``record_id``, ``record_type``, ``refers_to``, ``url``, ``payload_bytes`` and
    ``payload_digest`` (SHA-256 in hex).  Size and digest of a response are those
    of the payload that is read; a revisit has none, so they come from its headers.
    Ids come as they stand, without their brackets, and repeated ones each have
    their row.  A payload of any length is read whole.  If the chain of records
    breaks before a file ends, ValueError names the file.
    """
    parsed = _candidates(spark, path).withColumn("head", F.substring_index("value", _GAP, 1))
    start, length = F.octet_length("head") + 5, _field("Content-Length").try_cast("long")
    body = F.substring(F.col("value").cast("binary"), start, length.cast("int"))
    whole = F.octet_length(body) == length
    marks = reliable_checkpoint(parsed.select(
        "file", "block", "n", F.octet_length("value").alias("size"), F.octet_length("head").alias("head_size"),
        length.alias("length"), whole.alias("whole"), _field("WARC-Type").alias("record_type"),
        F.regexp_extract(_field("WARC-Record-ID"), "<?([^>]*)", 1).alias("record_id"),
        F.regexp_extract(_field("WARC-Refers-To"), "<?([^>]*)", 1).alias("refers_to"),
        _field("WARC-Target-URI").alias("url"), _field("WARC-Payload-Digest").alias("stated_digest"),
        F.when(whole, F.octet_length(_payload(body))).alias("read_bytes"),
        F.when(whole, F.sha2(_payload(body), 256)).alias("read_digest"),
        F.when(whole, F.regexp_extract(F.substring_index(body.cast("string"), _GAP, 1), r"Content-Length: (\d+)", 1)
               .try_cast("long")).alias("stated_bytes")))

    # A file is cut at its marks, so sizes add up to places: first over splits, then within each.
    step = F.col("size") + len(MARK)
    splits = marks.groupBy("file", "block").agg(F.sum(step).alias("all"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "block", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("base"))
    upto = Window.partitionBy("file", "block").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    placed = marks.join(splits, ["file", "block"]).withColumn(
        "at", F.col("base") + F.coalesce(F.sum(step).over(upto), F.lit(0)) - len(MARK)).drop("base")
    placed = placed.where("at >= 0").withColumn(  # what stands before the first mark is no record
        "successor", F.col("at") + len(MARK) + F.col("head_size") + len(_GAP) + F.col("length") + len(_GAP))
    records = reliable_checkpoint(reachable(placed))
    _check_ends(marks, records)

    # Payloads that hold marks lie in several pieces, which are put together again.
    cut = records.where(~F.col("whole")).select(F.col("file"), F.col("at").alias("record"), "successor", "length", "head_size")
    pieces = placed.select("file", "block", "n", "at").join(cut, "file").where(
        (F.col("at") >= F.col("record")) & (F.col("at") < F.col("successor")))
    wanted = work_path(spark, "cut-records", unique=True)
    pieces.write.parquet(wanted)  # of a known size, mostly small: then Spark need not shuffle the texts
    texts = _candidates(spark, path).join(spark.read.parquet(wanted), ["file", "block", "n"])
    joined = texts.groupBy("file", "record", "length", "head_size").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]), MARK).alias("value"))
    body = F.substring(F.col("value").cast("binary"), F.col("head_size") + 5, F.col("length").cast("int"))
    mended = joined.select("file", F.col("record").alias("at"), F.octet_length(_payload(body)).alias("mended_bytes"),
                           F.sha2(_payload(body), 256).alias("mended_digest"))
    revisit = F.col("record_type") == "revisit"
    return records.join(mended, ["file", "at"], "left").select(
        "record_id", "record_type", F.when(revisit, F.col("refers_to")).alias("refers_to"), "url",
        F.when(revisit, F.col("stated_bytes")).otherwise(F.coalesce("read_bytes", "mended_bytes")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("stated_digest", "^sha256:", "")).otherwise(
            F.coalesce("read_digest", "mended_digest")).alias("payload_digest"))
