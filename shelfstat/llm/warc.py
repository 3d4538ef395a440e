"""Web archives (WARC files): written from pages, and read back in parallel blocks.

Writing: every page becomes one record. Of the pages with equal long payloads one
keeps its content; the others are ``revisit`` records that point to it.

Reading: a file is cut wherever the mark of a new record stands, and a payload may
hold that mark too. So every cut is a candidate: its header says where its successor
starts. Candidates that follow one another without a gap form a run, and only runs
are linked across blocks and payloads. From the start of the file, pointer jumping
(links over 1, 2, 4, ... runs) finds the runs that can be reached; everything else is
payload. Records that such false marks have cut are put together again.

Defined cases: a NULL or empty payload has no bytes; a NULL id or address leaves its
header out, and a page without an id is never referred to; repeated pages give
repeated records; payloads of any length are kept whole; only the named columns are
read, so other columns cannot clash; a table without rows gives an archive without
records. What follows damage within a file cannot be reached and is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstat.sources.sinks import write_intermediate

MARK = "WARC/1."
END = "\r\n\r\n"
# Payloads from this many bytes on are written once.
REVISIT_FROM = 1000
# Bytes of a file in which the parts of a cut record are looked up together.
STRETCH = 1 << 20
JOB = "web_archive"


def _header(name: str, value: Column) -> Column:
    """One header line; none for NULL. Line breaks in the value are percent-encoded."""
    value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per page under ``path``; ``date`` (such as 2024-05-01T00:00:00Z) is that of all records.

    Of equal payloads of REVISIT_FROM bytes or more, the page with the largest id keeps the content.
    Contents are only moved if there are too many revisits to broadcast.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.select("*", F.octet_length("payload").alias("bytes"), F.sha2("payload", 256).alias("same"))
    named = rows.where(f"bytes >= {REVISIT_FROM} AND id IS NOT NULL").select("id", "url", "bytes", "same", F.sha1("payload").alias("digest"))
    named = write_intermediate(named, JOB, "long_payloads")
    kept = named.groupBy("same").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = write_intermediate(named.join(kept, "same").where("id < original"), JOB, "revisits")
    responses = rows.join(revisits.select("id", "same").distinct(), ["id", "same"], "left_anti")
    records = responses.select("id", "url", "bytes", F.sha1("payload").alias("digest"), F.lit(None).cast(rows.schema["id"].dataType).alias("original"), "payload")
    records = records.union(revisits.select("id", "url", "bytes", "digest", "original", F.lit("")))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(END), F.col("payload"))
    text = F.concat(
        F.lit(f"{MARK}0\r\n"), _header("WARC-Type", F.when(F.col("original").isNull(), "response").otherwise("revisit")),
        _header("WARC-Record-ID", _record_id(F.col("id"))), _header("WARC-Date", F.lit(date)), _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Refers-To", _record_id(F.col("original"))), _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("answer"), F.lit("\r\n\r\n"), F.col("answer"))
    records.withColumn("answer", answer).select(text.alias("value")).write.option("lineSep", END).text(path)


def _field(name: str, text: str = "head") -> Column:
    """The value of a header; NULL if it is missing."""
    return F.nullif(F.regexp_extract(text, rf"(?i)\r\n{name}: *([^\r\n]*)", 1), F.lit(""))


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The text between the marks, with its file, the block it was read in, and a number that grows within the block."""
    lines = spark.read.option("lineSep", MARK).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("at"), "value")


def _payload(value: str) -> Column:
    return F.expr(f"substring(cast({value} AS binary), cast(payload_at AS int) + 1, cast(payload_bytes AS int))")


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every segment with its offset in the file, and what its header says, if it has one."""
    parsed = _segments(spark, path).select(
        "file", "block", "at", "value", F.octet_length("value").cast("long").alias("bytes"),
        F.when(F.col("value").rlike("^[01]\r\n"), F.substring_index("value", END, 1)).alias("head"))
    length = _field("Content-Length").try_cast("long")
    parsed = parsed.withColumn("size", F.octet_length("head") + 4 + length)
    http = _field("Content-Type").startswith("application/http")
    parsed = parsed.withColumn("envelope", F.when(http, F.substring_index("value", END, 2)).otherwise(F.col("head")))
    parsed = parsed.withColumn("payload_at", F.octet_length("envelope") + F.lit(4)).withColumn("payload_bytes", F.greatest(F.lit(0), F.col("size") - F.col("payload_at")))
    answer = F.expr("substr(envelope, length(head) + 1)")
    segments = write_intermediate(parsed.select(
        "file", "block", "at", "bytes", "size", "head", "payload_at", "payload_bytes", _field("Content-Length", answer).try_cast("long").alias("full_bytes"),
        F.when(F.col("size") <= F.col("bytes"), F.sha1(_payload("value"))).alias("digest")), JOB, "segments")
    step = F.col("bytes") + len(MARK)
    blocks = segments.groupBy("file", "block").agg(F.sum(step).alias("total"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("base") + F.coalesce(F.sum(step).over(inside), F.lit(0)) - len(MARK)
    placed = segments.join(blocks, ["file", "block"]).withColumn("offset", offset).drop("base")
    return write_intermediate(placed.withColumn("next", F.col("offset") + len(MARK) + F.col("size") + len(END)), JOB, "candidates")


def reachable_records(candidates: DataFrame) -> DataFrame:
    """The candidates that the chain of successors from offset 0 of their file meets.

    ``candidates`` has file, block, offset and next (NULL where there is no header).
    """
    order = Window.partitionBy("file", "block").orderBy("offset")
    known = candidates.where("next IS NOT NULL").withColumn("joined", F.lag("next").over(order) == F.col("offset"))
    start = F.when(F.coalesce("joined", F.lit(False)), None).otherwise(F.col("offset"))
    known = write_intermediate(known.withColumn("run", F.max(start).over(order)).drop("joined"), JOB, "runs")
    leaves = known.groupBy("file", "run").agg(F.max("next").alias("offset"))
    links = write_intermediate(leaves.join(known.select("file", "offset", F.col("run").alias("to")), ["file", "offset"]).select("file", "run", "to", "offset"), JOB, "links")
    reached, hops = known.where("offset = 0").select("file", "run"), links.select("file", "run", "to")
    while not hops.isEmpty():
        reached = write_intermediate(reached.union(reached.join(hops, ["file", "run"]).select("file", "to")), JOB, "reached")
        further = hops.select("file", F.col("run").alias("to"), F.col("to").alias("last"))
        hops = write_intermediate(hops.join(further, ["file", "to"]).select("file", "run", F.col("last").alias("to")), JOB, "hops")
    entries = links.join(reached, ["file", "run"]).select("file", F.col("to").alias("run"), F.col("offset").alias("entry"))
    entries = entries.union(known.where("offset = 0").select("file", "run", F.lit(0)))
    return known.join(entries, ["file", "run"]).where("offset >= entry").drop("run", "entry")


def _mended(spark: SparkSession, path: str, candidates: DataFrame, cut: DataFrame) -> DataFrame:
    """file, offset and digest of the records whose payload holds the mark of a record."""
    stretches = F.explode(F.sequence(F.floor(F.col("offset") / STRETCH), F.floor(F.col("next") / STRETCH)))
    wanted = cut.select("file", F.col("offset").alias("record"), "next", "payload_at", "payload_bytes", stretches.alias("stretch"))
    parts = candidates.select("file", "block", "at", "offset", F.floor(F.col("offset") / STRETCH).alias("stretch"))
    parts = parts.join(wanted, ["file", "stretch"]).where("offset >= record AND offset < next").drop("stretch", "next")
    # Written, so that its size is known and a few parts don't make all texts move.
    parts = write_intermediate(parts, JOB, "parts")
    texts = _segments(spark, path).join(parts, ["file", "block", "at"])
    whole = texts.groupBy("file", "record", "payload_at", "payload_bytes").agg(F.array_sort(F.collect_list(F.struct("offset", "value"))).alias("parts"))
    whole = whole.select("*", F.array_join(F.transform("parts", lambda part: part["value"]), MARK).alias("value"))
    return whole.select("file", F.col("record").alias("offset"), F.sha1(_payload("value")).alias("mended"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the files under ``path``.

    Columns: file, offset, type, record_id, url, refers_to, declared_digest,
    payload_bytes and digest (SHA-1, hexadecimal) of the payload found here, and
    full_bytes, the length that a revisit record gives for the payload it leaves out.
    """
    candidates = _candidates(spark, path)
    records = write_intermediate(reachable_records(candidates), JOB, "records")
    mended = _mended(spark, path, candidates, records.where("digest IS NULL"))
    return records.join(mended, ["file", "offset"], "left").select(
        "file", "offset", _field("WARC-Type").alias("type"), _field("WARC-Record-ID").alias("record_id"), _field("WARC-Target-URI").alias("url"),
        _field("WARC-Refers-To").alias("refers_to"), F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", "").alias("declared_digest"),
        "payload_bytes", F.coalesce("digest", "mended").alias("digest"), "full_bytes")
