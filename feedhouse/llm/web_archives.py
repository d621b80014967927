"""Write crawled pages as WARC archives and read such archives back, also from the middle of a file.

Archives are plain text to Spark: a record's text plus the two empty lines that end it. For reading, a file
is cut at every version line, so one huge file spreads over many tasks. But a payload can hold a version
line too, even a whole archive. Each piece is therefore only a candidate, which says where its record ends
and thus where the next one must start. From the start of each file these links are followed, by pointer
jumping: every round doubles the distance. Candidates that are never reached are parts of payloads.

A link to the very next piece needs no jump, so the rounds run over stretches of such links only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.llm.common import text_of
from feedhouse.session import stored

VERSION = "WARC/1.0\r\n"
CUT = "\n" + VERSION            # no header holds it, since header lines are not empty
BREAK = "\r\n\r\n"
SMALLEST_REVISIT = 1000         # bytes of payload from which repeats are written as revisits
RECORDS_A_FILE = 100_000
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def _headers(*lines: tuple[str, Column]) -> Column:
    """Header lines as text; a line whose value is missing is left out, line breaks in values become spaces."""
    clean = lambda value: F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), clean(value), F.lit("\r\n")), F.lit("")) for name, value in lines])


def write_archives(pages: DataFrame, folder: str, record_id: str = "page_id", smallest_revisit: int = SMALLEST_REVISIT) -> None:
    """Write (``record_id``, url, html) as WARC records, one for each row, into a new folder.

    Of equal payloads of at least ``smallest_revisit`` bytes only that of the largest id is written in full,
    the others refer to it. A missing html is an empty payload, a missing url has no target line.
    """
    rows = pages.select(F.col(record_id).cast("string").alias("id"), F.col(record_id).alias("order"), "url",
                        text_of("html").alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload"), "digest": F.sha1("payload")})
    copies = stored(rows.where(F.col("size") >= smallest_revisit).groupBy("digest")
                    .agg(F.max("order").cast("string").alias("full"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("digest", "full"))
    refers = F.when((F.col("size") >= smallest_revisit) & (F.col("full") != F.coalesce("id", F.lit(""))), F.col("full"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _headers(("Content-Type", F.lit("text/html; charset=utf-8")),
                                                           ("Content-Length", F.col("size"))), F.lit("\r\n"))
    urn = lambda of: F.concat(F.lit("<urn:page:"), of, F.lit(">"))
    block = F.concat("http", F.when(F.col("refers").isNull(), F.col("payload")).otherwise(""))
    head = _headers(("WARC-Type", F.when(F.col("refers").isNull(), "response").otherwise("revisit")),
                    ("WARC-Record-ID", urn(F.coalesce("id", F.lit("")))),
                    ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
                    ("WARC-Target-URI", F.col("url")),
                    ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
                    ("WARC-Refers-To", urn(F.col("refers"))),
                    ("WARC-Profile", F.when(F.col("refers").isNotNull(), PROFILE)),
                    ("Content-Type", F.lit("application/http; msgtype=response")),
                    ("Content-Length", F.octet_length("http") + F.when(F.col("refers").isNull(), F.col("size")).otherwise(0)))
    (rows.join(copies, "digest", "left").withColumns({"refers": refers, "http": http})
     .select(F.concat(F.lit(VERSION), head, F.lit("\r\n"), block).alias("value"))
     .write.option("lineSep", BREAK).option("maxRecordsPerFile", RECORDS_A_FILE).text(folder))


def _header(text: Column, name: str) -> Column:
    """The value of a header line, null without it; names are in either case."""
    value = F.regexp_extract(text, rf"(?i)(?:^|\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """(file, split, piece, text): the files cut at every version line. Pieces of a split are numbered upwards."""
    return (spark.read.option("recursiveFileLookup", True).text(folder, lineSep=CUT)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                    F.monotonically_increasing_id().alias("piece"), F.col("value").alias("text")))


def _candidates(pieces: DataFrame) -> DataFrame:
    """(file, split, piece, at, next): where each piece starts in its file, and where the next record must."""
    first = F.col("text").startswith(VERSION)  # only the first piece of a file still has its version line
    head = F.substring_index("text", BREAK, 1)
    length = _header(head, "Content-Length").try_cast("bigint")
    complete = F.octet_length(head) < F.octet_length("text")
    sizes = stored(pieces.select("file", "split", "piece", (F.octet_length("text") + len(CUT)).alias("size"), first.alias("first"),
                                 F.when(complete, F.octet_length(head) + length + 2 * len(BREAK) + len(VERSION)).alias("reach")))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    splits = (sizes.groupBy("file", "split").agg(F.sum("size").alias("size"))
              .select("file", "split", F.coalesce(F.sum("size").over(before("file").orderBy("split")), F.lit(0)).alias("start")))
    at = F.col("start") + F.coalesce(F.sum("size").over(before("file", "split").orderBy("piece")), F.lit(0))
    # What a file holds before its first version line is no record, so its place must not be 0.
    at = F.when((at > 0) | F.col("first"), at).otherwise(-1)
    return (sizes.join(splits, ["file", "split"]).withColumn("at", at)
            .select("file", "split", "piece", "at", (F.col("at") + F.col("reach")).alias("next")))


def _reached(links: DataFrame) -> DataFrame:
    """(file, at) of all places on the way from place 0 of each file along (file, at, next)."""
    jumps = links.where(F.col("next").isNotNull())
    reached = links.where(F.col("at") == 0).select("file", "at")
    while True:
        places = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("further"))
        ahead = reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        ahead = ahead.join(links.select("file", "at"), ["file", "at"], "left_semi")
        reached = stored(reached.unionByName(ahead).distinct())
        jumps = stored(jumps.join(places, ["file", "next"]).select("file", "at", F.col("further").alias("next")))
        if jumps.isEmpty():
            return reached


def _true_starts(candidates: DataFrame) -> DataFrame:
    """``candidates`` plus real: whether the piece starts a record, and alone: whether it is the whole record."""
    order = Window.partitionBy("file", "split").orderBy("at")
    marked = stored(candidates.withColumn("alone", F.coalesce(F.col("next") == F.lead("at").over(order), F.lit(False))))
    # A stretch starts with each split, behind every link that leads elsewhere, and where such a link leads.
    targets = marked.where(~F.col("alone") & F.col("next").isNotNull()).select("file", F.col("next").alias("at"), F.lit(True).alias("target")).distinct()
    heads = F.coalesce(~F.lag("alone").over(order), F.lit(True)) | F.col("target").isNotNull()
    stretches = stored(marked.join(targets, ["file", "at"], "left").withColumn("head", heads)
                       .withColumn("stretch", F.max(F.when(F.col("head"), F.col("at"))).over(order)).drop("target", "head"))
    links = stretches.groupBy("file", F.col("stretch").alias("at")).agg(F.max_by("next", "at").alias("next"))
    reached = _reached(stored(links)).select("file", F.col("at").alias("stretch"), F.lit(True).alias("real"))
    return stretches.join(reached, ["file", "stretch"], "left").withColumn("real", F.col("real").isNotNull())


def _incomplete(candidates: DataFrame) -> DataFrame:
    """(piece, record): the pieces that are not a whole record each, usually none.

    record is the first piece of the record they belong to, or -1 if they belong to none.
    """
    starts = _true_starts(candidates)
    order = Window.partitionBy("file").orderBy("at")
    # Only pieces inside payloads matter, and the records before them: true starts whose link passes over pieces.
    some = starts.where(~F.col("real") | ~F.col("alone"))
    latest = F.last(F.when(F.col("real"), F.struct("piece", "next")), ignorenulls=True).over(order)
    inside = F.col("real") | F.coalesce(F.col("at") < F.col("latest.next"), F.lit(False))
    parts = stored(some.withColumn("latest", latest).select(
        "piece", F.when(inside, F.col("latest.piece")).otherwise(-1).alias("record")))
    several = parts.groupBy("record").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or record = -1").select("record")
    return parts.join(several, "record", "left_semi").select("piece", "record")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the uncompressed WARC files in a folder, in any number of subfolders.

    Columns: record_id, record_type, target_uri, refers_to, payload_digest, payload_bytes and payload
    (binary). Angle brackets around ids are taken off. For HTTP records the payload is what follows the HTTP
    headers; a revisit has none, but payload_bytes and payload_digest still tell of the full one. A file is
    read as far as its records follow each other; one that does not start with a record gives none.
    """
    pieces = _pieces(spark, folder)
    joined = pieces.join(stored(_incomplete(_candidates(pieces))), "piece", "left")
    single = joined.where(F.col("record").isNull()).select("text")
    texts = F.array_sort(F.collect_list(F.struct("piece", "text")))
    whole = (joined.where(F.col("record") >= 0).groupBy("record")
             .agg(F.array_join(F.transform(texts, lambda p: p["text"]), CUT).alias("text")).select("text"))
    head = F.substring_index("text", BREAK, 1)
    records = single.unionByName(whole).select(
        head.alias("head"), _header(head, "Content-Length").try_cast("int").alias("length"), F.col("text").cast("binary").alias("data"))
    records = records.where(F.col("length").isNotNull()).select(
        "head", F.substring("data", F.octet_length("head") + len(BREAK) + 1, F.col("length")).alias("block"))
    http = F.when(_header(F.col("head"), "Content-Type").startswith("application/http"),
                  F.substring_index(F.col("block").cast("string"), BREAK, 1))
    records = records.withColumn("http", http).withColumn("payload", F.when(F.col("http").isNull(), F.col("block")).otherwise(
        F.substring("block", F.octet_length("http") + len(BREAK) + 1, F.octet_length("block"))))
    kind = F.lower(_header(F.col("head"), "WARC-Type"))
    told = F.regexp_replace(_header(F.col("head"), "WARC-Payload-Digest"), "^sha1:", "")
    bare = lambda name: F.regexp_replace(_header(F.col("head"), name), "^<|>$", "")
    return records.select(
        bare("WARC-Record-ID").alias("record_id"), kind.alias("record_type"), _header(F.col("head"), "WARC-Target-URI").alias("target_uri"),
        bare("WARC-Refers-To").alias("refers_to"), F.when(kind == "revisit", told).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.when(kind == "revisit", _header(F.col("http"), "Content-Length").try_cast("bigint"))
        .otherwise(F.octet_length("payload").cast("bigint")).alias("payload_bytes"), "payload")
