"""A content-addressed WARC archive of web pages.

Each distinct payload is stored once, under its SHA-256 digest.  The exact
header block of every record is stored apart and names that digest.  A record
is rebuilt by joining the two, after the payload has been hashed again and
compared with the key that it is stored under.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Payloads from this many bytes on are stored as `revisit` records when repeated.
REVISIT_BYTES = 1000
CRLF = "\r\n"


def _record_id(page_id, copy) -> F.Column:
    """A stable record id in the form of a name-based UUID."""
    h = F.sha1(F.concat_ws("|", F.lit("record"), F.coalesce(page_id.cast("string"), F.lit("")), copy.cast("string")))
    cut = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(F.lit("urn:uuid:"), cut[0], F.lit("-"), cut[1], F.lit("-5"), cut[2], F.lit("-a"), cut[3], F.lit("-"), cut[4])


def write_archive(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write one WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The payload is the HTML in UTF-8; null counts as empty.  Of the records
    with equal payloads of at least ``REVISIT_BYTES`` bytes the one with the
    largest page id is the `response`, and the others are `revisit` records
    that refer to it; shorter payloads always make a `response`.  Of rows that
    repeat a page id and payload, one can be the response.  Null page ids come
    last.  Blanks and control characters in an address are written as ``%XX``.

    ``path`` gets two Parquet tables: ``payloads`` (digest, payload) and
    ``records`` (page_id, digest, header).
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    keyed.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")

    records = keyed.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"), "digest", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("size"))
    # Only rows that repeat a whole (page, payload) pair meet here.
    records = records.withColumn("copy", F.row_number().over(Window.partitionBy("page_id", "digest").orderBy("url")))
    kept = records.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.max(F.coalesce("page_id", F.lit(-(1 << 63)))).alias("kept"))
    own = F.coalesce("page_id", F.lit(-(1 << 63)))
    records = records.join(kept, "digest", "left").withColumn("revisit", F.coalesce((own != F.col("kept")) | (F.col("copy") > 1), F.lit(False)) & F.col("kept").isNotNull())
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("size").cast("string"), F.lit(CRLF * 2))
    kept_id = F.when(F.col("kept") > -(1 << 63), F.col("kept"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit("<"), _record_id(F.col("page_id"), F.col("copy")), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        F.when(F.col("url") != "", line("WARC-Target-URI", F.col("url"))).otherwise(F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(
            F.col("revisit"),
            F.concat(
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                line("WARC-Refers-To", F.concat(F.lit("<"), _record_id(kept_id, F.lit(1)), F.lit(">"))),
                F.when(kept_id.isNotNull(), line("X-Refers-To-Page", kept_id.cast("string"))).otherwise(F.lit("")),
            ),
        ).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.when(F.col("revisit"), 0).otherwise(F.col("size"))).cast("string")),
        F.lit(CRLF),
        http,
    )
    records.select("page_id", "digest", header.alias("header")).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild every record of an archive.

    Columns: ``page_id``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (SHA-1 in hex), ``payload`` and ``record``, the exact
    bytes of the WARC record.  Reading fails if a payload no longer has the
    digest under which it is stored.  Sizes and digests are those of the payload
    in the rebuilt record, or of the joined payload for a `revisit`.
    """
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    payloads = payloads.select(
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))).alias("digest"),
        "payload",
    )
    records = spark.read.schema("page_id long, digest string, header string").parquet(f"{path}/records")
    field = lambda name: F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    records = records.withColumns({"record_type": field("WARC-Type"), "refers_to": F.expr("try_cast(" + r"regexp_extract(header, '\\r\\nX-Refers-To-Page: ([0-9-]+)\\r\\n', 1)" + " as long)")})
    response, end = F.col("record_type") == "response", (CRLF * 2).encode()
    body = F.when(response, F.col("payload")).otherwise(F.lit(b""))
    rebuilt = records.join(payloads, "digest").withColumn("record", F.concat(F.col("header").cast("binary"), body, F.lit(end)))
    head = F.octet_length("header")
    held = F.when(response, F.substr("record", head + 1, F.octet_length("record") - head - len(end))).otherwise(F.col("payload"))
    return rebuilt.withColumn("held", held).select(
        "page_id",
        F.octet_length("held").cast("long").alias("payload_bytes"),
        F.sha1("held").alias("payload_digest"),
        "record_type",
        "refers_to",
        "payload",
        "record",
    )
