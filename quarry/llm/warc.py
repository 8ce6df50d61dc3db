"""Write pages as WARC archives that store equal payloads once, and read such archives back.

Only digests and lengths are shuffled to find equal payloads.  One record of
each group is written in full as a response; the others become revisit records
that name it.  Archives are gzip files of whole records, each of bounded size,
in any folder that Spark can write.

Defined results: a null payload is empty.  Payloads below the least size are
always written in full.  A group whose page ids are all null is written in full,
since nothing could name its original; repeated rows with the original's id are
responses too.  Only the columns page_id, url and html are read.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.keys import stored
from quarry.sources import read_table, scratch_dir

#: Payloads below this many bytes are not worth a revisit record.
LEAST_BYTES = 1000
#: Records of an archive file, which is read back in one piece.
RECORDS_PER_FILE = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BREAK = "\r\n"


def resolve_revisits(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``pages`` (page_id, url, payload) with payload_digest, record_type and refers_to.

    Of equal payloads, the record with the largest page_id is the response.
    """
    pages = pages.withColumn("payload_digest", F.sha1(F.col("payload").cast("binary")))
    headers = pages.where(F.octet_length("payload") >= least_bytes).select("page_id", "payload_digest")
    originals = (
        headers.groupBy("payload_digest")
        .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("records"))
        .where("records > 1 AND refers_to IS NOT NULL")
        .drop("records")
    )
    originals = stored(pages.sparkSession, originals, "original_payloads")
    revisits = (
        headers.join(originals, "payload_digest")
        .where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
        .select(F.col("page_id").alias("_page"), F.col("payload_digest").alias("_digest"), "refers_to")
        .distinct()
    )
    same = F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("payload_digest") == F.col("_digest"))
    kind = F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    return pages.join(revisits, same, "left").drop("_page", "_digest").withColumn("record_type", kind)


def write_archives(records: DataFrame, path: str) -> None:
    """Write resolved records with fresh headers as gzip archives in the new folder ``path``."""
    revisit = F.col("record_type") == "revisit"
    size = F.octet_length("payload").cast("string")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), size, F.lit(BREAK * 2)
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))
    line = lambda label, value: F.concat(F.lit(f"{label}: "), value, F.lit(BREAK))
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"\s", "%20")
    header = F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", name(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", name(F.col("refers_to"))), F.lit(f"WARC-Profile: {PROFILE}{BREAK}"))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{BREAK}"),
        line("Content-Length", F.octet_length(block).cast("string")),
    )
    # A record ends with two line breaks, which the text writer puts after each row.
    rows = records.select(F.concat(header, F.lit(BREAK), block).alias("value"))
    rows.write.options(lineSep=BREAK * 2, compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE).text(path)


def _records(data: bytes) -> Iterator[tuple]:
    """The records of one archive, each found by the length that its header states."""
    at = 0
    page_of = lambda name: int(name) if name and name != b"none" else None
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(re.findall(rb"\r\n([^:\r\n]+): ([^\r\n]*)", data[at:end]))
        at = end + 4 + int(fields[b"Content-Length"])
        head, _, payload = data[end + 4 : at].partition(b"\r\n\r\n")
        at += 4
        kind = fields[b"WARC-Type"].decode()
        digest = fields[b"WARC-Payload-Digest"].removeprefix(b"sha1:").decode()
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"damaged record {fields[b'WARC-Record-ID'].decode()}")
        yield (
            page_of(fields[b"WARC-Record-ID"][10:-1]),
            fields[b"WARC-Target-URI"].decode(),
            size,
            digest,
            kind,
            page_of(fields.get(b"WARC-Refers-To", b"")[10:-1]),
            payload if kind == "response" else None,
        )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder; payloads are checked against their digests, and returned if asked."""
    fields = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
        + [("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
    )

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = list(_records(zlib.decompress(content.as_py(), wbits=31))) if len(content.as_py()) else []
                if not payloads:
                    rows = [(*row[:-1], None) for row in rows]
                columns = list(zip(*rows)) or [[]] * len(fields)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    schema = (
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, schema)


def archived_pages_at(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, then list the records read back from the archives."""
    pages = read_table(spark, root, "pages").select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    path = scratch_dir(spark, "archives")
    write_archives(resolve_revisits(pages), path)
    return read_archives(spark, path, payloads=False).drop("payload", "url")
