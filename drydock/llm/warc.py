"""WARC archives: write captures, read records back, assemble transactions.

A capture is stored as three records: the request, the response (or a revisit
that refers to an earlier stored response with the same payload) and its
metadata.  Request and metadata name the response in ``WARC-Concurrent-To``;
joining on that identifier gives one nested row per capture.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drydock.llm.tables import settle

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, content_type string, block binary"
)
CRLF = "\r\n"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of ``data`` in upper-case base32, 32 characters, as WARC names it.

    Five hexadecimal digits are four base-32 digits; only the alphabet differs.
    """
    digest = F.sha1(data)
    digits = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, key: Column) -> Column:
    """A name-based UUID that the same capture gets in every run."""
    h = F.md5(F.concat(F.lit(kind + ":"), key.cast("string")).cast("binary"))
    parts = [F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("3"), F.substring(h, 14, 3)),
             F.concat(F.lit("8"), F.substring(h, 18, 3)), F.substring(h, 21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: Column | str, record_id: Column, block: Column, *headers: tuple[str, Column]) -> Column:
    """A record's text without the two line breaks that end it; null headers are left out."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
             F.concat(F.lit("WARC-Record-ID: "), record_id)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), block)


def plan_captures(pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """One row per page: its payload, digest and, for a repeated payload, whose response it revisits.

    Of pages with equal payloads of any length, the one with the largest key
    keeps the response and the others revisit it.  A null payload is empty.
    Keys are unique integers.
    """
    captures = pages.select(
        F.col(key).cast("long").alias("capture"),
        F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]", " ").alias("url"),
        F.coalesce(F.col(payload), F.lit("")).alias("payload"),
    ).withColumn("digest", base32_sha1(F.col("payload").cast("binary")))
    # Map-side maxima first: a payload that most pages share sends one row per task.
    kept = captures.groupBy("digest").agg(F.max("capture").alias("stored"), F.count("*").alias("n"))
    repeated = kept.filter("n > 1").select("digest", "stored")
    joined = captures.join(repeated, "digest", "left")
    return joined.withColumn("stored", F.when(F.col("stored") != F.col("capture"), F.col("stored")))


def write_archives(captures: DataFrame, folder: str, archive_records: int = 6_000) -> None:
    """Write the records of ``plan_captures`` as gzipped WARC files to a new folder.

    ``archive_records`` bounds the records of a file, three for each capture.
    """
    response, seen = _record_id("response", F.col("capture")), F.col("stored").isNotNull()
    date = ("WARC-Date", F.lit("1970-01-01T00:00:00Z"))
    target, host = ("WARC-Target-URI", F.col("url")), F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit(""))
    get = F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(CRLF * 2))
    size = F.octet_length("payload").cast("string")
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(CRLF * 2))
    http = "application/http; msgtype="
    records = F.array(
        _record("request", _record_id("request", F.col("capture")), get, date, target,
                ("WARC-Concurrent-To", response), ("Content-Type", F.lit(http + "request"))),
        _record(F.when(seen, "revisit").otherwise("response"), response,
                F.when(seen, head).otherwise(F.concat(head, F.col("payload"))), date, target,
                ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
                ("WARC-Profile", F.when(seen, SAME_PAYLOAD)),
                ("WARC-Refers-To", F.when(seen, _record_id("response", F.col("stored")))),
                ("Content-Type", F.lit(http + "response"))),
        _record("metadata", _record_id("metadata", F.col("capture")),
                F.concat(F.lit("capture: "), F.col("capture").cast("string"), F.lit(CRLF)), date, target,
                ("WARC-Concurrent-To", response), ("Content-Type", F.lit("application/warc-fields"))),
    )
    # Two line breaks end every record, so they are the line separator of the text writer.
    (captures.select(F.explode(records)).write.option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", archive_records).text(folder))


def _parse(content: bytes) -> Iterator[tuple]:
    """The records of one archive, in order; lengths, not separators, delimit them."""
    at = content.find(b"WARC/")
    while at >= 0:
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split(CRLF)[1:]
        head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        stop = end + 4 + int(head["content-length"])
        if stop > len(content):
            raise ValueError(f"record {head.get('warc-record-id')} is cut short")
        yield (head.get("warc-record-id"), head.get("warc-type"), head.get("warc-concurrent-to"),
               head.get("warc-refers-to"), head.get("warc-target-uri"),
               (head.get("warc-payload-digest") or "").removeprefix("sha1:") or None,
               head.get("content-type"), content[end + 4 : stop])
        at = content.find(b"WARC/", stop)


def read_archives(spark: SparkSession, folder: str, batch_bytes: int = 4 << 20) -> DataFrame:
    """Every record of the WARC files of a folder, plain or gzipped, one row each.

    One task holds one archive at a time, so archives should stay well below
    an executor's memory.  A truncated record raises an error.
    """
    import gzip

    from pyspark.sql.types import _parse_datatype_string
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(_parse_datatype_string(RECORD_SCHEMA))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = content.as_py()
                rows, held = [], 0
                for row in _parse(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    rows.append(row)
                    held += len(row[-1])
                    if held >= batch_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("content").mapInArrow(records, RECORD_SCHEMA)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response, request and metadata records.

    Each struct holds all columns of ``records``; leave out the blocks to
    join without moving payloads.  ``request`` and ``metadata`` are null where
    an archive has none; of several, the one with the smallest id counts.
    """

    def first(*kinds: str) -> Column:
        wanted = F.col("type").isin(*kinds)
        return F.min_by(F.when(wanted, F.struct(*records.columns)), F.when(wanted, F.col("record_id")))

    # A response is concurrent to itself, so one grouping joins all three kinds.
    transaction = F.coalesce("concurrent_to", "record_id").alias("response_id")
    return records.groupBy(transaction).agg(
        first("response", "revisit").alias("response"), first("request").alias("request"), first("metadata").alias("metadata")
    ).filter("response is not null")


def http_body(block: Column) -> Column:
    """What follows the header of an HTTP message."""
    split = F.position(F.lit(b"\r\n\r\n"), block)
    return F.when(split > 0, F.substring(block, split + 4, F.octet_length(block)))


def measure_payloads(records: DataFrame) -> DataFrame:
    """Records without their blocks, but with the size and digest recomputed from each stored payload."""
    body = http_body(F.col("block"))
    number = F.regexp_extract(F.col("block").cast("string"), r"capture: (-?\d+)", 1).cast("long")
    stored = F.col("type") == "response"
    return records.withColumns({
        "capture": F.when(F.col("type") == "metadata", number),
        "payload_bytes": F.when(stored, F.octet_length(body).cast("long")),
        "payload_digest": F.when(stored, base32_sha1(body)),
    }).drop("block")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Each capture's number, the size and digest of its full payload, and the capture that a revisit refers to.

    Takes assembled records of ``measure_payloads``.  A revisit has the size
    and digest of the response that it refers to.
    """
    own = settle(captures.select(
        "response_id", F.col("metadata.capture").alias("capture"), F.col("response.type").alias("type"),
        F.col("response.refers_to").alias("refers_to"), "response.payload_bytes", "response.payload_digest",
    ))
    stored = own.filter("type = 'response'").select(
        F.col("response_id").alias("refers_to"), F.col("capture").alias("of"),
        F.struct("payload_bytes", "payload_digest").alias("full"),
    )
    # Responses refer to nothing: in the join they would all share one key.
    revisits = own.filter("refers_to is not null").join(stored, "refers_to", "left")
    others = own.filter("refers_to is null")
    return revisits.unionByName(others, allowMissingColumns=True).select(
        "capture",
        F.coalesce("payload_bytes", "full.payload_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "full.payload_digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("of").alias("refers_to"),
    )
