"""Web archives: write pages as WARC records, normalise monolithic gzip archives, read records back by offset.

Archives often arrive as one gzip stream per file, which cannot be entered in
the middle. The normaliser inflates each such stream once, writes every record
as a gzip member of its own, as the WARC standard recommends, and keeps a sidecar
index of the members' offsets, so that single records can be read later.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import workspace

HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
LENGTH = re.compile(rb"\r\nContent-Length: (\d+)\r\n")
#: One empty gzip member. Its last byte is zero, like that of every member of under 16 MB.
EMPTY_MEMBER = bytes.fromhex("1f8b080000000000000303000000000000000000")
MEMBERS_SCHEMA = "archive string, offset long, length long, member binary"
RECORDS_SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def warc_records(pages: DataFrame, revisit_from: int = 1000) -> DataFrame:
    """One WARC record per row of ``pages`` (``page_id``, ``url``, ``html``), as text in column ``record``.

    Of pages whose UTF-8 payloads are equal and at least ``revisit_from`` bytes
    long, the one with the largest ``page_id`` becomes a response record and the
    others revisit records without the payload. Smaller payloads are always
    responses. A null html is an empty payload. Of repeated rows with the
    largest id, all become responses. A null ``page_id`` counts as smaller than
    any other; line breaks in URLs are escaped. Other columns are ignored.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html")).withColumns(
        {"digest": F.sha1(F.col("html").cast("binary")), "size": F.octet_length("html").cast("long")}
    )
    kept = (
        rows.where(F.col("size") >= revisit_from)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1 and original is not null")
        .drop("copies")
    )
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    block = F.concat(F.lit(HTTP_HEADER), F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", record_id(F.col("page_id"))),
        F.coalesce(header("WARC-Target-URI", url), F.lit("")),
        F.when(revisit, header("WARC-Refers-To", record_id(F.col("original")))).otherwise(""),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("X-Payload-Length", F.col("size").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        header("Content-Length", F.octet_length("_block").cast("string")),
        F.lit("\r\n"),
        F.col("_block"),
        F.lit("\r\n\r\n"),
    )
    return rows.join(kept, "digest", "left").withColumn("_block", block).select(record.alias("record"))


def write_monolithic(records: DataFrame, path: str, per_file: int = 5000) -> None:
    """Write records as archives of at most ``per_file`` records, each file one gzip stream."""
    body = F.expr("substring(record, 1, length(record) - 1)")  # the writer adds the last line feed again
    records.select(body.alias("value")).write.option("maxRecordsPerFile", per_file).text(path, compression="gzip")


def split_stream(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The WARC records of a stream, one at a time. Raises ValueError if the stream is cut off or malformed."""
    held = bytearray()
    end = 0
    for chunk in chunks:
        held += chunk
        while True:
            if not end:
                head = held.find(b"\r\n\r\n")
                if head < 0:
                    break
                length = LENGTH.search(held, 0, head + 2)
                if not held.startswith(b"WARC/") or not length:
                    raise ValueError("not a WARC record")
                end = head + 4 + int(length[1]) + 4
            if len(held) < end:
                break
            yield bytes(held[:end])
            del held[:end]
            end = 0
    if held:
        raise ValueError("the archive ends within a record")


def inflate(data: bytes, step: int = 1 << 20) -> Iterator[bytes]:
    """Decompressed chunks of a gzip file of one or more members."""
    at = 0
    while at < len(data):
        stream = zlib.decompressobj(wbits=31)
        while not stream.eof:
            fed = data[at : at + step]
            chunk = stream.decompress(fed, step)
            at += len(fed) - len(stream.unused_data if stream.eof else stream.unconsumed_tail)
            if not fed and not chunk and not stream.eof:
                raise ValueError("the gzip stream is cut off")
            yield chunk


def deflate(record: bytes) -> bytes:
    packer = zlib.compressobj(6, wbits=31)
    member = packer.compress(record) + packer.flush()
    return member if member.endswith(b"\0") else member + EMPTY_MEMBER


def record_members(spark: SparkSession, archives: str) -> DataFrame:
    """Every record of the gzip archives under ``archives`` as a member of its own, with its offset in the new file."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                name, offset, rows, held = path.rpartition("/")[2].split(".")[0], 0, [], 0
                for record in split_stream(inflate(content.as_py())):
                    member = deflate(record)
                    rows.append((name, offset, len(member), member))
                    offset += len(member)
                    held += len(member)
                    if held >= 4 << 20:
                        yield members_batch(rows)
                        rows, held = [], 0
                if rows:
                    yield members_batch(rows)

    return spark.read.format("binaryFile").load(archives).select("path", "content").mapInArrow(convert, MEMBERS_SCHEMA)


def members_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.binary()))]
    return pa.record_batch(columns, names=["archive", "offset", "length", "member"])


def normalise_archives(spark: SparkSession, archives: str, target: str) -> None:
    """Rewrite gzip archives with one member per record under ``target/archives``, indexed in ``target/index``.

    Each archive becomes the one file of folder ``archive=<name>``; the index
    has its name and each record's ``offset`` and ``length`` there.
    """
    members = record_members(spark, archives).persist(StorageLevel.DISK_ONLY)
    try:
        # Spark's text writer ends each row with the separator: here the zero that each member ends with
        body = F.expr("substring(member, 1, length(member) - 1)").cast("string")
        members.sortWithinPartitions("archive", "offset").select("archive", body.alias("value")).write.partitionBy(
            "archive"
        ).option("lineSep", "\0").text(f"{target}/archives")
        members.select("archive", "offset", "length").write.parquet(f"{target}/index")
    finally:
        members.unpersist()


def parse_record(record: bytes) -> tuple:
    """Fields of ``RECORDS_SCHEMA``. The digest and length of a stored payload are computed, not taken from the header."""
    head, _, block = record[:-4].partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"])
    if payload is not None:
        if hashlib.sha1(payload).hexdigest() != digest or len(payload) != size:
            raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    return (
        fields["WARC-Record-ID"],
        fields["WARC-Type"],
        fields.get("WARC-Refers-To"),
        fields.get("WARC-Target-URI"),
        digest,
        size,
        payload,
    )


def read_archives(spark: SparkSession, target: str, wanted: DataFrame | None = None) -> DataFrame:
    """The records of normalised archives: all in one pass, or those of the index rows ``wanted``, each on its own."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(f"{target}/archives")
        .select(F.regexp_extract("path", "archive=([^/]+)/", 1).alias("archive"), "content")
    )
    if wanted is None:
        files = files.withColumn("members", F.lit(None).cast("array<struct<offset:long,length:long>>"))
    else:
        places = F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("members")
        files = files.join(wanted.groupBy("archive").agg(places), "archive")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        names = [c.split()[0] for c in RECORDS_SCHEMA.split(", ")]
        for batch in batches:
            for content, members in zip(batch["content"], batch["members"]):
                data, rows, held = content.as_buffer().to_pybytes(), [], 0
                if members.is_valid:
                    spans = ((p["offset"], p["offset"] + p["length"]) for p in members.as_py())
                    found = (zlib.decompress(data[start:end], wbits=31) for start, end in spans)
                else:
                    found = split_stream(inflate(data))
                for record in found:
                    rows.append(parse_record(record))
                    held += rows[-1][5]
                    if held >= 4 << 20:
                        yield pa.record_batch(list(map(pa.array, zip(*rows), types)), names=names)
                        rows, held = [], 0
                if rows:
                    yield pa.record_batch(list(map(pa.array, zip(*rows), types)), names=names)

    return files.select("content", "members").mapInArrow(records, RECORDS_SCHEMA)


def archive_pages(pages: DataFrame, location: str) -> DataFrame:
    """Write ``pages`` as monolithic archives, normalise them and read the records back, all under ``location``."""
    spark = pages.sparkSession
    write_monolithic(warc_records(pages), f"{location}/incoming")
    normalise_archives(spark, f"{location}/incoming", f"{location}/normalised")
    return read_archives(spark, f"{location}/normalised")


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Archive all web pages and report each record's payload size, digest, type and the record it refers to."""
    records = archive_pages(spark.read.parquet(f"{path}/pages.parquet"), workspace(spark, "archives"))
    page = lambda c: F.regexp_extract(c, r"urn:page:(-?\d*)", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
