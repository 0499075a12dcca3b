"""Web archives: write pages as WARC records with an index, read chosen records by byte range.

A task writes its records into archives of its own and returns an index row for each: file, offset, length, URL
and digest. Spark writes the index, so it lists the files of finished tasks only, and what a lost
task left behind is never read. Every record is a gzip member of its own, as usual for WARC, and can be read alone. A payload
that several pages share is stored once; the other pages get a revisit record that names the one that holds it.

``read_records`` takes any selection of index rows, sorts it by file and offset and joins neighbouring byte
ranges into one read. Executors open archives through Arrow's file systems: local and mounted folders, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import datetime as dt
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_END = "\r\n\r\n"
LEAST_SHARED_BYTES = 100  # a shorter payload costs less than a revisit record
HOT_COPIES = 1_000_000
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
ARCHIVE_BYTES = 1 << 30
GZIP = 31  # zlib's code for the gzip format

INDEX_FIELDS = ["record_type", "record_id", "url", "digest", "refers_to"]
INDEX_SCHEMA = "file string, offset long, length long, " + ", ".join(f"{c} string" for c in INDEX_FIELDS)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def find_copies(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES, hot_copies: int = HOT_COPIES) -> DataFrame:
    """(page_id, digest, refers_to) for every page whose payload a page with a smaller id has too.

    ``refers_to`` is the smallest such id. Only ids and digests are shuffled. Payloads with more than ``hot_copies`` copies
    are few (all pages divided by that number at most) and are broadcast, so no task gets a whole group of them.
    """
    large = pages.where(F.octet_length("html") >= least_bytes).select("page_id", F.sha2("html", 256).alias("digest")).distinct()
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    hot = F.broadcast(firsts.where(F.col("n") > hot_copies))
    rest = large.join(hot, "digest", "left_anti").join(firsts.where(F.col("n") <= hot_copies), "digest")
    return large.join(hot, "digest").unionByName(rest).where("page_id <> refers_to").drop("n")


def record_uri(page_id: Column) -> Column:
    """The id of a page's record."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def page_of(uri: Column) -> Column:
    """The page id, as text, in a record's id; null for none and for other records."""
    return F.nullif(F.regexp_extract(uri, r"^<urn:page:(.*)>$", 1), F.lit(""))


def archive_records(pages: DataFrame, fetched_at: dt.datetime | None = None) -> DataFrame:
    """The WARC record of every row of ``pages`` (page_id, url, html) as text, with its index fields.

    Payloads are the html in UTF-8, empty for null. Of pages with equal payloads of 100 bytes or more the smallest id gets the
    response record and the others revisit it. Line breaks in a URL are escaped and a null URL is
    left out. Repeated rows get a record each; a page without an id never is a revisit.
    """
    when = (fetched_at or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha256", F.sha2("html", 256)).join(find_copies(rows).withColumnRenamed("digest", "sha256"), ["page_id", "sha256"], "left")
    revisit = F.col("refers_to").isNotNull()
    rows = rows.select(
        F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")).alias("record_type"),
        record_uri(F.col("page_id")).alias("record_id"),
        F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"),
        F.concat(F.lit("sha256:"), F.col("sha256")).alias("digest"),
        F.when(revisit, record_uri(F.col("refers_to"))).alias("refers_to"),
        F.when(revisit, F.lit("")).otherwise(F.col("html")).alias("body"),
        F.concat(
            F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit("\r\n\r\n")
        ).alias("http"),
    )

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.col("record_type")),
        header("WARC-Record-ID", F.col("record_id")),
        header("WARC-Date", F.lit(when)),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.col("digest")),
        header("WARC-Refers-To", F.col("refers_to")),
        header("WARC-Profile", F.when(F.col("refers_to").isNotNull(), F.lit(_REVISIT_PROFILE))),
        header("Content-Type", F.lit("application/http;msgtype=response")),
        header("Content-Length", (F.octet_length("http") + F.octet_length("body")).cast("string")),
        F.lit("\r\n"),
        F.col("http"),
        F.col("body"),
        F.lit(RECORD_END),
    )
    return rows.select(*INDEX_FIELDS, record.alias("record"))


def write_archives(records: DataFrame, path: str, index_path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``archive_records`` into archives in the folder ``path`` and their index, with ``INDEX_SCHEMA``, to ``index_path``.

    ``offset`` and ``length`` are a record's compressed bytes in ``file``. An archive is closed once it has ``archive_bytes``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = fs.FileSystem.from_uri(path)
        system.create_dir(folder, recursive=True)
        stream, name, offset = None, "", 0
        for batch in batches:
            files, offsets, lengths = [], [], []
            for record in batch.column("record"):
                if stream is None or offset >= archive_bytes:
                    if stream is not None:
                        stream.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    stream = system.open_output_stream(f"{folder}/{name}", compression=None)
                packer = zlib.compressobj(wbits=GZIP)
                member = packer.compress(record.as_buffer()) + packer.flush()
                stream.write(member)
                files.append(f"{path}/{name}")
                offsets.append(offset)
                lengths.append(len(member))
                offset += len(member)
            places = [pa.array(files, pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())]
            yield pa.RecordBatch.from_arrays([*places, *[batch.column(c) for c in INDEX_FIELDS]], ["file", "offset", "length", *INDEX_FIELDS])
        if stream is not None:
            stream.close()

    records.mapInArrow(write, INDEX_SCHEMA).write.parquet(index_path)


def _headers(stream: io.BytesIO) -> dict[str, str]:
    """Header fields up to the next empty line, names in lower case."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _joined_ranges(files: list[str], offsets: list[int], lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Cut sorted byte ranges into runs of rows (first, end) that are read at once."""
    first = 0
    for i in range(1, len(files) + 1):
        if (
            i == len(files)
            or files[i] != files[first]
            or offsets[i] - offsets[i - 1] - lengths[i - 1] > GAP_BYTES
            or offsets[i] + lengths[i] - offsets[first] > READ_BYTES
        ):
            yield first, i
            first = i


def read_records(index: DataFrame) -> DataFrame:
    """The records of the given index rows: the columns of ``INDEX_SCHEMA`` with ``payload`` and ``payload_bytes``.

    ``payload`` is the body of the stored HTTP answer, or the whole block of other records. A revisit has none, but
    ``payload_bytes`` still gives the size of what it stands for. A record that is chosen twice is returned twice.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, offsets, lengths = (batch.column(c).to_pylist() for c in ("file", "offset", "length"))
            for first, end in _joined_ranges(files, offsets, lengths):
                system, path = fs.FileSystem.from_uri(files[first])
                with system.open_input_file(path) as archive:
                    data = archive.read_at(offsets[end - 1] + lengths[end - 1] - offsets[first], offsets[first])
                payloads, sizes = [], []
                for i in range(first, end):
                    at = offsets[i] - offsets[first]
                    stream = io.BytesIO(zlib.decompress(data[at : at + lengths[i]], GZIP))
                    record = _headers(stream)
                    http = _headers(stream) if record.get("content-type", "").startswith("application/http") else {}
                    payload = stream.read()[: -len(RECORD_END)]
                    sizes.append(int(http.get("content-length", len(payload))))
                    payloads.append(None if record["warc-type"] == "revisit" else payload)
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64())], [*part.schema.names, "payload", "payload_bytes"])

    rows = index.select("file", "offset", "length", *INDEX_FIELDS)
    ordered = rows.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(fetch, INDEX_SCHEMA + ", payload binary, payload_bytes long")
