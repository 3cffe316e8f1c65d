"""WARC archives: write page records, then rewrite each archive with one gzip member per record.

Spark's text writer makes whole-file gzip streams, in which a record can only be reached by
inflating all before it. The normaliser inflates each stream once, rewrites every record as a
member of its own and lists where the members lie, so that later reads fetch single records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.llm.common import stored, table
from tallywind.session import work_path

END = "\r\n\r\n"
#: Compressed bytes read at once.
CHUNK = 1 << 20
#: Records per archive, so that many tasks can rewrite and read them.
PER_ARCHIVE = 20_000
INDEX = "archive string, offset long, length long, record_id string, record_type string"
RECORD = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
          "payload binary")


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: every 5 hex digits are 4 digits of base 32."""
    digits = F.concat(*(F.lpad(F.conv(F.substring(F.sha1(data), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)))
    return F.translate(F.upper(digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """One ``record`` (text) per row of ``pages``: its html, or a revisit of an equal payload.

    Of equal payloads of at least ``least_bytes`` bytes, that with the largest ``page_id`` is the
    response; repeated rows of it are responses too. A null html is empty; a null id revisits a
    page that has one.
    """
    body = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A").alias("url"),
                        body.alias("body"), base32_sha1(body.cast("binary")).alias("digest"))
    first = rows.groupBy("digest").agg(F.max("page_id").alias("response"))
    size = F.octet_length("body")
    rows = rows.join(first, "digest").withColumn(
        "revisit", (size >= least_bytes) & F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    size.cast("string"), F.lit(END), F.when(F.col("revisit"), "").otherwise(F.col("body")))
    name = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    return rows.withColumn("http", http).select(F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), name, F.lit(">\r\nWARC-Date: "),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.col("url"),
        F.when(F.col("revisit"), F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), F.col("response").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("http").cast("string"), F.lit(END), F.col("http")).alias("record"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Whole-file gzip streams of ``record`` texts; two line ends close each record."""
    records.select("record").write.options(
        lineSep=END, compression="gzip", maxRecordsPerFile=PER_ARCHIVE).text(folder)


def headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def inflated_records(stream) -> Iterator[bytes]:
    """The records of a gzip stream, of one member or several, with their closing line ends."""
    inflate, data = zlib.decompressobj(31), bytearray()
    wanted = 0  # bytes that the record at hand takes, once its header is read
    while packed := stream.read(CHUNK):
        while packed:
            data += inflate.decompress(packed)
            packed = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)
            while True:
                if not wanted and (end := data.find(b"\r\n\r\n")) >= 0:
                    wanted = end + 8 + int(headers(bytes(data[:end]))["content-length"])
                if not wanted or len(data) < wanted:
                    break
                yield bytes(data[:wanted])
                del data[:wanted]
                wanted = 0
    if data.strip():
        raise ValueError("the archive ends within a record")


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the gzip archives of ``source`` under ``target``; returns the index of all records.

    An archive keeps its name. A task writes under a name of its own and renames the file when it
    is whole, so a repeated task replaces equal bytes. Each archive also gets a sidecar ``.idx`` of
    tab-separated offset, length, record id and type.
    """
    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = FileSystem.from_uri(target)
        files.create_dir(folder)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            origin, at = FileSystem.from_uri(path)
            name = f"{folder}/{at.rpartition('/')[2]}"
            own, offset, rows = f"{name}.{uuid.uuid4().hex}", 0, []
            with origin.open_input_stream(at, compression=None) as packed, files.open_output_stream(own, compression=None) as out:
                for record in inflated_records(packed):
                    member = gzip.compress(record, 6, mtime=0)
                    out.write(member)
                    head = headers(record[:record.index(b"\r\n\r\n")])
                    rows.append((name, offset, len(member), head["warc-record-id"], head["warc-type"]))
                    offset += len(member)
            with files.open_output_stream(f"{own}.idx", compression=None) as out:
                out.write("".join("\t".join(map(str, row[1:])) + "\n" for row in rows).encode())
            files.move(own, name)
            files.move(f"{own}.idx", f"{name}.idx")
            names = [c.split()[0] for c in INDEX.split(", ")]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], pa.schema(
                [(n, pa.string() if n in ("archive", "record_id", "record_type") else pa.int64()) for n in names]))

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    return stored(archives.mapInArrow(rewritten, INDEX), "archive-index")


def page_number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that the rows of ``index`` point to, each read and inflated by itself.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also for revisits. The
    payload of a response is checked against its digest.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        name, archive = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for path, offset, length in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    if path != name:
                        name, archive = path, files.open_input_file(path)
                    archive.seek(offset)
                    head, http, payload = gzip.decompress(archive.read(length))[:-4].split(b"\r\n\r\n", 2)
                    head, http = headers(head), headers(http)
                    digest = head["warc-payload-digest"].removeprefix("sha1:")
                    whole = head["warc-type"] == "response"
                    if whole and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{head['warc-record-id']}: the payload does not match its digest")
                    rows.append({"page_id": page_number(head["warc-record-id"]), "payload_bytes": int(http["content-length"]),
                                 "payload_digest": digest, "record_type": head["warc-type"],
                                 "refers_to": page_number(head.get("warc-refers-to")),
                                 "payload": payload if whole and payloads else None})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]))

    return index.select("archive", "offset", "length").mapInArrow(read, RECORD)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to archives and read back from the normalised ones."""
    streams, members = work_path(spark, "warc-streams"), work_path(spark, "warc")
    write_archives(page_records(table(spark, folder, "pages")), streams)
    index = normalise_archives(spark, streams, members)
    return read_records(index, members, payloads=False).drop("payload")
