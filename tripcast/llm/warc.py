"""Web archives of individually compressed WARC records, written and read by Spark.

Each file starts with a skippable Zstandard frame that holds the dictionary built from the file's
first records; every record is a frame of its own. A file takes ARCHIVE_BYTES of records, so its size
does not grow with the input. Files are written by Spark's text writer, one row each, whose line
separator is an empty skippable frame: readers pass over it, and tasks commit as usual.
Payloads that occur more than once are stored once; the other records revisit that one.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

DICTIONARY_MAGIC = 0x184D2A5D
#: An empty skippable frame; all of its bytes are ASCII, so it can separate lines.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_BYTES = 64 << 10
#: Records held back at the start of a file to build its dictionary from.
SAMPLE_BYTES = 4 << 20
#: Records of one file before compression; a longer record still goes into one file.
ARCHIVE_BYTES = 128 << 20
ID_PREFIX = "urn:x-page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id, url: str | None, payload: bytes, digest: str, first_id, date: str) -> bytes:
    """One WARC record: a response, or a revisit of ``first_id`` without the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = first_id is not None
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{ID_PREFIX}{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(
            c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url))
    if revisit:
        head += [f"WARC-Refers-To: <{ID_PREFIX}{first_id}>", f"WARC-Profile: {PROFILE}"]
    head.append(f"Content-Length: {len(block)}\r\n\r\n")
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def compress(records: Iterator[bytes], level: int = 3) -> Iterator[bytes]:
    """The dictionary frame, then one frame per record."""
    held, size = [], 0
    for item in records:
        held.append(item)
        size += len(item)
        if size >= SAMPLE_BYTES:
            break
    if not held:
        return
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8 + 256), held)
    except zstandard.ZstdError:  # too few or too small records to train on: use their own bytes
        dictionary = zstandard.ZstdCompressionDict(b"".join(held)[:DICTIONARY_BYTES],
                                                   dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    raw = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw
    packer = zstandard.ZstdCompressor(level=level, dict_data=dictionary)
    yield from map(packer.compress, held)
    held.clear()
    yield from map(packer.compress, records)


def archives(records: Iterator[bytes], limit: int = ARCHIVE_BYTES) -> Iterator[bytes]:
    """Whole archives of about ``limit`` bytes of records each."""
    def some() -> Iterator[bytes]:
        size = 0
        for item in records:
            yield item
            size += len(item)
            if size >= limit:
                return

    while archive := b"".join(compress(some())):
        yield archive


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in one archive file."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    unpacker = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(archive[8:8 + size]))
    with unpacker.stream_reader(memoryview(archive)[8 + size:], read_across_frames=True) as stream:
        waiting = b""
        while True:
            while (end := waiting.find(b"\r\n\r\n")) < 0:
                more = stream.read(1 << 16)
                if not more:
                    if waiting:
                        raise ValueError("the archive ends inside a record")
                    return
                waiting += more
            head = dict(line.split(": ", 1) for line in waiting[:end].decode().split("\r\n")[1:])
            need = end + 4 + int(head["Content-Length"]) + 4
            parts, size = [waiting], len(waiting)
            while size < need:
                more = stream.read(max(need - size, 1 << 16))
                if not more:
                    raise ValueError("the archive ends inside a record")
                parts.append(more)
                size += len(more)
            waiting = b"".join(parts)
            yield head, waiting[end + 4:need - 4]
            waiting = waiting[need:]


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html", least_bytes: int = 0,
                   date: str | None = None) -> None:
    """Write one record per page into archive files in ``folder``, which must not exist yet.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with the smallest id is a
    response and the others revisit it; rows that repeat that smallest id are responses too. A null
    payload is empty, a null id never is the smallest, and a null address leaves its header out.
    """
    date = date or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"),
        F.coalesce(F.col(html_column), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    copied = (rows.where(F.length("payload") >= least_bytes).groupBy("digest")
              .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
              .where("copies > 1").select("digest", "first_id"))
    rows = rows.join(copied, "digest", "left").select(
        "id", "url", "payload", "digest",
        F.when((F.length("payload") >= least_bytes) & ~F.col("id").eqNullSafe(F.col("first_id")),
               F.col("first_id")).alias("first_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for first in range(0, batch.num_rows, 500):
                    part = batch.slice(first, 500)
                    for page_id, url, payload, digest, first_id in zip(
                            *(column.to_pylist() for column in part.columns)):
                        code = base64.b32encode(bytes.fromhex(digest)).decode()
                        yield record(page_id, url, payload, code, first_id, date)

        for archive in archives(records()):
            yield pa.RecordBatch.from_arrays([pa.array([archive], pa.binary())], names=["archive"])

    (rows.mapInArrow(run, "archive binary").select(F.col("archive").cast("string"))
     .write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 1).text(folder))


def read_archives(spark: SparkSession, folder: str, id_type: T.DataType = T.LongType(),
                  with_payload: bool = True) -> DataFrame:
    """One row per record: id, url, type, payload digest and bytes, the id it revisits, and payload.

    ``payload_bytes`` is the length of the full payload, for revisits too; their ``payload`` is null,
    as is every payload without ``with_payload``. Reading fails at a stored payload whose digest or
    length differs from its headers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to",
                 "payload"]
        types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(),
                 pa.binary()]
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for head, block in read_records(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    revisit = head["WARC-Type"] == "revisit"
                    if not revisit:
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        if (head["WARC-Payload-Digest"], length) != (f"sha1:{digest}", len(payload)):
                            raise ValueError(
                                f"the payload of {head['WARC-Record-ID']} differs from its headers")
                    own = lambda key: head[key][len(ID_PREFIX) + 1:-1] if key in head else None
                    rows.append((own("WARC-Record-ID") or None, head.get("WARC-Target-URI"),
                                 head["WARC-Type"], head["WARC-Payload-Digest"][5:], length,
                                 own("WARC-Refers-To"),
                                 payload if with_payload and not revisit else None))
                    size += len(payload) * with_payload
                    if size > 4 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
             .where("length > 0").select("content"))
    records = files.mapInArrow(
        run, "page_id string, url string, record_type string, payload_digest string, "
             "payload_bytes long, refers_to string, payload binary")
    return records.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})
