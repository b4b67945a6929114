"""Dictionary-compressed WARC archives, written and read on any file system of Spark.

Each archive starts with a skippable Zstandard frame that holds a dictionary
trained on its own records.  Every record is a frame of its own.  Spark's text
writer puts the frames into files, so its commit protocol covers lost executors;
the line separator that it needs is an empty skippable frame, which every
Zstandard reader passes over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from airshed.llm.tables import read
from airshed.session import work_dir

DICTIONARY_FRAME = 0x184D2A5D
#: A skippable frame of size 0, in ASCII bytes.
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


@dataclass(frozen=True)
class Archive:
    """Least payload size for revisit records, dictionary and training sizes in bytes, level and date."""

    revisit_from: int = 0
    dictionary_bytes: int = 64 << 10
    training_bytes: int = 4 << 20
    level: int = 3
    date: str = "2026-01-01T00:00:00Z"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the payload's HTTP header but not the payload."""
    block = HTTP.format(len(html)).encode() + (html if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {_record_id(page_id, digest)}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if page_id is not None:
        lines.append(f"Page-ID: {page_id}")
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_record_id(refers_to, digest)}", f"Refers-To-Page-ID: {refers_to}"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes], how: Archive) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on the samples, or made of the last of them where there are too few to train on."""
    try:
        return zstandard.train_dictionary(how.dictionary_bytes, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-how.dictionary_bytes:].rjust(8, b" "),
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _records(batches: Iterator[pa.RecordBatch], how: Archive) -> Iterator[bytes]:
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to"))
        for page_id, url, html, digest, refers_to in zip(*columns):
            yield record(page_id, url, html, base64.b32encode(bytes.fromhex(digest)).decode(), refers_to, how.date)


def _frames(batches: Iterator[pa.RecordBatch], how: Archive) -> Iterator[pa.RecordBatch]:
    """The dictionary frame of an archive, then a frame per record."""
    records, samples, size = _records(batches, how), [], 0
    for one in records:
        samples.append(one)
        size += len(one)
        if size >= how.training_bytes:
            break
    if not samples:
        return
    dictionary = _dictionary(samples, how)
    packer = zstandard.ZstdCompressor(level=how.level, dict_data=dictionary)
    stored = dictionary.as_bytes()
    ready, size = [struct.pack("<II", DICTIONARY_FRAME, len(stored)) + stored], 0
    for source in (samples, records):
        for one in source:
            ready.append(packer.compress(one))
            size += len(ready[-1])
            if size > 4 << 20:
                yield pa.RecordBatch.from_pydict({"frame": pa.array(ready, pa.binary())})
                ready, size = [], 0
    if ready:
        yield pa.RecordBatch.from_pydict({"frame": pa.array(ready, pa.binary())})


def write_archives(pages: DataFrame, path: str, how: Archive = Archive()) -> None:
    """Write a WARC record for each page into new ``.warc.zst`` files under ``path``.

    Of pages with equal payloads of at least ``how.revisit_from`` bytes, the one
    with the largest page_id is a response and the others are revisits of it.

    A null html is an empty payload and a null url an empty target.  Rows that
    share the largest page_id are all responses, and so are pages without an id
    whose payload no page with an id has.  An empty table writes no archive; other
    columns are ignored.
    """
    rows = (pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
            .withColumn("digest", F.sha1("payload")))
    latest = (rows.where(F.length("payload") >= how.revisit_from).groupBy("digest")
              .agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest"))
    (rows.join(latest, "digest", "left").withColumn("refers_to", revisits)
     .mapInArrow(lambda x: _frames(x, how), "frame binary")
     .select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path))
    _name_archives(pages.sparkSession, path)


def _name_archives(spark: SparkSession, path: str) -> None:
    """Give the files that were just written the usual suffix of archives."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in files.listStatus(folder):
        if status.getPath().getName().endswith(".txt"):
            files.rename(status.getPath(), status.getPath().suffix(".warc.zst"))


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive."""
    kind, size = struct.unpack_from("<II", archive)
    if kind != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8:8 + size]))
    stream = io.BufferedReader(unpacker.stream_reader(memoryview(archive)[8 + size:], read_across_frames=True))
    while stream.readline().strip():
        headers = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(stream.readline, b"\r\n"))
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


_READ = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                   ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _pages(batches: Iterator[pa.RecordBatch], with_payload: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.column("content"):
            rows, size = [], 0
            for headers, block in parse(archive.as_py()):
                http, payload = block.split(b"\r\n\r\n", 1)
                revisit = headers["WARC-Type"] == "revisit"
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"payload of {headers['WARC-Record-ID']} does not match its digest")
                ids = [int(headers[h]) if h in headers else None for h in ("Page-ID", "Refers-To-Page-ID")]
                length = int(http.rpartition(b"Content-Length: ")[2])
                rows.append((ids[0], headers["WARC-Target-URI"], headers["WARC-Type"], ids[1], digest, length,
                             payload if with_payload and not revisit else None))
                size += len(payload)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _READ)], schema=_READ)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _READ)], schema=_READ)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of all archives under ``path``: page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload.

    Payloads are checked against their digests.  A revisit has no payload of its
    own; its digest and size are those of the full payload.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(path)
    return archives.select("content").mapInArrow(
        lambda x: _pages(x, with_payload), "page_id long, url string, record_type string, refers_to long, "
        "payload_digest string, payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole ``pages`` table and list the records read back."""
    path = work_dir(spark, "archives")
    write_archives(read(spark, root, "pages"), path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
