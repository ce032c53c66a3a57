"""WARC archives of web pages, compressed with a Zstandard dictionary.

An archive starts with a skippable frame that holds a dictionary built from its
first records.  Each record is a frame of its own, so readers can start at any
record.  Pages with a payload that an earlier page has are stored as revisits.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.storage import bounded, materialized, new_folder, open_file, write_file

#: The frame type that the .warc.zst format sets aside for the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
#: Records from which the dictionary is built: the first ones of the archive, until they
#: are so many and have so many bytes.  It affects only the compressed size.
SAMPLE_BYTES = 4 << 20
SAMPLE_RECORDS = 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"


def warc_record(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if ``refers_to`` names the page that has it."""
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{url} {sha1}").urn if page_id is None else f"{PAGE}{page_id}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    lines.append(f"WARC-Payload-Digest: sha1:{digest}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{PAGE}{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def compressed(records: Iterable[bytes]) -> Iterator[bytes]:
    """The parts of an archive of ``records``: the dictionary, then each record.

    Small archives have a smaller dictionary, an eighth of what it is built from.
    """
    records, sample, size = iter(records), [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES and len(sample) >= SAMPLE_RECORDS:
            break
    if not sample:
        return
    # Long records count with their start, which is what records share most.
    starts = [s[:DICTIONARY_BYTES] for s in sample]
    used = sum(map(len, starts))
    if len(sample) < SAMPLE_RECORDS:  # training needs several samples, so a few records are cut into parts
        part = max(16, used // 32)
        starts = [s[at : at + part] for s in starts for at in range(0, len(s), part)]
    target = max(256, min(DICTIONARY_BYTES, used // 8))
    dictionary = zstandard.train_dictionary(target, starts, k=min(512, target // 8), d=8)
    packed = zstandard.compress(dictionary.as_bytes())
    yield struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    for record in itertools.chain(sample, records):
        yield compressor.compress(record)


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive opened for reading bytes."""
    start, dictionary = source.read(8), None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_FRAME:
        packed = source.read(struct.unpack("<I", start[4:])[0])
        dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(packed))
    else:
        source.seek(0)
    stream = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True)
    buffer = b""

    def take(size: int) -> bytes:
        nonlocal buffer
        parts, got = [buffer], len(buffer)
        while got < size and (more := stream.read(max(1 << 16, size - got))):
            parts.append(more)
            got += len(more)
        whole = b"".join(parts)
        buffer = whole[size:]
        return whole[:size]

    while True:
        head = b""
        while b"\r\n\r\n" not in head and (more := take(1024)):
            head += more
        if not head:
            return
        head, _, rest = head.partition(b"\r\n\r\n")
        buffer = rest + buffer
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = take(int(headers["Content-Length"]))
        take(4)
        yield headers, block


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one archive for each partition of ``pages`` (``page_id``, ``url``, ``html``); returns their ``archive`` URIs.

    Of pages with the same payload of ``least_bytes`` or more, the one with the
    smallest id is stored and the others refer to it; pages repeated under that
    id are stored too, and so are all if none has an id.  ``date`` is when the
    pages were fetched.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    groups = pages.where(F.octet_length("payload") >= least_bytes).groupBy("sha1")
    groups = groups.agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("sha1", "first")
    pages = pages.join(bounded(materialized(groups)), "sha1", "left")
    pages = pages.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("page_id", "url", "payload", "sha1", "refers_to")
        rows = (row for b in batches for at in range(0, len(b), 256) for row in zip(*(b.slice(at, 256).column(n).to_pylist() for n in names), strict=True))
        first = next(rows, None)
        if first is not None:
            records = (warc_record(*row, date) for row in itertools.chain([first], rows))
            archive = write_file(folder, f"pages-{TaskContext.get().partitionId():05d}.warc.zst", compressed(records))
            yield pa.RecordBatch.from_pydict({"archive": [archive]})

    columns = pages.select("page_id", "url", "payload", "sha1", "refers_to")
    return materialized(columns.mapInArrow(write, "archive string"))


def read_archives(archives: DataFrame) -> DataFrame:
    """One row for each record of the archives: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and ``url``.

    Size and digest are those of the full payload.  A stored payload that
    doesn't have its digest is an error.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"

    def page(reference: str) -> int | None:
        return int(reference[1:-1].removeprefix(PAGE)) if PAGE in reference else None

    def row(headers: dict[str, str], block: bytes) -> dict:
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if headers["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged payload: {headers['WARC-Record-ID']}")
        return {
            "page_id": page(headers["WARC-Record-ID"]),
            "payload_bytes": size,
            "payload_digest": digest,
            "record_type": headers["WARC-Type"],
            "refers_to": page(headers.get("WARC-Refers-To", "<>")),
            "url": headers.get("WARC-Target-URI"),
        }

    types = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                with open_file(archive) as source:
                    rows = (row(*record) for record in read_archive(source))
                    while some := list(itertools.islice(rows, 4096)):
                        yield pa.RecordBatch.from_pylist(some, types)

    return archives.mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list every record as the archives have it."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return read_archives(write_archives(pages, new_folder(spark, "warc")))
