"""Web archives (WARC) in Zstandard files, written and read as one frame per record.

An archive begins with a skippable frame that holds a compression dictionary,
followed by a compressed frame for each record. Files are written and read by
Spark, so they can be on any storage that it reaches.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.session import new_shared_path
from paysight.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D
# Spark's text writer ends each row with a line feed. This frame takes it up.
LINE_END_FRAME = struct.pack("<II", 0x184D2A50, 1)
DICTIONARY_BYTES = 16 << 10
DICTIONARY_RECORDS = 200
ARCHIVE_BYTES = 8 << 20
LEAST_REVISIT_BYTES = 1000
READ_BYTES = 64 << 10
RECORD = (
    "page_id bigint, url string, record_type string, refers_to bigint,"
    " payload_bytes bigint, payload_digest string, payload binary"
)


def record_bytes(row: dict) -> bytes:
    """One WARC record. A revisit holds the HTTP header only, not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + row["payload"]
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<urn:page:{'' if row['page_id'] is None else row['page_id']}>",
        "WARC-Target-URI": " ".join((row["url"] or "").split()),
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{row['refers_to']}>"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes, first: bytes) -> dict[str, str]:
    start, *lines = head.split(b"\r\n")
    if not start.startswith(first):
        raise ValueError(f"expected {first!r}, found {start[:40]!r}")
    return dict(line.decode().split(": ", 1) for line in lines)


def _page_id(uri: str) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(data: bytes) -> dict:
    """Read one record and check its header and lengths."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _fields(head, b"WARC/1.")
    length = int(warc["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{warc['WARC-Record-ID']}: block length isn't {length}")
    http_head, _, payload = rest[:length].partition(b"\r\n\r\n")
    n = int(_fields(http_head, b"HTTP/1.")["Content-Length"])
    revisit = warc["WARC-Type"] == "revisit"
    if len(payload) != (0 if revisit else n):
        raise ValueError(f"{warc['WARC-Record-ID']}: payload length isn't {n}")
    return {
        "page_id": _page_id(warc["WARC-Record-ID"]),
        "url": warc["WARC-Target-URI"],
        "record_type": warc["WARC-Type"],
        "refers_to": _page_id(warc.get("WARC-Refers-To", "")),
        "payload_bytes": n,
        "payload_digest": warc["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": None if revisit else payload,
    }


def archive_bytes(records: list[bytes]) -> bytes:
    """An archive: its dictionary, made from some of its records, then the records."""
    some = records[:: max(1, len(records) // DICTIONARY_RECORDS)]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, some)
    except zstandard.ZstdError:  # too few records to learn from
        dictionary = zstandard.ZstdCompressionDict(
            b"".join(x[:1000] for x in some)[:DICTIONARY_BYTES].ljust(8, b"\0"),
            dict_type=zstandard.DICT_TYPE_RAWCONTENT,
        )
    held = dictionary.as_bytes()
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    frames = [struct.pack("<II", DICTIONARY_FRAME, len(held)), held]
    return b"".join(frames + [compressor.compress(x) for x in records])


def read_archive(data: bytes) -> Iterator[bytes]:
    """The records of an archive, one frame at a time."""
    data = memoryview(data)
    magic, size = struct.unpack_from("<II", data)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary")
    at = 8 + size
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(bytes(data[8:at]))
    )
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:  # a skippable frame
            at += 8 + size
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("the last record is cut off")
            piece = data[at : at + READ_BYTES]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"archive": [archive_bytes(records) + LINE_END_FRAME]})

    records, size = [], 0
    for batch in batches:
        for k in range(batch.num_rows):
            records.append(record_bytes(batch.slice(k, 1).to_pylist()[0]))
            size += len(records[-1])
            if size >= ARCHIVE_BYTES:
                yield packed()
                records, size = [], 0
    if records:
        yield packed()


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
         ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
         ("payload_digest", pa.string()), ("payload", pa.binary())]
    )
    for batch in batches:
        for archive in batch.column("content"):
            rows = []
            for record in read_archive(archive.as_py()):
                rows.append(parse_record(record))
                if len(rows) == 500:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Pages as records, where repeated payloads refer to one page that holds them.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest ``page_id`` is the response. Rows that repeat that ``page_id`` are
    responses too, and so are all pages of a group without any id. A null
    payload is empty.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    large = records.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
    large = large.agg(F.max("page_id").alias("holder"), F.count("*").alias("pages"))
    large = large.filter("pages > 1 AND holder IS NOT NULL").drop("pages")
    revisit: Column = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    return records.join(large, "payload_digest", "left").select(
        "page_id",
        "url",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("holder")).alias("refers_to"),
        "payload_bytes",
        "payload_digest",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def write_archives(records: DataFrame, path: str) -> None:
    """Write records, as :func:`with_revisits` returns them, to archives of a few MB each."""
    archives = records.mapInArrow(_pack, "archive binary")
    # Text is written byte for byte, which makes this a writer of binary files.
    archives.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder. A broken record stops the read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(_unpack, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives and read them back.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and ``url`` (white space joined to single
    spaces, null as empty).
    """
    path = new_shared_path(spark, "archives")
    write_archives(with_revisits(read_table(spark, root, "pages")), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
