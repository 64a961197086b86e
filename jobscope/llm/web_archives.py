"""Web archives (WARC) compressed with Zstandard and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary. Every
record follows as a frame of its own, so records can be read one by one.
Pages with equal payloads are stored once: the others are ``revisit`` records
that name the stored one and keep the HTTP headers alone.

Archives of other tools can be read as well. They may lack the dictionary, use
other digests and hold records that aren't pages, such as ``warcinfo`` or
``request``.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import islice

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm.files import new_file, open_file
from jobscope.operators.skew import hot_aware_join, hot_keys
from jobscope.session import checkpoint_root

DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 64 << 10
#: Bytes of the first pages of an archive from which its dictionary is trained.
SAMPLE_BYTES = 4 << 20
READ_BYTES = 1 << 20
#: Records listed in one batch when archives are read.
BATCH_RECORDS = 10_000
ID_PREFIX = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
                 "refers_to bigint, record_id string")


class ArchiveError(ValueError):
    """An archive or record that breaks the format."""


def digest_of(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def digest_matches(named: str, data: bytes) -> bool:
    """Whether ``algorithm:value`` is the digest of ``data``, in base32 or hex.

    A digest by an algorithm unknown here can't be checked and passes.
    """
    algorithm, _, value = named.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, data).digest()
    return value.lower() == digest.hex() or value.upper().rstrip("=") == base64.b32encode(digest).decode().rstrip("=")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A ``response`` record, or a ``revisit`` record if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "WARC-Block-Digest": f"sha1:{digest_of(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        headers["WARC-Target-URI"] = " ".join(url.split())
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{ID_PREFIX}{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (lower-case names) and block of a record, after checking version, length and digest."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not found or version not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError("a record has no WARC header")
    if any(":" not in line for line in lines):
        raise ArchiveError("a header line has no name")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ArchiveError(f"a record lacks {', '.join(sorted(missing))}")
    length = headers["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ArchiveError(f"the length of {headers['warc-record-id']} is not {length}")
    block = rest[:-4]
    if not digest_matches(headers.get("warc-block-digest", ""), block):
        raise ArchiveError(f"the block of {headers['warc-record-id']} has another digest")
    return headers, block


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an open archive, one frame at a time; the dictionary frame may be missing."""
    start = source.read(8)
    if len(start) < 8:
        raise ArchiveError("the archive is cut off")
    magic, size = struct.unpack("<II", start)
    content, data = b"", b""
    if magic == DICTIONARY_MAGIC:
        content = source.read(size)
        if len(content) != size:
            raise ArchiveError("the dictionary is cut off")
    elif start[:4] == ZSTD_MAGIC:
        data = start
    else:
        raise ArchiveError("the archive starts neither with a dictionary nor with a record")
    if content[:4] == ZSTD_MAGIC:
        content = zstandard.ZstdDecompressor().decompress(content)
    tool = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content)) if content else \
        zstandard.ZstdDecompressor()
    data += source.read(READ_BYTES)
    while data:
        frame, parts = tool.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ArchiveError("the last record is cut off")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(READ_BYTES)
        data = data or source.read(READ_BYTES)
        yield parse_record(b"".join(parts))


def _dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on some records; none if they are too few or too short."""
    if len(samples) < 8:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(sink, records: Iterator[bytes], level: int = 3) -> None:
    """Write records to an archive whose dictionary is trained on the first of them."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    content = _dictionary(first)
    sink.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
    tool = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(content)) if content else \
        zstandard.ZstdCompressor(level=level)
    for some in (first, records):
        for record in some:
            sink.write(tool.compress(record))


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``(page_id, digest, refers_to)`` for each page that repeats the payload of one with a larger id.

    Only payloads of at least ``min_bytes`` count. ``pages`` has ``page_id``,
    ``payload`` and its ``digest``; a page without an id neither refers nor is
    referred to.
    """
    checkpoint_root(pages.sparkSession)
    digests = (pages.where(F.col("page_id").isNotNull() & (F.octet_length("payload") >= min_bytes))
               .select("page_id", "digest").checkpoint())
    latest = (digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).drop("n"))
    return (hot_aware_join(digests, latest, "digest", hot_keys(digests, "digest"))
            .where(F.col("page_id") != F.col("refers_to")).select("page_id", "digest", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> list[str]:
    """Write one record per page to archives in ``folder``; returns their paths.

    Of pages with equal payloads of at least ``min_bytes`` the one with the
    largest id is stored and the others revisit it. A null page body is an
    empty payload. Rows that share an id keep a record each.
    """
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.zst"
        records = (record_bytes(r["page_id"], r["url"], r["payload"], r["refers_to"], date)
                   for batch in batches for r in batch.to_pylist())
        with new_file(path) as out:
            write_archive(out, records)
        yield pa.RecordBatch.from_pydict({"path": [path]})

    written = rows.join(revisits(rows, min_bytes), ["page_id", "digest"], "left").mapInArrow(write, "path string")
    return sorted(r.path for r in written.collect())


def _page_of(reference: str) -> int | None:
    """The page that a record of this library names; null for other records."""
    number = reference.strip("<>").removeprefix(ID_PREFIX)
    return int(number) if number.isdigit() or number[:1] == "-" and number[1:].isdigit() else None


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per record: page, url, length and digest of the full payload, type, the page it refers to, and its own name.

    ``page_id`` and ``refers_to`` are null where a record's name holds no page
    number, as in archives of other tools. A record without HTTP headers has
    its whole block as payload. A revisit keeps no payload: length and digest
    are those that its headers state, or null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("record_id", pa.string())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_file(path) as source:
                    rows = (_row(headers, block) for headers, block in read_archive(source))
                    while some := list(islice(rows, BATCH_RECORDS)):
                        yield pa.RecordBatch.from_pylist(some, schema=schema)

    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths)))
    return files.mapInArrow(read, RECORD_SCHEMA)


def _row(headers: dict[str, str], block: bytes) -> dict:
    """A record's row; the payload of a response is checked against the length and digest that it states."""
    kind, stated = headers["warc-type"], headers.get("warc-payload-digest")
    payload, http = block, {}
    if headers.get("content-type", "").lower().startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
    length = http.get(b"content-length", b"")
    size = int(length) if length.isdigit() else None
    if kind == "revisit":
        digest = stated and stated.removeprefix("sha1:")
    else:
        # Chunked and cut payloads differ from what their headers state.
        whole = b"transfer-encoding" not in http and "warc-truncated" not in headers
        if kind == "response" and whole and (size not in (None, len(payload)) or not digest_matches(stated or "", payload)):
            raise ArchiveError(f"the payload of {headers['warc-record-id']} has another length or digest")
        size, digest = len(payload), digest_of(payload)
    return {"page_id": _page_of(headers["warc-record-id"]), "url": headers.get("warc-target-uri"), "payload_bytes": size,
            "payload_digest": digest, "record_type": kind, "refers_to": _page_of(headers.get("warc-refers-to", "")),
            "record_id": headers["warc-record-id"].strip("<>")}
