"""Web pages in Zstandard-compressed WARC archives that share a dictionary per file.

An archive (``.warc.zst``) opens with a skippable frame that holds a compression
dictionary; then each record is a frame of its own.  Pages with an equal payload
are stored once; the others become ``revisit`` records that refer to it.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.llm.corpus import read
from gridloss.session import run_dir

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
#: An empty skippable frame.  Spark's text writer ends each row with it, so its files are valid archives.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("latin-1")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_FIELDS = {
    "page_id": "long", "url": "string", "record_type": "string", "payload": "binary",
    "payload_bytes": "long", "payload_digest": "string", "refers_to": "long", "fault": "string",
}


def _record(page: dict, date: str) -> bytes:
    """One record: headers, blank line, block, two line ends."""
    first = page["record_type"] == "response"
    block = _HTTP + page["payload"] if first else b""
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"]) if page["url"] is not None else None
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "WARC-Refers-To": None if first else f"<urn:page:{page['refers_to']}>",
        "WARC-Profile": None if first else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Payload-Length": str(page["payload_bytes"]),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary trained on ``samples``; too few or too small ones serve as they are."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def write_archives(pages: DataFrame, path: str, date: str, least: int = 100, dictionary_bytes: int = 1 << 15, archive_bytes: int = 1 << 27) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to new archives at ``path``.

    Of equal payloads with at least ``least`` bytes, the row with the smallest id is
    the response and the others revisit it; smaller payloads are all responses.  Rows
    that repeat that smallest id are responses too.  A null ``html`` is empty.  A task
    begins a new archive once one has ``archive_bytes``, so that each fits into a
    reader's memory; an archive's dictionary is trained on its first records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)}
    )
    groups = rows.where(F.col("payload_bytes") >= least).groupBy("payload_digest")
    first = groups.agg(F.count(F.lit(1)).alias("copies"), F.min("page_id").alias("first")).where("copies > 1")
    again = F.col("copies").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    rows = rows.join(first, "payload_digest", "left").select(
        *rows.columns,
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("first")).alias("refers_to"),
    )

    def compress(batches: Iterator[pa.RecordBatch]):
        compressor, archive, place, size = None, 0, 0, 0
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                records = [_record(page, date) for page in batch.slice(begin, 256).to_pylist()]
                if size >= archive_bytes:
                    compressor, archive, size = None, archive + 1, 0
                frames = []
                if compressor is None:
                    raw = _dictionary([r[: 1 << 14] for r in records], dictionary_bytes)
                    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(raw), write_checksum=True)
                    frames.append(struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw)
                frames += [compressor.compress(r) for r in records]
                size += sum(map(len, frames))
                places = pa.array(range(place, place + len(frames)), pa.int64())
                place += len(frames)
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary()), pa.array([archive] * len(frames), pa.int32()), places], ["frame", "archive", "place"])

    frames = rows.mapInArrow(compress, "frame binary, archive int, place long")
    frames = frames.sortWithinPartitions("archive", "place").select(F.col("frame").cast("string"), "archive")
    frames.write.partitionBy("archive").option("lineSep", SEPARATOR).text(path)


def _frames(archive: bytes) -> Iterator[bytes]:
    """The record frames of an archive, each decoded with its dictionary."""
    view, at, decompressor = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at) if len(view) - at >= 8 else (0, 0)
        if magic in SKIPPABLE:
            if at + 8 + size > len(view):
                raise ValueError("the archive ends inside a skippable frame")
            if magic == DICTIONARY_MAGIC and at == 0:
                raw = bytes(view[8 : 8 + size])
                if raw.startswith(FRAME_MAGIC):  # the dictionary may be compressed itself
                    raw = zstandard.ZstdDecompressor().decompress(raw, max_output_size=1 << 27)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
            at += 8 + size
            continue
        reader, parts = decompressor.decompressobj(), []
        while not reader.eof:  # in small pieces, as what follows the frame is copied
            if at == len(view):
                raise ValueError("the archive ends inside a record")
            parts.append(reader.decompress(view[at : at + (1 << 14)]))
            at = min(at + (1 << 14), len(view))
        yield b"".join(parts)
        at -= len(reader.unused_data)


def _number(value: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", value or "")
    return int(found[1]) if found else None


def parse_record(record: bytes) -> dict:
    """The fields of one record; ``fault`` says what is wrong with its headers, lengths or digest."""
    head, blank, body = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    out = dict.fromkeys(_FIELDS) | {
        "page_id": _number(headers.get("warc-record-id")),
        "url": headers.get("warc-target-uri"),
        "record_type": headers.get("warc-type"),
        "refers_to": _number(headers.get("warc-refers-to")),
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha256:") or None,
    }
    needed = ("warc-type", "warc-record-id", "warc-date", "content-length")
    length = headers.get("content-length", "")
    if not blank or not re.fullmatch(r"WARC/1\.[01]", version) or any(k not in headers for k in needed):
        return out | {"fault": "headers"}
    if not length.isdecimal() or len(body) != int(length) + 4 or body[-4:] != b"\r\n\r\n":
        return out | {"fault": "length"}
    body = body[:-4]
    if out["record_type"] == "revisit":
        full = headers.get("payload-length", "")
        return out | {"payload_bytes": int(full) if full.isdecimal() else None}
    payload = body.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else body
    right = out["payload_digest"] in (None, hashlib.sha256(payload).hexdigest())
    return out | {"payload": payload, "payload_bytes": len(payload), "fault": None if right else "digest"}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives at ``path``, from any file system that Spark reads.

    A faulty record is kept, with the reason in ``fault``; bytes that are no frame
    stop the job.  A revisit has no payload, but the length and digest of the one
    it refers to.  One archive is read by one task.
    """
    names = list(_FIELDS)
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[t]) for n, t in _FIELDS.items()])

    def parse(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for archive in batch.column("content"):
                held, size = [], 0
                for record in _frames(archive.as_py()):
                    held.append(parse_record(record))
                    size += len(record)
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, ", ".join(f"{n} {_FIELDS[n]}" for n in names))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then list what the archives hold."""
    path = run_dir(spark, "archives")
    write_archives(read(spark, root, "pages", "page_id", "url", "html"), path, "2025-01-01T00:00:00Z")
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "fault")
