"""WARC archives: a writer with payload de-duplication and a sequential reader.

Each record is a gzip member of its own. The writer stores a repeated payload
once and lets the other records revisit it. The reader streams an archive: it
decompresses block by block, takes a record's length from its header, checks
the digests and holds one record at a time in memory.

Tasks open archives through :mod:`pyarrow.fs`, which knows local and shared
folders, S3, GCS and HDFS by their URIs.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import stored

#: Smaller payloads are stored again rather than referred to.
LEAST_SHARED = 100
#: Compressed bytes after which a task starts the next archive.
ARCHIVE_BYTES = 1 << 30
CHUNK = 1 << 20
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload binary, payload_bytes long, payload_digest string, intact boolean")


class DamagedArchive(ValueError):
    """An archive that ends within a record or has no record where one should start."""


def format_record(kind: str, record_id: str, uri: str, date: str, payload: bytes, digest: str,
                  refers_to: str | None) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP header and leaves out the payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if kind == "revisit" else http + payload
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": quote(uri, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse_fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is left out."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines if name}


def members(stream) -> Iterator[Iterator[bytes]]:
    """The gzip members of ``stream``, each as its decompressed pieces of bounded size."""
    rest = stream.read(CHUNK)

    def pieces(unpacker) -> Iterator[bytes]:
        nonlocal rest
        while not unpacker.eof:
            if not rest and not (rest := stream.read(CHUNK)):
                raise DamagedArchive("the archive ends within a record")
            piece = unpacker.decompress(rest, CHUNK)
            rest = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail
            if piece:
                yield piece

    while rest or (rest := stream.read(CHUNK)):
        member = pieces(zlib.decompressobj(wbits=31))
        yield member
        for _ in member:
            pass


def read_record(pieces: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Header fields and block of one record, framed by its Content-Length."""
    data = bytearray()
    while (end := data.find(b"\r\n\r\n")) < 0:
        piece = next(pieces, None)
        if piece is None:
            raise DamagedArchive("a record has no header")
        data += piece
    if not data.startswith(b"WARC/"):
        raise DamagedArchive("no record starts here")
    fields = parse_fields(bytes(data[:end]))
    until = end + 4 + int(fields["content-length"])
    while len(data) < until:
        piece = next(pieces, None)
        if piece is None:
            raise DamagedArchive("a record is shorter than its Content-Length")
        data += piece
    return fields, bytes(data[end + 4:until])


def _sha256_is(labelled: str | None, data: bytes) -> bool:
    return labelled in (None, f"sha256:{hashlib.sha256(data).hexdigest()}")


def parse_record(fields: dict[str, str], block: bytes) -> dict:
    """A row of ``RECORDS``. ``intact`` says whether the stated digests are right.

    A revisit has no payload; its length and digest are those of the one it refers to.
    """
    head, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    digest = fields.get("warc-payload-digest")
    return {
        "record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload": None if revisit else payload,
        "payload_bytes": int(parse_fields(head).get("content-length", 0)) if revisit else len(payload),
        "payload_digest": digest.removeprefix("sha256:") if digest else None,
        "intact": _sha256_is(fields.get("warc-block-digest"), block)
        and (revisit or _sha256_is(digest, payload)),
    }


def write_archives(pages: DataFrame, folder: str, date: str, page_id: str = "page_id",
                   url: str = "url", html: str = "html") -> DataFrame:
    """Write a record per row of ``pages`` to archives in ``folder``; returns their ``path``.

    Of equal payloads of at least ``LEAST_SHARED`` bytes the one with the smallest
    id becomes a response and the others revisit it; all else, rows
    without an id included, are responses. Null pages have an empty payload.
    Each attempt of a task writes archives of its own name, and only those of
    attempts that succeeded are returned, so lost executors leave no doubles.
    """
    rows = pages.select(F.col(f"`{page_id}`").alias("id"), F.coalesce(f"`{url}`", F.lit("")).alias("url"),
                        F.coalesce(F.encode(f"`{html}`", "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    repeated = stored(rows.where((F.octet_length("payload") >= LEAST_SHARED) & F.col("id").isNotNull())
                      .groupBy("digest").agg(F.min("id").alias("first"), F.count("id").alias("n"))
                      .where("n > 1").drop("n"), "repeated-payloads")
    rows = rows.join(repeated, "digest", "left").select(
        "id", "url", "payload", "digest", F.when(F.col("id") != F.col("first"), F.col("first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        out, paths = None, []
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        for batch in batches:
            for row in batch.to_pylist():
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    paths.append(f"{folder}/{name}")
                    out = files.open_output_stream(f"{base}/{name}", compression=None)
                first = row["first"]
                out.write(format_record(
                    "response" if first is None else "revisit", f"urn:page:{row['id']}", row["url"],
                    date, row["payload"], row["digest"], None if first is None else f"urn:page:{first}"))
        if out:
            out.close()
        yield pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string())})

    return stored(rows.mapInArrow(write, "path string"), "archives")


def read_archives(spark: SparkSession, paths: DataFrame, batch_bytes: int = 16 << 20) -> DataFrame:
    """The records (``RECORDS``) of the archives named in column ``path``, one task an archive."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()),
                            ("target_uri", pa.string()), ("refers_to", pa.string()),
                            ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("intact", pa.bool_())])
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            files, name = fs.FileSystem.from_uri(path)
            held, size = [], 0
            with files.open_input_stream(name, compression=None) as stream:
                for pieces in members(stream):
                    record = parse_record(*read_record(pieces))
                    held.append(record)
                    size += len(record["payload"] or b"") + 500
                    if size >= batch_bytes:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, schema)

    return (paths.select("path").repartition(max(1, paths.count()))
            .mapInArrow(read, RECORDS))
