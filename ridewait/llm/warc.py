"""Web archives: write pages as WARC files, make every record readable on its own, read them back.

A file compressed as one gzip stream can only be read from its start.  The
normaliser inflates such a file once, as a stream, writes every record as a
gzip member of its own and notes each member's place in an index beside it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.llm.files import new_file, open_random, open_stream
from ridewait.llm.tables import read_table, stored
from ridewait.llm.words import slices
from ridewait.session import run_dir

_LEAST_SHARED = 100  # bytes from which an equal payload is stored once
_PAGE = "urn:page:"


def _page_id(value: str | None) -> int | None:
    number = (value or "").strip("<>").removeprefix(_PAGE)
    return int(number) if number not in ("", "none") else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """A WARC record; with ``first``, a revisit of that page's payload, of which only the length is kept."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = head if first is not None else head + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE}{'none' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe="/:?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": first is not None and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": first is not None and f"<{_PAGE}{first}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def _fields(file) -> tuple[bytes, dict[str, str]]:
    """Header lines up to the empty one, as they are and by lower-case name."""
    raw, fields = b"", {}
    for line in iter(file.readline, b""):
        raw += line
        if not line.strip():
            if fields or raw.startswith((b"WARC/", b"HTTP/")):
                break
            raw = b""
        elif b":" in line and not line.startswith((b"WARC/", b"HTTP/")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
    return raw, fields


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as WARC files, each one gzip stream; return their paths.

    Of pages with equal payloads of at least 100 bytes the smallest page_id
    gets a response record and the others revisit it.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        with new_file(path) as file, gzip.GzipFile(fileobj=file, mode="wb", compresslevel=1, mtime=0) as stream:
            for batch in batches:
                for part in slices(batch, "html"):
                    for row in part.to_pylist():
                        first = row["first"] if row["first"] != row["page_id"] else None
                        stream.write(record(row["page_id"], row["url"], row["html"].encode(), row["digest"], first, date))
        yield pa.RecordBatch.from_arrays([pa.array([path])], names=["path"])

    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         html.alias("html"), F.sha2(html, 256).alias("digest"))
    shared = (pages.where(F.octet_length("html") >= _LEAST_SHARED).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    return stored(pages.join(shared, "digest", "left").mapInArrow(write, "path string"), "archives")


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Rewrite whole-stream archives with a gzip member for each record, and index them.

    Returns ``path`` and ``index``, the path of a text file with a line for
    each record: offset and length of its member, record type and record id,
    separated by tabs.  Also reads archives that have many members already.
    """
    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("path").to_pylist():
                path = source.removesuffix(".warc.gz") + "-records.warc.gz"
                index = path.removesuffix(".warc.gz") + ".index"
                with open_stream(source) as whole, gzip.GzipFile(fileobj=whole) as stream, \
                        new_file(path) as file, new_file(index) as places:
                    offset = 0
                    while True:
                        head, fields = _fields(stream)
                        if not head:
                            break
                        press = zlib.compressobj(6, wbits=31)
                        size = file.write(press.compress(head))
                        left = int(fields["content-length"])
                        while left:
                            piece = stream.read(min(left, 1 << 20))
                            if not piece:
                                raise EOFError(f"{source} ends within a record")
                            size += file.write(press.compress(piece))
                            left -= len(piece)
                        size += file.write(press.compress(b"\r\n\r\n") + press.flush())
                        places.write(f"{offset}\t{size}\t{fields['warc-type']}\t{fields['warc-record-id']}\n".encode())
                        offset += size
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([index])], names=["path", "index"])

    spread = archives.repartition(archives.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return stored(spread.mapInArrow(normalise, "path string, index string"), "archive-index")


def read_archives(indexed: DataFrame) -> DataFrame:
    """A row for each record, read from its own member at the place its index tells.

    ``page_id``, ``url``, ``payload_bytes``, ``payload_digest`` (SHA-256 in hex),
    ``record_type`` and ``refers_to``.  Length and digest of a response are those
    of the payload read; a revisit carries those of the page it refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index in zip(batch.column("path").to_pylist(), batch.column("index").to_pylist()):
                rows = []
                with open_random(path) as file, open_stream(index) as places:
                    for line in places.read().splitlines():
                        offset, size, kind, name = line.decode().split("\t")
                        file.seek(int(offset))
                        member = io.BytesIO(gzip.decompress(file.read(int(size))))
                        _, fields = _fields(member)
                        _, http = _fields(member)
                        if kind == "response":
                            payload = member.read()[:int(http["content-length"])]
                            length, digest = len(payload), hashlib.sha256(payload).hexdigest()
                        else:
                            length, digest = int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
                        rows.append({"page_id": _page_id(name), "url": fields.get("warc-target-uri"),
                                     "payload_bytes": length, "payload_digest": digest, "record_type": kind,
                                     "refers_to": _page_id(fields.get("warc-refers-to"))})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    spread = indexed.repartition(indexed.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives, normalised and read back."""
    archives = write_archives(read_table(spark, data_dir, "pages"), run_dir(spark, "warc"))
    return (read_archives(normalise_archives(archives))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
