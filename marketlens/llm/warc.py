"""Web archives: writing pages as WARC records, and reading records one by one.

An archive is a run of gzip members, one for each record.  It is read front to
back in small steps: members are inflated as their bytes come, the header's
Content-Length frames the block, and digests are verified."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.blocks import written
from marketlens.llm.text import as_bytes, slices
from marketlens.sources.tables import read_table

STEP = 64 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page: int | None) -> str:
    """The same record id for a page each time."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}>"


def record(page: int | None, url: str | None, payload: bytes, payload_digest: str, refers_to: int | None) -> bytes:
    """One gzip member with a response, or with a revisit that holds the HTTP header alone."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    target = "".join(x for x in url or "about:blank" if x.isprintable() and x != " ")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page), "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Target-URI": target, "Content-Type": "application/http; msgtype=response",
              "WARC-Block-Digest": f"sha1:{digest(block)}", "WARC-Payload-Digest": f"sha1:{payload_digest}", "Page-ID": page}
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to), "Refers-To-Page-ID": refers_to}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n") + pack.flush()


def members(archive: bytes) -> Iterator[bytes]:
    """The contents of an archive's gzip members, inflated step by step."""
    view, at = memoryview(archive), 0
    while at < len(view):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(view[at : at + STEP]))
            at = min(at + STEP, len(view)) - len(member.unused_data)
        yield b"".join(parts)


def header(text: bytes) -> dict[str, str]:
    """Fields of a header by lower-case name, without its first line."""
    pairs = (line.partition(":") for line in text.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def records(archive: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC header, HTTP header and payload of each record; a wrong length or digest is an error."""
    for member in members(archive):
        head, _, rest = member.partition(b"\r\n\r\n")
        fields = header(head)
        size = int(fields["content-length"])
        block = rest[:size]
        if not head.startswith(b"WARC/1.") or rest[size:] != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is not framed by its length")
        http, _, payload = block.partition(b"\r\n\r\n")
        checks = [("warc-block-digest", block)] + [("warc-payload-digest", payload)] * (fields["warc-type"] != "revisit")
        for name, data in checks:
            if name in fields and fields[name] != f"sha1:{digest(data)}":
                raise ValueError(f"record {fields.get('warc-record-id')} does not match its {name}")
        yield fields, header(http), payload


def archives(pages: DataFrame, revisit_bytes: int = 0, archive_bytes: int = 16 << 20) -> DataFrame:
    """``content``: archives of some ``archive_bytes`` of payload that hold a record for each row of ``pages(page_id, url, html)``.

    Of records with equal payloads of at least ``revisit_bytes`` the one with the
    largest ``page_id`` is a response, and others revisit it.  A null html is an
    empty payload.  Rows that repeat the largest ``page_id`` are all responses; a
    row with a null one is a response and none revisits it.  Other columns are
    not read."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    last = rows.where(F.octet_length("html") >= revisit_bytes).groupBy("sha1").agg(F.max("page_id").alias("last"))
    rows = rows.join(last, "sha1", "left").withColumn("refers_to", F.expr("if(page_id < last, last, null)"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", archive_bytes):
            columns = (batch.column(c).to_pylist() for c in ("page_id", "url", "sha1", "refers_to"))
            out = [record(page, url, html, base64.b32encode(bytes.fromhex(sha1)).decode(), refers_to)
                   for page, url, sha1, refers_to, html in zip(*columns, as_bytes(batch.column("html")))]
            yield pa.RecordBatch.from_pydict({"content": pa.array([b"".join(out)], pa.binary())})

    return rows.select("page_id", "url", "sha1", "refers_to", "html").mapInArrow(packed, "content binary")


def read_archives(files: DataFrame) -> DataFrame:
    """A row for each record of ``files(content)``, such as Spark's ``binaryFile`` source gives for ``.warc.gz`` files.

    Returns ``record_id, record_type, url, page_id, refers_to, payload_bytes,
    payload_digest, payload``.  The last is null for revisits; their size and
    digest are those of the payload they revisit."""
    schema = ("record_id string, record_type string, url string, page_id long, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")
    names = [x.split()[0] for x in schema.split(", ")]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 3 + [pa.int64()] * 3 + [pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for fields, http, payload in records(content.as_py() or b""):
                    revisit = fields["warc-type"] == "revisit"
                    number = lambda name: int(fields[name]) if name in fields else None
                    rows.append((fields.get("warc-record-id"), fields["warc-type"], fields.get("warc-target-uri"), number("page-id"), number("refers-to-page-id"),
                                 int(http.get("content-length", 0)) if revisit else len(payload), fields.get("warc-payload-digest", "").removeprefix("sha1:"),
                                 None if revisit else payload))
                    held += len(payload)
                    if held > STEP * 64:
                        yield table(rows)
                        rows, held = [], 0
                if rows:
                    yield table(rows)

    return files.select("content").mapInArrow(read, schema)


def page_records(spark: SparkSession, base: str) -> DataFrame:
    """Every page as its archive holds it: in full, or as a revisit of the page with the same payload."""
    files = written(archives(read_table(spark, base, "pages")), "archives")
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
