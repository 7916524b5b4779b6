"""WARC archives: a writer, and a splittable reader of gzip-compressed archives.

Each record is a gzip member of its own.  The reader cuts archives into byte ranges.  A
task looks for gzip's magic bytes from the start of its range, takes a candidate for a
record only if what it unpacks to begins like one, and reads every record that starts
inside its range, also when it ends beyond it.

Archives are read and written through ``pyarrow.fs``, which takes local and shared
folders as well as the object stores and HDFS that it has been built for.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.config import checkpoint_root, cut_lineage

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id, url, payload: bytes, response_id, revisits: bool) -> bytes:
    """One gzip member.  A revisit keeps the HTTP headers but not the payload."""
    head = HTTP_HEAD.format(len(payload)).encode()
    block = head if revisits else head + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisits else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        fields.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if revisits:
        fields.append(f"WARC-Refers-To: <urn:page:{response_id}>")
        fields.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive per partition below ``folder``; return path and bytes of each.

    ``pages`` has page_id, url, html and response_id: for a revisit the id of the response
    with the same payload, else null.  An archive's name is new in each attempt of a task
    and only archives of attempts that ended well are returned, so a lost executor leaves
    at most a file that nobody reads.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        path, size, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for page_id, url, html, response_id in zip(*(batch[c].tolist() for c in ("page_id", "url", "html", "response_id")), strict=True):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                member = _record(page_id, url, (html or "").encode(), response_id, response_id is not None)
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "bytes": [size]})

    # Ids travel as text: pandas would turn longs with nulls into doubles.
    ids_as_text = pages.select(F.col("page_id").cast("string"), "url", "html", F.col("response_id").cast("string"))
    return cut_lineage(ids_as_text.mapInPandas(write, "path string, bytes long"))


class _Bytes:
    """A growing view of an archive from one offset on."""

    def __init__(self, source, offset: int):
        self.source, self.offset, self.data = source, offset, b""
        source.seek(offset)

    def more(self) -> bool:
        new = self.source.read(READ_BYTES)
        self.data += new
        return bool(new)

    def skip(self, n: int) -> None:
        self.data, self.offset = self.data[n:], self.offset + n


def _member(view: _Bytes) -> tuple[bytes, int] | None:
    """What the gzip member at the view's start unpacks to and the bytes it takes; None if
    there is no member there whose content begins as a record does."""
    unpacker, out, at = zlib.decompressobj(wbits=31), [], 0
    checked = False
    try:
        while not unpacker.eof:
            if at == len(view.data) and not view.more():
                return None
            step = view.data[at : at + READ_BYTES] if checked else view.data[at : at + 512]
            out.append(unpacker.decompress(step))
            at += len(step)
            if not checked and sum(map(len, out)) >= 5:
                if not b"".join(out).startswith(b"WARC/"):
                    return None
                checked = True
    except zlib.error:
        return None
    return (b"".join(out), at - len(unpacker.unused_data)) if checked else None


def records_in(source, start: int, end: int) -> Iterator[bytes]:
    """Unpacked records of the archive ``source`` that start in ``[start, end)``."""
    view = _Bytes(source, start)
    while view.offset < end:
        found = view.data.find(MAGIC)
        if found < 0:
            view.skip(max(0, len(view.data) - len(MAGIC) + 1))
            if not view.more():
                return
            continue
        view.skip(found)
        if view.offset >= end:
            return
        if member := _member(view):
            yield member[0]
            view.skip(member[1])
        else:
            view.skip(1)


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}


def parse_record(record: bytes) -> tuple:
    """Record type, id, url, what it refers to, payload, its length and its digest.  A revisit
    has no payload; its length and digest are those its headers state."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    urn = lambda name: fields.get(name, "").removeprefix("<urn:page:").removesuffix(">") or None
    kind = fields["warc-type"]
    if kind == "revisit":
        length, digest, payload = int(_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:"), None
    else:
        length, digest = len(payload), payload_digest(payload)
    return kind, urn("warc-record-id"), fields.get("warc-target-uri"), urn("warc-refers-to"), payload, length, digest


_COLUMNS = {"record_type": "string", "record_id": "string", "url": "string", "refers_to": "string", "payload": "binary", "payload_bytes": "long", "payload_digest": "string"}


def read_archives(archives: DataFrame, range_bytes: int = 16 << 20, columns: tuple[str, ...] = tuple(_COLUMNS)) -> DataFrame:
    """Records of all ``archives`` (path, bytes), read in tasks of ``range_bytes`` each.

    Damaged members are passed over.  ``columns`` chooses what to return; payloads are only
    handed on if asked for.
    """
    names = list(_COLUMNS)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, size in zip(batch["path"], batch["start"], batch["bytes"], strict=True):
                store, root = fs.FileSystem.from_uri(path)
                with store.open_input_file(root) as source:
                    rows, held = [], 0
                    for record in records_in(source, start, min(start + range_bytes, size)):
                        parsed = dict(zip(names, parse_record(record), strict=True))
                        rows.append([parsed[c] for c in columns])
                        held += len(record) if "payload" in columns else 100
                        if held > READ_BYTES * 16:
                            yield pd.DataFrame(rows, columns=list(columns))
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=list(columns))

    ranges = archives.where("bytes > 0").select(
        "path", "bytes", F.explode(F.expr(f"sequence(0L, bytes - 1, {range_bytes}L)")).alias("start")
    )
    return ranges.repartition(max(1, ranges.count())).mapInPandas(read, ", ".join(f"{c} {_COLUMNS[c]}" for c in columns))


def with_responses(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Add response_id: the largest page_id with the same payload, where that is another's.

    Payloads under ``min_revisit_bytes`` are always responses, and so are rows that share the
    largest id.  A null html is an empty payload.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.withColumn("__payload", F.sha1(html.cast("binary")))
    largest = keyed.groupBy("__payload").agg(F.max("page_id").alias("__largest"))
    revisits = (F.octet_length(html) >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("__largest"))
    return keyed.join(largest, "__payload", "left").withColumn("response_id", F.when(revisits, F.col("__largest"))).drop("__payload", "__largest")


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every row of ``<sf_dir>/pages.parquet`` and read the archives back.

    Returns page_id, payload_bytes, payload_digest, record_type (response or revisit) and
    refers_to (a revisit's response).  Archives stay in the job's own new folder below
    ``spark.checkpoint.dir``.
    """
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    folder = f"{checkpoint_root(spark).rstrip('/')}/cohortlift/warc-{uuid.uuid4().hex}"
    archives = write_archives(with_responses(pages), folder)
    records = read_archives(archives, columns=("record_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
