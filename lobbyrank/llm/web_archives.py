"""Writing web pages to WARC archives in which equal payloads are stored once.

Only headers (page, digest, length) are shuffled, by payload digest, to find the original response
of each repeated payload.  Pages are then joined to their originals and written: a response with its
payload, or a revisit record that names the original."""

from __future__ import annotations

import gzip
import hashlib
import io
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyrank.llm.common import join_checked, open_store, text_slices
from lobbyrank.session import cut_lineage

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, "
            "record_type string, refers_to long")


def record_id(page_id: int | None) -> str:
    """The record id of a page, the same in every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def write_record(out, page: dict, date: str) -> None:
    """Write a page's record as a gzip member of its own, so that readers can start at any record."""
    fields = {"WARC-Type": "response", "WARC-Record-ID": record_id(page["page_id"]),
              "WARC-Date": date,
              "WARC-Target-URI": quote(page["url"] or "", safe="%/:?#[]@!$&'()*+,;=~"),
              "WARC-Payload-Digest": f"sha1:{page['digest']}",
              "Content-Type": "application/http;msgtype=response",
              "X-Payload-Length": page["size"]}
    if page["page_id"] is not None:
        fields["X-Page-ID"] = page["page_id"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if page["original"] is None:
        block += (page["html"] or "").encode()
    else:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": PROFILE,
                   "WARC-Refers-To": record_id(page["original"]),
                   "X-Refers-To-Page": page["original"]}
    fields["Content-Length"] = len(block)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    out.write(gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=5, mtime=0))


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, payload) of every record of an uncompressed WARC stream."""
    while stream.readline():
        fields = {}
        while (line := stream.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, block.partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000,
                   date: datetime | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as ``.warc.gz`` files under ``folder`` and return the
    list of files (``path``, ``records``).  Of pages with equal payloads of at least ``least_bytes``
    bytes the one with the largest page_id is the response, and the others revisit it; shorter
    payloads are always stored.

    A null html is an empty payload, a null url an empty one.  Repeated rows of the largest page_id
    are all responses, and so are rows with a null page_id.  Files of tasks that failed are not in
    the list.  An empty table gives an empty list."""
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.col("html").cast("string")).select(
        "*", F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    originals = cut_lineage(
        rows.where(F.col("size") >= least_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    original = F.when(F.col("page_id") < F.col("original"), F.col("original"))
    resolved = join_checked(rows, originals, "digest", "left").withColumn("original", original)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        name, out, n = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in text_slices(batches, "html"):
            if out is None:
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(posixpath.join(base, name), compression=None)
            for page in batch.to_pylist():
                write_record(out, page, stamp)
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": posixpath.join(folder, name), "records": n}])

    return cut_lineage(resolved.mapInArrow(write, "path string, records long"))


def read_archives(files: DataFrame) -> DataFrame:
    """Read archives back: one row per record with ``page_id``, ``url``, ``payload_bytes``,
    ``payload_digest`` (SHA-1 in hex), ``record_type`` and ``refers_to``.  The figures of a response
    are taken from its stored payload; those of a revisit from its header."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if t == "long" else pa.string())
                            for n, t in (c.split() for c in _RECORDS.split(", "))])
        for path in (p for b in batches for p in b["path"].to_pylist()):
            store, name = open_store(path)
            rows = []
            with store.open_input_stream(name, compression=None) as raw:
                for head, payload in read_records(io.BufferedReader(gzip.GzipFile(fileobj=raw))):
                    number = lambda k, f=head: int(f[k]) if k in f else None
                    stored = head["WARC-Type"] == "response"
                    rows.append({
                        "page_id": number("X-Page-ID"), "url": head["WARC-Target-URI"],
                        "payload_bytes": len(payload) if stored else number("X-Payload-Length"),
                        "payload_digest": hashlib.sha1(payload).hexdigest() if stored
                        else head["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "record_type": head["WARC-Type"], "refers_to": number("X-Refers-To-Page")})
                    if len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

    return files.repartition(files.count() or 1, "path").mapInArrow(read, _RECORDS)
