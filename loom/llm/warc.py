"""WARC archives with an index that is written first and drives every later read.

``write_archive`` stores each page as its own gzip member and returns one index
row per record: file, offset, length, URL and payload digest. ``read_records``
takes any selection of index rows, sorts it by place and fetches neighbouring
records with one read each, so a selection costs about the bytes it holds.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.llm import files

INDEX_SCHEMA = ("file string, offset long, length long, url string, payload_digest string, "
                "payload_bytes long, record_type string, page_id long, refers_to long")
RECORD_SCHEMA = ("page_id long, url string, record_type string, payload_bytes long, "
                 "payload_digest string, refers_to long")
_INDEX = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                    ("url", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                    ("record_type", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64())])


def _record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_of(uri: bytes | None) -> int | None:
    found = re.fullmatch(rb"<urn:page:(-?\d+)>", uri or b"")
    return int(found[1]) if found else None


def _encode(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One gzip member. A revisit keeps the HTTP headers and leaves the payload out."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_record_uri(page_id)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~-._"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_record_uri(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n") + packer.compress(block + b"\r\n\r\n") \
        + packer.flush()


def _decode(member: bytes) -> tuple[dict[bytes, bytes], bytes]:
    """The record's WARC and HTTP headers, and its payload."""
    raw = zlib.decompress(member, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    http, _, payload = rest[:int(fields[b"Content-Length"])].partition(b"\r\n\r\n")
    fields[b"Payload-Length"] = dict(
        line.split(b": ", 1) for line in http.split(b"\r\n")[1:])[b"Content-Length"]
    return fields, payload


def write_archive(pages: DataFrame, archive_dir: str, min_revisit_bytes: int = 0,
                  date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages (page_id, url, html)`` as WARC files and return their index.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the least ``page_id`` is stored as a response and the others as revisits that
    refer to it. Null html is an empty payload; a null url leaves the record
    without a target; rows that share the least page_id are all responses, and
    so are pages without an id where no equal page has one. Other columns are
    ignored. Save the returned rows once: computing them writes the files, and
    each attempt of a task uses a file of its own, which only a finished
    attempt's index rows name.
    """
    payloads = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    payloads = payloads.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    groups = (payloads.where(F.octet_length("html") >= min_revisit_bytes)
              .groupBy("sha1").agg(F.min("page_id").alias("first_page"), F.count("*").alias("n"))
              .where("n > 1 and first_page is not null").select("sha1", "first_page"))
    placed = payloads.join(groups, "sha1", "left").select(
        "page_id", "url", "html", "sha1",
        F.when(F.col("page_id").eqNullSafe(F.col("first_page")), None)
        .otherwise(F.col("first_page")).alias("refers_to"))

    def write(batches):
        context = TaskContext.get()
        name = f"{archive_dir}/pages-{context.partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz"
        out, offset = None, 0
        for batch in batches:
            rows = []
            for row in zip(*(batch.column(i).to_pylist() for i in range(5))):
                page_id, url, html, sha1, refers_to = row
                payload = html.encode()
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                member = _encode(page_id, url, payload, digest, refers_to, date)
                out = out or files.create(name)
                out.write(member)
                rows.append((name, offset, len(member), url, digest, len(payload),
                             "response" if refers_to is None else "revisit", page_id, refers_to))
                offset += len(member)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*rows), _INDEX)], schema=_INDEX)
        if out:
            out.close()

    return placed.mapInArrow(write, INDEX_SCHEMA)


def read_records(selected: DataFrame, with_payload: bool = False, max_gap: int = 1 << 16,
                 max_read: int = 1 << 23) -> DataFrame:
    """Fetch the records that the rows of ``selected`` (from an index) point to.

    Reads are sorted by file and offset; records at most ``max_gap`` bytes apart
    share one read of up to ``max_read`` bytes (a larger record has a read of its
    own). Payload digests of responses are checked against the bytes read.
    """
    schema = RECORD_SCHEMA + (", payload binary" if with_payload else "")

    def fetch(handle, run):
        start = run[0][0]
        handle.seek(start)
        data = handle.read(run[-1][0] + run[-1][1] - start)
        for offset, length in run:
            fields, payload = _decode(data[offset - start:offset - start + length])
            kind = fields[b"WARC-Type"].decode()
            digest = fields[b"WARC-Payload-Digest"].removeprefix(b"sha1:")
            if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()) != digest:
                raise ValueError(f"payload of {fields[b'WARC-Record-ID']} does not match its digest")
            url = fields.get(b"WARC-Target-URI")
            yield (_page_of(fields[b"WARC-Record-ID"]), url.decode() if url is not None else None, kind,
                   int(fields[b"Payload-Length"]), digest.decode(), _page_of(fields.get(b"WARC-Refers-To")),
                   payload)[:7 if with_payload else 6]

    def read(batches):
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
        width = 7 if with_payload else 6

        def batch_of(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names[:width])

        handle, opened = None, None
        for batch in batches:
            run = []
            for file, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                end = run[-1][0] + run[-1][1] if run else 0
                if run and (file != opened or offset > end + max_gap or offset + length - run[0][0] > max_read):
                    yield batch_of(fetch(handle, run))
                    run = []
                if file != opened:
                    if handle:
                        handle.close()
                    handle, opened = files.open_random(file), file
                run.append((offset, length))
            if run:
                yield batch_of(fetch(handle, run))
        if handle:
            handle.close()

    # Index rows are tiny, so tasks are counted by the bytes that they will fetch.
    total = selected.agg(F.sum("length")).first()[0] or 0
    tasks = max(selected.sparkSession.sparkContext.defaultParallelism, total // (4 * max_read))
    return (selected.select("file", "offset", "length")
            .repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read, schema))
