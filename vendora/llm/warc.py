"""Web archives in which equal payloads are stored once.

Headers (page, payload digest, size) are shuffled by digest to find the first
page with each payload. The other pages become revisit records that refer to
its response record. Archives are then written with fresh headers: gzipped
WARC/1.1 files, one member per record, so that any WARC tool reads them and a
reader can start at any record.

Tasks write files of their own and return an index of the stretches they
wrote; only indexed stretches are read, so files that a lost or repeated task
left behind do no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.llm.shared import new_folder, read_corpus, store, text_blocks

#: Compressed bytes that a reading task takes at once.
STRETCH_BYTES = 4 << 20
STRETCHES_PER_TASK = 8
FILE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "file string, offset long, size long, records long"
RECORD_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long, payload binary")


def file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a URI; Hadoop writes local ones as file:/path."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def resolve_revisits(pages: DataFrame, min_bytes: int = 0, key: str = "page_id", html: str = "html") -> DataFrame:
    """(key, digest, refers_to) of every page whose payload a smaller key has too.

    Payloads under ``min_bytes`` are never revisits. Pages that share the
    smallest key, or have none, stay responses.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    headers = store(pages.select(F.col(key).cast("long").alias("key"), F.sha1(payload).alias("digest"),
                                 F.octet_length(payload).alias("size")).where(F.col("size") >= min_bytes), "warc-headers")
    originals = (headers.where("key is not null").groupBy("digest")
                 .agg(F.min("key").alias("refers_to"), F.max("key").alias("last")).where("refers_to < last"))
    return (headers.join(originals, "digest").where("key > refers_to")
            .select("key", "digest", "refers_to").distinct())


def _record(kind: str, name: str, fields: list[tuple[str, str]], block: bytes) -> bytes:
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<{name}>"), *fields, ("Content-Length", str(len(block)))]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    return zlib.compress(record, 6, 31)


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record that keeps the HTTP headers only."""
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    fields = [("WARC-Date", date), *([("WARC-Target-URI", target)] if target else []),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response")]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        return _record("response", name, fields, http + payload)
    fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    return _record("revisit", name, fields, http)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, key: str = "page_id",
                   url: str = "url", html: str = "html") -> DataFrame:
    """Write all pages to WARC files in ``folder`` (a URI all executors share) and return the stored index."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        system.create_dir(path)
        out, name, at, start, records = None, "", 0, 0, 0
        for block in text_blocks(batches, "payload"):
            for row in zip(*(c.to_pylist() for c in block.columns)):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                    info = _record("warcinfo", f"urn:uuid:{uuid.uuid4()}", [
                        ("WARC-Date", date), ("WARC-Filename", name), ("Content-Type", "application/warc-fields")],
                        b"format: WARC File Format 1.1\r\n")
                    at = start = out.write(_member(info))
                at += out.write(_member(page_record(*row, date)))
                records += 1
                if at - start >= STRETCH_BYTES:
                    yield _index(name, start, at, records)
                    start, records = at, 0
                if at >= FILE_BYTES:
                    if records:
                        yield _index(name, start, at, records)
                    out.close()
                    out, records = None, 0
        if out is not None:
            out.close()
            if records:
                yield _index(name, start, at, records)

    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    sources = pages.select(F.col(key).cast("long").alias("page"), F.col(url).cast("string").alias("url"),
                           payload.alias("payload"))
    revisits = resolve_revisits(pages, min_bytes, key, html)
    rows = sources.join(revisits, (F.col("page") == F.col("key")) & (F.sha1("payload") == F.col("digest")), "left")
    return store(rows.select("page", "url", "payload", "refers_to").mapInArrow(run, INDEX_SCHEMA), "warc-index")


def _index(name: str, start: int, end: int, records: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"file": [name], "offset": [start], "size": [end - start], "records": [records]})


def split_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed stretch."""
    at = 0
    while at < len(data):
        block = data.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in data[at:block - 4].decode().split("\r\n")[1:])
        at = block + int(fields["Content-Length"]) + 4
        yield fields, data[block:at - 4]


def parse_record(fields: dict[str, str], block: bytes) -> tuple:
    """One page record as a row of `RECORD_SCHEMA`; the digest of a stored payload is checked."""
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)\r\nContent-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(name: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
        return int(found[1]) if found else None

    return (page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"],
            page(fields.get("WARC-Refers-To")), payload if response else None)


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """All records of the indexed stretches, one row each; revisits have no payload."""
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{path}/{row['file']}") as file:
                    data = file.read_at(row["size"], row["offset"])
                rows = [parse_record(*r) for r in split_records(gzip.GzipFile(fileobj=io.BytesIO(data)).read())]
                if len(rows) != row["records"]:
                    raise ValueError(f"{row['file']} has {len(rows)} records at {row['offset']}, not {row['records']}")
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    # Index rows are tiny: without a stated number of tasks, Spark would put all archives into one.
    tasks = max(1, math.ceil(index.count() / STRETCHES_PER_TASK))
    return index.repartition(tasks).mapInArrow(run, RECORD_SCHEMA)


def archive_round_trip(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write deduplicated archives of all pages and return what they hold for each page.

    Null html is an empty payload; pages without an id or url are kept;
    repeated rows get a record each; an empty table gives an empty result.
    """
    folder = new_folder(pages.sparkSession, "archives")
    index = write_archives(pages, folder, min_bytes)
    return read_archives(index, folder).drop("payload", "url")


def archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record type, payload digest and original of each crawled page, as read from its archive."""
    return archive_round_trip(read_corpus(spark, data_dir, "pages"))
