"""Web archives (WARC) of pages, with a two-level capture index.

Pages are written as one compressed WARC record each; a page whose payload another
page already has becomes a revisit record that names that page. The index lists all
captures by reversed-host URL key in compressed blocks, and a sparse directory holds
each block's first key. To find captures, a task binary-searches the directory, reads
the one or few blocks that can hold the key, and then the records' own byte ranges.

Files go through pyarrow's file systems, so the folder may be on any store that those
reach from every executor.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waiverwire.session import materialize, ship_package, work_dir

#: Payloads below this many bytes are stored again rather than referred to.
LEAST_SHARED = 100
BLOCK_LINES = 3000
FILE_BYTES = 1 << 30
READ_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = pa.schema([("url_key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()),
                     ("offset", pa.int64()), ("length", pa.int64())])
CAPTURES = "url_key string, page_id long, file string, offset long, length long"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def url_key(url: str | None) -> str:
    """``http://www.example.com:80/a?b`` as ``com,example,www:80)/a?b``, so that a site's captures lie together.

    A URL that can't be taken apart is its own key. Keys hold no white space or control characters.
    """
    try:
        parts = urlsplit(url or "")
        host, _, port = parts.netloc.rpartition("@")[2].lower().partition(":")
        key = ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/")
        key += f"?{parts.query}" if parts.query else ""
    except ValueError:
        key = url or ""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", key)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response record, or with a revisit record that has no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:capture:{page_id}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http;msgtype=response"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:capture:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    return zlib.compress("\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n", 4, 31)


def parse_record(member: bytes) -> tuple:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) as the record itself shows them."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def number(name: str) -> int | None:
        found = re.search(r"urn:capture:(-?\d+)", fields.get(name, ""))
        return int(found[1]) if found else None

    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return number("WARC-Record-ID"), size, fields["WARC-Payload-Digest"].removeprefix("sha256:"), "revisit", number("WARC-Refers-To")
    return number("WARC-Record-ID"), len(payload), hashlib.sha256(payload).hexdigest(), "response", None


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page (page_id, url, html) to archives below ``folder``; returns the stored captures.

    Of pages with an equal payload of at least ``LEAST_SHARED`` bytes, that with the smallest
    page_id is stored and the others refer to it; repeated rows of that page are stored again.
    A null html is an empty payload; a page without an id may refer to others, never the reverse.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"),
                         F.sha2(html, 256).alias("digest"))
    shared = (pages.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        store, top = open_store(folder)
        store.create_dir(top, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, page, digest, first in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None or at > FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{top}/{name}", compression=None)
                member = record(page_id, url, page.encode(), digest, first, date)
                out.write(member)
                rows.append((url_key(url), page_id, name, at, len(member)))
                at += len(member)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), CAPTURE.types)] if rows
                                  else [pa.array([], t) for t in CAPTURE.types], schema=CAPTURE)
        if out is not None:
            out.close()

    # Stored once: captures then name only the files of the task attempts that counted.
    return materialize(pages.join(shared, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("first"))
                       .mapInArrow(write, CAPTURES), "captures")


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str, str]]:
    """Write the captures, sorted by key, as compressed blocks with a block directory beside each file.

    Returns (first key, last key, name) of each index file in order: one entry per partition of the sort.
    """
    def write(batches):
        store, top = open_store(folder)
        store.create_dir(top, recursive=True)
        name, at, directory, lines, first, last = f"index-{uuid.uuid4().hex}", 0, [], [], None, None

        def close_block(out):
            nonlocal at, lines
            if lines:
                block = zlib.compress("\n".join("\t".join(map(str, x)) for x in lines).encode(), 6)
                out.write(block)
                directory.append(f"{lines[0][0]}\t{at}\t{len(block)}")
                at, lines = at + len(block), []

        with store.open_output_stream(f"{top}/{name}.blocks", compression=None) as out:
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    first, last = row[0] if first is None else first, row[0]
                    lines.append(row)
                    if len(lines) == BLOCK_LINES:
                        close_block(out)
            close_block(out)
        with store.open_output_stream(f"{top}/{name}.directory", compression=None) as out:
            out.write("\n".join(directory).encode())
        if first is not None:
            yield pa.record_batch([pa.array([x]) for x in (first, last, name)], names=["first", "last", "name"])

    ordered = captures.repartitionByRange("url_key", "file", "offset").sortWithinPartitions("url_key", "file", "offset")
    written = materialize(ordered.mapInArrow(write, "first string, last string, name string"), "index-files")
    return sorted(map(tuple, written.collect()))


def find_captures(keys: DataFrame, index: list[tuple[str, str, str]], folder: str) -> DataFrame:
    """The captures of the URL keys in ``keys`` (url_key), looked up through the index below ``folder``."""
    firsts, lasts = [x[0] for x in index], [x[1] for x in index]

    def blocks_of(batches):
        store, top = open_store(folder)
        opened = None
        for batch in batches:
            rows = []
            for key in batch["url_key"].to_pylist():
                for k in range(bisect_left(lasts, key), bisect_right(firsts, key)):
                    name = index[k][2]
                    if opened != name:
                        with store.open_input_file(f"{top}/{name}.directory") as file:
                            directory = [line.split("\t") for line in file.read().decode().split("\n")]
                        opened, starts = name, [x[0] for x in directory]
                    for block in range(max(0, bisect_left(starts, key) - 1), bisect_right(starts, key)):
                        rows.append((key, name, int(directory[block][1]), int(directory[block][2])))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, (pa.string(), pa.string(), pa.int64(), pa.int64()))],
                                  names=["url_key", "name", "at", "size"])

    def read_blocks(batches):
        store, top = open_store(folder)
        lines, opened = {}, None
        for batch in batches:
            rows = []
            for key, name, at, size in zip(*(column.to_pylist() for column in batch.columns)):
                if opened != (name, at):
                    with store.open_input_file(f"{top}/{name}.blocks") as file:
                        file.seek(at)
                        block = zlib.decompress(file.read(size)).decode()
                    lines, opened = {}, (name, at)
                    for line in block.split("\n"):
                        lines.setdefault(line[:line.index("\t")], []).append(line.split("\t"))
                rows += [(k, None if page == "None" else int(page), file, int(offset), int(length))
                         for k, page, file, offset, length in lines.get(key, ())]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, CAPTURE.types)], schema=CAPTURE)

    wanted = keys.select("url_key").distinct().repartitionByRange("url_key").sortWithinPartitions("url_key")
    return (wanted.mapInArrow(blocks_of, "url_key string, name string, at long, size long")
            .repartition("name", "at").sortWithinPartitions("name", "at").mapInArrow(read_blocks, CAPTURES))


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """What the records of the given captures hold, read from their byte ranges; neighbours share a read."""
    def read(batches):
        store, top = open_store(folder)
        opened, file, held, base = None, None, b"", 0
        for batch in batches:
            names, offsets, lengths = (batch[c].to_pylist() for c in ("file", "offset", "length"))
            rows = []
            for k, (name, offset, length) in enumerate(zip(names, offsets, lengths)):
                if opened != name:
                    file, opened, held = store.open_input_file(f"{top}/{name}"), name, b""
                if not base <= offset <= offset + length <= base + len(held):
                    end = offset + length
                    while (k := k + 1) < len(names) and names[k] == name and offsets[k] == end and end - offset < READ_BYTES:
                        end += lengths[k]
                    file.seek(offset)
                    held, base = file.read(end - offset), offset
                rows.append(parse_record(held[offset - base:offset - base + length]))
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)],
                                  names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return (captures.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, index the captures, then look up every page's URL and read its records back."""
    folder = work_dir(spark, "archives")
    captures = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    index = write_index(captures, folder)
    return read_records(find_captures(captures, index, folder), folder)
