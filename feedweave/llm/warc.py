"""WARC archives with a two-level capture index.

Pages are written as WARC records, each a gzip member of its own. The index
sorts their URL keys (host names reversed, so that a domain stands together) and
packs them in compressed blocks. Each index file ends with a sparse directory: the
first key of every block. A look-up searches the directory by bisection, reads
only the blocks that can hold the key, and then only the records found there.

Files are written and read in ranges through pyarrow's file systems, under a folder that
all executors share. A task writes a new file and names it in its rows, so files
of tasks that were lost or repeated are never read.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import uuid
import zlib
from datetime import datetime, timezone
from functools import lru_cache
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.llm import small

#: Shorter payloads are always stored.
LEAST_REVISIT = 100
ARCHIVE_BYTES = 1 << 30
BLOCK_KEYS = 1000
_PAGE = "urn:page:"
CAPTURES = "key string, file string, offset long, length long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: str | Column) -> Column:
    """`com,example,www)/path?query`: the URL without scheme and fragment, sorted by domain; '' for null."""
    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^(?:.*?://)?([^/?#]*)([^#]*)", i), F.lit(""))
    return F.concat(F.array_join(F.reverse(F.split(F.lower(part(1)), r"\.")), ","), F.lit(")"), part(2))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _record(page: dict, date: str) -> bytes:
    """One WARC record. The block has the HTTP header, and the payload unless another record has it."""
    payload = (page["html"] or "").encode("utf-8", "surrogatepass")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["revisit"]
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_PAGE}{_text(page['page_id'])}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        head["WARC-Refers-To"] = f"<{_PAGE}{_text(page['first_id'])}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    else:
        block += payload
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _text(number) -> str:
    return "" if pd.isna(number) else str(int(number))


def _number(urn: str | None) -> int | None:
    text = (urn or "").removeprefix(f"<{_PAGE}").removesuffix(">")
    return int(text) if text else None


def parse_record(data: bytes) -> dict:
    """The fields of one record and its payload, which is None for a revisit. The digest of a payload is verified."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    stored = fields["WARC-Type"] == "response"
    if stored and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": _number(fields["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest,
        "record_type": fields["WARC-Type"], "refers_to": _number(fields.get("WARC-Refers-To")),
        "payload": payload if stored else None,
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write `pages` (page_id, url, html) as archives; returns (key, file, offset, length) of every record.

    Of equal payloads of at least 100 bytes, the page with the smallest page_id
    is stored and the others revisit it. Rows that repeat that page_id are stored
    again; a page without an id revisits one that has an id. A null html is an empty payload.
    """
    spark = pages.sparkSession
    workspace.ship_library(spark)
    digest = F.sha2(F.coalesce("html", F.lit("")), 256)
    long = F.coalesce(F.octet_length("html"), F.lit(0)) >= LEAST_REVISIT
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", url_key("url").alias("key"))
    shared = pages.where(long).groupBy(digest.alias("digest")).agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    known = pages.withColumn("digest", digest).join(small.sized(shared, "shared-payloads"), "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        files, root = _open(folder)
        files.create_dir(root)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for page in batch.to_dict("records"):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                data = gzip.compress(_record(page, date), 6, mtime=0)
                out.write(data)
                rows.append((page["key"], name, offset, len(data)))
                offset += len(data)
            yield pd.DataFrame(rows, columns=["key", "file", "offset", "length"])
        if out:
            out.close()

    # As text, ids beside missing ones keep all their digits in pandas.
    ids = [F.col(c).cast("string").alias(c) for c in ("page_id", "first_id")]
    rows = known.select(*ids, "url", "html", "key", revisit.alias("revisit"))
    return workspace.materialize(rows.mapInPandas(write, CAPTURES), spark, "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the sorted capture index; returns (file, first_key, last_key) of each index file."""
    def write(batches):
        files, root = _open(folder)
        files.create_dir(root)
        name, directory, lines, offset, last = f"{uuid.uuid4().hex}.cdx", [], [], 0, None
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            def flush():
                nonlocal offset
                block = zlib.compress(json.dumps(lines).encode())
                directory.append((lines[0][0], offset, len(block)))
                out.write(block)
                offset += len(block)
                lines.clear()
            for batch in batches:
                for row in batch.itertuples(index=False):
                    lines.append([row.key, row.file, row.offset, row.length])
                    last = row.key
                    if len(lines) == BLOCK_KEYS:
                        flush()
            if lines:
                flush()
            packed = zlib.compress(json.dumps(directory).encode())
            out.write(packed + len(packed).to_bytes(8, "little"))
        if directory:
            yield pd.DataFrame({"file": [name], "first_key": [directory[0][0]], "last_key": [last]})

    order = ["key", "file", "offset"]
    written = captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        write, "file string, first_key string, last_key string")
    return workspace.materialize(written, captures.sparkSession, "capture-index")


@lru_cache(maxsize=16)
def _directory(path: str) -> list[list]:
    """[first key, offset, length] of each block of an index file."""
    files, name = _open(path)
    with files.open_input_file(name) as f:
        size = f.size()
        packed = int.from_bytes(f.read_at(8, size - 8), "little")
        return json.loads(zlib.decompress(f.read_at(packed, size - 8 - packed)))


def blocks_of(directory: list[list], key: str) -> list[list]:
    """The blocks that can hold `key`, by bisection over their first keys."""
    first = max(0, bisect.bisect_left(directory, key, key=lambda b: b[0]) - 1)
    return directory[first : bisect.bisect_right(directory, key, key=lambda b: b[0])]


def look_up(keys: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """(key, file, offset, length) of every capture of the distinct `keys` (key)."""
    # One short row for each index file, of which a task writes one.
    shards = sorted((r["first_key"], r["last_key"], r["file"]) for r in index.collect())
    shared = keys.sparkSession.sparkContext.broadcast(shards)

    def find(batches):
        shards, lasts = shared.value, sorted(s[1] for s in shared.value)
        for batch in batches:
            rows = []
            for key in batch["key"]:
                for first, _, file in shards[bisect.bisect_left(lasts, key):]:
                    if first > key:
                        break
                    rows += [(key, file, offset, size) for _, offset, size in blocks_of(_directory(f"{folder}/{file}"), key)]
            yield pd.DataFrame(rows, columns=["key", "file", "offset", "length"])

    def read(batches):
        held, lines = None, []
        for batch in batches:
            rows = []
            for key, file, offset, size in batch.itertuples(index=False):
                if held != (file, offset):
                    files, name = _open(f"{folder}/{file}")
                    with files.open_input_file(name) as f:
                        held, lines = (file, offset), json.loads(zlib.decompress(f.read_at(size, offset)))
                a, b = (side(lines, key, key=lambda x: x[0]) for side in (bisect.bisect_left, bisect.bisect_right))
                rows += lines[a:b]
            yield pd.DataFrame(rows, columns=["key", "file", "offset", "length"])

    order = ["file", "offset", "key"]
    places = keys.repartitionByRange("key").sortWithinPartitions("key").mapInPandas(find, CAPTURES)
    return places.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(read, CAPTURES)


def read_records(captures: DataFrame, folder: str, payload: bool = False) -> DataFrame:
    """The records at the given places (file, offset, length), read in ranges in the order of the archives."""
    schema = RECORDS + (", payload binary" if payload else "")
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches):
        opened, source = None, None
        for batch in batches:
            rows = []
            for file, offset, size in batch.itertuples(index=False):
                if file != opened:
                    files, name = _open(f"{folder}/{file}")
                    opened, source = file, files.open_input_file(name)
                rows.append(parse_record(gzip.decompress(source.read_at(size, offset))))
            frame = pd.DataFrame(rows, columns=names, dtype=object)
            yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    order = ["file", "offset"]
    return captures.select("file", "offset", "length").repartitionByRange(*order).sortWithinPartitions(
        *order).mapInPandas(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then find each URL's captures in the index and read their records back."""
    folder = workspace.run_folder(spark, "warc")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    index = write_index(write_archives(pages, folder), folder)
    keys = pages.select(url_key("url").alias("key")).distinct()
    return read_records(look_up(keys, index, folder), folder)
