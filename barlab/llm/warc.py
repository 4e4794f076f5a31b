"""Web archives (WARC 1.1): writing them from a table of pages and reading
them as a table of chunks.

A payload is never needed in one piece on either side.  Pages are written from
rows of at most ``CHUNK_BYTES`` of payload, and read back as rows of a record's
identifier, a chunk's number and its bytes, with the payload's size and digest
up to there; a record's last chunk therefore carries those of the whole.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.functions.shipping import ship_with_tasks
from barlab.llm.common import read_table, shared_path, stored

ship_with_tasks(__name__)

CHUNK_BYTES = 1 << 16
# Rows sent on together hold about this much payload.
TOGETHER_BYTES = 8 << 20
# Revisits are broadcast up to this many, about 200 MB.
MOST_BROADCAST = 1_000_000
RECORD_ID = "urn:barlab:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_SCHEMA = "record_id string, record_type string, refers_to string, target string, chunk long, data binary, last boolean, payload_bytes long, payload_digest string"


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` (null html is empty), ``size``,
    ``sha1`` and ``refers_to``.

    Of equal payloads of at least ``min_bytes``, all but the one with the
    smallest id refer to that one.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"size": F.length("payload").cast("long"), "sha1": F.sha1("payload")})
    digests = stored(rows.select("page_id", "size", "sha1").filter(F.col("page_id").isNotNull() & (F.col("size") >= min_bytes)))
    shared = digests.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    later = stored(digests.join(shared, "sha1").filter("page_id > refers_to").select("page_id", "sha1", "refers_to").distinct())
    return rows.join(F.broadcast(later) if later.count() <= MOST_BROADCAST else later, ["page_id", "sha1"], "left")


def record_head(page_id: int, url: str | None, size: int, sha1: str, refers_to: int | None, date: str) -> bytes:
    """Everything of a record before its payload.  A revisit repeats the HTTP
    head alone."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    target = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode("utf-8", "surrogatepass")) for c in url or "")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{RECORD_ID}{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}" if target else "",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        f"WARC-Refers-To: <{RECORD_ID}{refers_to}>" if revisit else "",
        f"WARC-Profile: {REVISIT_PROFILE}" if revisit else "",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else size)}",
    ]
    return ("\r\n".join(filter(None, lines)) + "\r\n\r\n" + http).encode("utf-8")


def write_archives(records: DataFrame, path: str) -> DataFrame:
    """Write one archive per partition of ``records`` (see ``with_revisits``)
    below ``path``, a folder that all executors share, and return the table of
    ``file`` and ``records``.  A task that runs again writes another file, and
    only files of completed tasks are listed."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    stored_bytes = F.when(F.col("refers_to").isNull(), F.col("size")).otherwise(0)
    last = F.greatest(F.ceil(stored_bytes / CHUNK_BYTES) - 1, F.lit(0)).cast("int")
    chunks = records.select("*", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("chunk"))
    data = F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("chunk") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES))).otherwise(F.lit(b""))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, written, file = None, 0, f"{path}/{uuid.uuid4().hex}.warc"
        for batch in batches:
            if out is None:
                store, place = fs.FileSystem.from_uri(file)
                store.create_dir(place.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(place)
            for page_id, url, size, sha1, refers_to, chunk, end, part in zip(*(batch[c].astype(object).where(batch[c].notna(), None) for c in batch.columns)):
                if chunk == 0:
                    out.write(record_head(page_id, url, size, sha1, None if refers_to is None else int(refers_to), date))
                    written += 1
                out.write(part)
                if chunk == end:
                    out.write(b"\r\n\r\n")
        if out is not None:
            out.close()
            yield pd.DataFrame({"file": [file], "records": [written]})

    return stored(chunks.select("page_id", "url", "size", "sha1", "refers_to", "chunk", "last", data.alias("data")).mapInPandas(write, "file string, records long"))


def read_head(stream: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    head = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        head[name.lower()] = value.strip()
    return head


def record_chunks(stream: io.BufferedReader) -> Iterator[tuple]:
    """Rows of ``CHUNK_SCHEMA`` for every record of an archive."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:80]!r}")
        head = read_head(stream)
        left, size = int(head["content-length"]), None
        if head.get("content-type", "").startswith("application/http"):
            http = io.BytesIO()
            while line := stream.readline():
                http.write(line)
                if not line.strip():
                    break
            left -= http.tell()
            http.seek(0)
            size = read_head(http).get("content-length")
        fixed = head["warc-record-id"].strip("<>"), head["warc-type"], head.get("warc-refers-to", "").strip("<>") or None, head.get("warc-target-uri")
        if head["warc-type"] == "revisit":
            stream.read(left)
            yield *fixed, 0, b"", True, int(size or 0), head.get("warc-payload-digest", "").rpartition(":")[2]
            continue
        digest, done, chunk = hashlib.sha1(), 0, 0
        while left or not chunk:
            data = stream.read(min(left, CHUNK_BYTES))
            if left and not data:
                raise ValueError(f"{fixed[0]} is cut short")
            digest.update(data)
            done, left = done + len(data), left - len(data)
            yield *fixed, chunk, data, not left, done, base64.b32encode(digest.digest()).decode()
            chunk += 1


def read_archives(files: DataFrame) -> DataFrame:
    """The chunk table of the archives named in ``files.file``.

    ``payload_bytes`` and ``payload_digest`` (bare base32 SHA-1) cover the
    payload up to and including the chunk.  A revisit has one chunk without
    data, with the size and digest of the payload that it stands for.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in CHUNK_SCHEMA.split(", ")]
        for file in (f for batch in batches for f in batch["file"]):
            store, place = fs.FileSystem.from_uri(file)
            rows, held = [], 0
            with io.BufferedReader(store.open_input_stream(place), 1 << 20) as stream:
                for row in record_chunks(stream):
                    rows.append(row)
                    held += len(row[5]) + 500
                    if held > TOGETHER_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    return files.select("file").repartition(max(1, files.count())).mapInPandas(read, CHUNK_SCHEMA)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all of the folder's pages and describe each from its archive.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    (``response`` or ``revisit``) and ``refers_to``.  The archives stay in the
    session's shared checkpoint folder.  Rows without a page id or repeating
    one are records like any others.
    """
    archives = write_archives(with_revisits(read_table(spark, folder, "pages")), shared_path(spark, "archives"))
    number = lambda column: F.expr(f"try_cast(substring({column}, {len(RECORD_ID) + 1}) AS bigint)")
    return read_archives(archives).filter("last").select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
