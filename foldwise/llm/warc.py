"""Write pages as compressed WARC archives, and read such archives in parallel byte ranges."""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

MAGIC = b"\x1f\x8b\x08"
PIECE = 1 << 20


def record(page_id: str, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: str | None) -> bytes:
    """One gzip member holding a response, or a revisit that names the response with the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block = http + (payload or b"")
    kind = "response" if refers_to is None else "revisit"
    head = [f"WARC/1.1\r\nWARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + deflate.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Write one record per page into archives under a new shared folder, and return them: path, bytes.

    pages has page_id, url and html (null: empty). Of equal payloads of at least least_bytes, the page with the
    largest id is stored and the others refer to it. Tasks name their archives anew, so that what a lost or
    repeated task left behind is not in the returned list. folder is any address pyarrow.fs understands.
    Pages without id are stored, with an empty id in their record. So are all pages that share the largest id of a
    payload. An empty table gives empty archives.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", body.alias("payload"), F.sha1(body).alias("digest"))
    kept = (pages.select("page_id", F.sha1(body).alias("same"), F.octet_length(body).alias("n"))
            .where(F.col("n") >= least_bytes).groupBy("same").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    # Ids go through Python as text: a column of numbers with nulls would lose digits there.
    rows = rows.join(kept, F.col("digest") == F.col("same"), "left").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "url", F.when(F.coalesce(F.col("stored") == F.col("page_id"), F.lit(True)), F.col("payload"))
        .alias("payload"), F.octet_length("payload").alias("n_bytes"), "digest",
        F.when(F.col("stored") != F.col("page_id"), F.col("stored").cast("string")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(f"{folder}/archives")
        store.create_dir(root, recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page, url, payload, n, digest, other in batch.itertuples(index=False, name=None):
                    size += out.write(record(page, url, payload, int(n), digest, other))
        yield pd.DataFrame({"path": [f"{folder}/archives/{name}"], "bytes": [size]})

    rows.mapInPandas(write, "path string, bytes long").write.parquet(f"{folder}/list")
    return pages.sparkSession.read.parquet(f"{folder}/list")


def members(source, start: int, end: int) -> Iterator[bytes]:
    """The records whose gzip member starts in a byte range, found without an index.

    Bytes that look like a member's start are tried: only those that decode to a WARC header count.
    """
    source.seek(start)
    data, at, whole = b"", start, False  # data holds the file from offset `at`
    while True:
        found = data.find(MAGIC)
        if found < 0:
            keep = min(len(data), len(MAGIC) - 1)
            at, data = at + len(data) - keep, data[len(data) - keep:]
            if at >= end or whole:
                return
            more = source.read(PIECE)
            data, whole = data + more, not more
            continue
        at, data = at + found, data[found:]
        if at >= end:
            return
        inflate, parts, piece, used = zlib.decompressobj(31), [], data, [data]
        try:
            while not inflate.eof:
                parts.append(inflate.decompress(piece))
                if len(parts) == 1 and not parts[0].startswith(b"WARC/"[:len(parts[0])]):
                    raise zlib.error("no WARC header")
                if not inflate.eof:
                    piece = source.read(PIECE)
                    used.append(piece)
                    if not piece:
                        raise zlib.error("cut short")
        except zlib.error:
            at, data = at + 1, b"".join(used)[1:]
            continue
        at += sum(map(len, used)) - len(inflate.unused_data)
        data = inflate.unused_data
        if (content := b"".join(parts)).startswith(b"WARC/"):
            yield content


def read_archives(spark: SparkSession, archives: DataFrame, range_bytes: int = 32 << 20) -> DataFrame:
    """Read archives (path, bytes) in byte ranges: one row per record, with record_id, type, digest, refers_to,
    url, payload and payload_bytes (of the full payload, which a revisit lacks). Empty archives give no rows."""
    ranges = archives.select("path", F.explode(F.expr(f"sequence(0L, bytes, {range_bytes}L)")).alias("start"))
    parts = max(1, archives.selectExpr(f"sum(bytes div {range_bytes} + 1)").first()[0] or 1)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in batch.itertuples(index=False, name=None):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    rows, held = [], 0
                    for content in members(source, start, start + range_bytes):
                        rows.append(parsed(content))
                        held += len(content)
                        if held > 8 * PIECE:
                            yield pd.DataFrame(rows, columns=COLUMNS)
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=COLUMNS)

    return ranges.repartition(parts, "path", "start").mapInPandas(read, ", ".join(map(" ".join, zip(COLUMNS, TYPES))))


COLUMNS = ["record_id", "type", "digest", "refers_to", "url", "payload", "payload_bytes"]
TYPES = ["string", "string", "string", "string", "string", "binary", "long"]


def parsed(content: bytes) -> tuple:
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = re.search(rb"(?i)\nContent-Length: *(\d+)", http)
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return (bare("WARC-Record-ID"), fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            bare("WARC-Refers-To"), fields.get("WARC-Target-URI"), payload, int(size[1]) if size else len(payload))
