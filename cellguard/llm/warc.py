"""WARC archives as a table of chunks.

Writing cuts an oversized payload into segments: the first one stands in the
page's own record, the others in ``continuation`` records right after it, as the
WARC standard describes.  Reading streams the archives and returns one row for
each chunk, keyed by record and chunk number.  Every chunk carries the number of
payload bytes and the payload's SHA-1 up to and including it, so the last chunk
vouches for the whole payload.  Only the text of the row being written is ever whole
in memory; all else, reading included, goes chunk by chunk.

Archives are written and read by Spark's own text source, which passes bytes
through unchanged: the blank line that ends a WARC header and the one that ends
a record are its line separator.  They can therefore lie in any store that
Spark reaches.  Each archive is one gzip stream and is read by one task, in order.
"""

from __future__ import annotations

from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GAP = "\r\n\r\n"
CHUNK_BYTES = 1 << 20
# Rows handed to Spark at once hold about so many bytes.
BATCH_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_SCHEMA = (
    "record_id string, page_id long, record_type string, target_uri string, refers_to string, chunk_no int, "
    "data binary, payload_bytes long, payload_digest string, is_last boolean"
)


def record_id(page_id: object) -> str:
    """The record identifier of a page; the same page always gets the same one."""
    h = sha1(f"page:{page_id}".encode()).hexdigest()
    return f"<urn:uuid:{h[:8]}-{h[8:12]}-5{h[13:16]}-a{h[17:20]}-{h[20:32]}>"


def _one_line(value: str) -> str:
    return "".join(c if c >= " " else "%%%02X" % ord(c) for c in value)


def _header(kind: str, own_id: str, length: int, fields: dict[str, object]) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {own_id}", "WARC-Date: 1970-01-01T00:00:00Z"]
    lines += [f"{k}: {v}" for k, v in fields.items() if v is not None]
    return "\r\n".join([*lines, f"Content-Length: {length}"]).encode("utf-8", "surrogatepass")


def chunk_record(page_id: int | None, url: str | None, refers_to: int | None, size: int, digest: str, number: int, data: bytes, chunk_bytes: int) -> tuple[bytes, bytes]:
    """Header and block of the record for chunk ``number`` (from 0) of a payload; a blank line follows each.

    ``size`` and ``digest`` (SHA-1 in hexadecimal) are those of the whole payload.
    """
    own, last = record_id(page_id), max(0, size - 1) // chunk_bytes
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}{GAP}".encode()
    segment = {"WARC-Segment-Number": number + 1} if last and refers_to is None else {}
    if segment and number == last:
        segment["WARC-Segment-Total-Length"] = len(http) + size
    if number:
        return _header("continuation", record_id(f"{page_id}/{number + 1}"), len(data), {"WARC-Segment-Origin-ID": own} | segment), data
    fields = {
        "WARC-Target-URI": _one_line(url) if url else None,
        "X-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return _header("response", own, len(http) + len(data), fields | segment), http + data
    return _header("revisit", own, len(http), fields | {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to)}), http


def write_pages(pages: DataFrame, path: str, *, chunk_bytes: int = CHUNK_BYTES, dedupe_from: int = 0) -> None:
    """Write a WARC record for each row of ``pages`` (page_id, url, html) into a new folder.

    A NULL html is an empty payload.  Of pages with equal payloads of at least
    ``dedupe_from`` bytes, the one with the largest page_id keeps its payload and
    the others become revisit records that refer to it.  Rows without page_id
    always keep theirs, and so do repeated rows of that largest page_id.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("same"))
    copies = (
        rows.where(F.octet_length("payload") >= dedupe_from)
        .groupBy("same").agg(F.max("page_id").alias("first"), F.min("page_id").alias("least"))
        .where("least < first").select("same", "first")
    )
    refers = F.when(F.col("page_id") < F.col("first"), F.col("first"))
    data = F.col("payload").cast("binary")
    rows = rows.join(copies, "same", "left").select(
        "page_id", "url", refers.alias("refers_to"), data.alias("payload"), F.octet_length("payload").alias("size"), F.sha1(data).alias("digest")
    )
    # A revisit has one empty chunk.
    starts = F.sequence(F.lit(0), F.when(F.col("refers_to").isNull(), F.greatest(F.col("size") - 1, F.lit(0))).otherwise(0), F.lit(chunk_bytes))
    chunks = F.transform(starts, lambda at: F.when(F.col("refers_to").isNull(), F.substring("payload", at + 1, chunk_bytes)))
    rows = rows.select("page_id", "url", "refers_to", "size", "digest", F.posexplode(chunks).alias("number", "data"))

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[bytes] = []
        size = 0
        for batch in batches:
            for page_id, url, refers_to, *chunk in batch.itertuples(index=False):
                ids = [None if pd.isna(x) else int(x) for x in (page_id, refers_to)]
                for part in chunk_record(ids[0], url, ids[1], *chunk, chunk_bytes):
                    held.append(part)
                    size += len(part)
                    if size >= BATCH_BYTES:
                        yield pd.DataFrame({"value": held})
                        held, size = [], 0
        if held:
            yield pd.DataFrame({"value": held})

    rows.mapInPandas(lines, "value binary").select(F.col("value").cast("string")).write.text(path, compression="gzip", lineSep=GAP)


def _header_fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (x.decode("utf-8", "surrogatepass").partition(":") for x in lines[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def parse_chunks(lines: Iterator[bytes], chunk_bytes: int) -> Iterator[dict[str, object]]:
    """The chunks of an archive that comes line by line; lines keep their line feeds."""
    header: list[bytes] = []
    held = bytearray()
    left, in_http, fields, record = -1, False, {}, {}  # left: bytes of the block to come, -1 outside of blocks
    digest, size, number = sha1(), 0, 0
    for line in lines:
        if left < 0:
            if line.strip():
                header.append(line)
                continue
            if not header:
                continue
            fields, header = _header_fields(header), []
            left = int(fields["content-length"])
            if fields["warc-type"] != "continuation":
                page = fields.get("x-page-id")
                record = {
                    "record_id": fields["warc-record-id"], "page_id": int(page) if page else None, "record_type": fields["warc-type"],
                    "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
                }
                digest, size, number = sha1(), 0, 0
                in_http = fields.get("content-type", "").startswith("application/http")
            if left:
                continue
            line = b""
        data = line[:left]
        left -= len(data)
        if in_http:
            in_http, data = bool(data.strip()), b""
        held += data
        if not left or len(held) >= chunk_bytes:
            digest.update(held)
            size += len(held)
            ends = not left and ("warc-segment-number" not in fields or "warc-segment-total-length" in fields)
            so_far = {"payload_bytes": size, "payload_digest": b32encode(digest.digest()).decode(), "is_last": ends}
            yield record | {"chunk_no": number, "data": bytes(held)} | so_far
            number += 1
            held.clear()
        if not left:
            left = -1


def read_chunks(spark: SparkSession, path: str, *, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunks of all archives in a folder: see CHUNK_SCHEMA.

    ``refers_to`` is the record that a revisit record stands for; such a record
    has one empty chunk.  ``payload_bytes`` and ``payload_digest`` (base-32 SHA-1)
    cover the payload up to this chunk.
    """
    columns = [c.split()[0] for c in CHUNK_SCHEMA.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for chunk in parse_chunks((line + b"\n" for batch in batches for line in batch["value"]), chunk_bytes):
            held.append(chunk)
            size += len(chunk["data"]) + 200
            if size >= BATCH_BYTES:
                yield pd.DataFrame(held, columns=columns).astype({"page_id": "Int64"})
                held, size = [], 0
        if held:
            yield pd.DataFrame(held, columns=columns).astype({"page_id": "Int64"})

    lines = spark.read.text(path, lineSep="\n").select(F.col("value").cast("binary").alias("value"))
    return lines.mapInPandas(parse, CHUNK_SCHEMA)


def archived_pages(chunks: DataFrame) -> DataFrame:
    """One row for each record read back: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Size and digest are those of the full payload, which a revisit record takes
    from the record it refers to; ``refers_to`` is that record's page_id.
    """
    whole = chunks.where("is_last").drop("data", "chunk_no", "target_uri", "is_last").checkpoint()
    first = (
        whole.where("refers_to is null").groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.max(F.struct("page_id", "payload_bytes", "payload_digest")).alias("first"))
    )
    own = whole.where("refers_to is null").select("page_id", "payload_bytes", "payload_digest", "record_type", F.lit(None).cast("long").alias("refers_to"))
    # Only revisits are joined: all others would meet under NULL.
    again = whole.where("refers_to is not null").join(first, "refers_to", "left").select(
        whole["page_id"], "first.payload_bytes", "first.payload_digest", "record_type", F.col("first.page_id").alias("refers_to")
    )
    return own.union(again)
