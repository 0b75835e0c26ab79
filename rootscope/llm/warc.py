"""Web archives: a writer of WARC files with revisit records, and a reader that splits large files.

Each record is a gzip member of its own. The reader cuts archives into byte ranges; a task looks for
the marks of a gzip member in its range, checks that a WARC record begins there, and reads every
record that starts inside the range, also past its end.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootscope.session import cut_lineage, scratch_path

MAGIC = b"\x1f\x8b\x08"
BLOCK_BYTES = 1 << 20
PIECE_BYTES = 1 << 14
RANGE_BYTES = 64 << 20
#: Beyond this many ranges, a reading task takes several.
MAX_TASKS = 100_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One compressed record; with refers_to it repeats that page's payload and leaves it out."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return gzip.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write pages (page_id, url, html) as archives into folder, and return their (path, size).

    A null html is an empty payload. Of pages with equal payloads of at least min_revisit_bytes, the
    one with the largest page_id is stored as response and the others as revisits that refer to it;
    rows that repeat this page_id are responses too. A page without an id is never referred to. Every
    attempt of a task writes files of its own, and only those of finished tasks are returned.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    repeated = (pages.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = pages.join(repeated, "digest", "left").select(
        F.col("page_id").cast("string"), "url", "payload",
        F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id").cast("string")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = _open_folder(folder)
        system.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        size = 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    record = build_record(row.page_id or "", row.url, bytes(row.payload), row.refers_to)
                    out.write(record)
                    size += len(record)
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "size": [size]})

    return cut_lineage(rows.mapInPandas(write, "path string, size long"))


class Archive:
    """Random access to the records of one archive file, which is read in blocks that overlap little."""

    def __init__(self, file, size: int):
        self.file, self.size = file, size
        self.held_at, self.held = 0, b""

    def block(self, at: int, length: int = BLOCK_BYTES) -> bytes:
        """Up to length bytes from at on; as long as they lie in the last block that was read, nothing is read."""
        length = max(0, min(length, self.size - at))
        inside = at - self.held_at
        if inside < 0 or inside + length > len(self.held):
            self.file.seek(at)
            self.held_at, self.held, inside = at, self.file.read(min(BLOCK_BYTES, self.size - at)) if length else b"", 0
        return self.held[inside:inside + length]

    def piece(self, at: int) -> bytes:
        """Some bytes from at on, of the last block that was read if it holds them."""
        left = self.held_at + len(self.held) - at
        return self.block(at, min(PIECE_BYTES, left) if 0 < left <= len(self.held) else PIECE_BYTES)

    def is_record(self, at: int) -> bool:
        """Whether a gzip member starts at this place and its text starts as a record."""
        data = self.block(at, 4096)
        try:
            return data.startswith(MAGIC) and zlib.decompressobj(31).decompress(data, 64).startswith(b"WARC/")
        except zlib.error:
            return False

    def member(self, at: int) -> tuple[bytes, int] | None:
        """The text of the member at this place, and where it ends; None if it is damaged or cut off."""
        decoder, parts = zlib.decompressobj(31), []
        while not decoder.eof:
            data = self.piece(at)
            try:
                parts.append(decoder.decompress(data))
            except zlib.error:
                return None
            if not data:
                return None
            at += len(data)
        return b"".join(parts), at - len(decoder.unused_data)

    def next_record(self, at: int, end: int) -> int | None:
        """The first record that starts at or after at and before end."""
        while at < end:
            data = self.piece(at)
            found = data.find(MAGIC)
            while 0 <= found < end - at:
                if self.is_record(at + found):
                    return at + found
                found = data.find(MAGIC, found + 1)
            at += max(1, len(data) - len(MAGIC) + 1)
        return None

    def records(self, start: int, end: int) -> Iterator[tuple[int, bytes]]:
        """Place and text of every record that starts from start to before end."""
        at = self.next_record(start, end)
        while at is not None and at < end:
            found = self.member(at)
            if found is None:
                at = self.next_record(at + 1, end)
                continue
            text, after = found
            yield at, text
            at = after if after >= end or self.is_record(after) else self.next_record(after, end)


def parse_record(text: bytes) -> dict:
    """Type, ids, address, payload and the payload's size and digest."""
    head, _, block = text.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    block = block[:int(fields.get("content-length", len(block)))]
    is_http = fields.get("content-type", "").startswith("application/http")
    http, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    revisit = fields.get("warc-type") == "revisit"
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http) if revisit else None
    return {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "payload": None if revisit else payload,
            "payload_bytes": int(length[1]) if length else 0 if revisit else len(payload),
            "payload_digest": (fields.get("warc-payload-digest", "").removeprefix("sha1:") or None) if revisit
            else payload_digest(payload)}


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of archive files (path, size), whatever ranges they are cut into.

    Columns: path, position, record_type, record_id, target_uri, refers_to, payload (null for
    revisits), payload_bytes and payload_digest (for revisits as their headers state them). Bytes that
    belong to no record, and records that are damaged or cut off, are passed over; an empty file has no records. Records inside a payload are not
    read, unless the archive holds them without compression and a range begins before them.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, size, start in zip(batch["path"], batch["size"], batch["start"]):
                system, name = _open_folder(path)
                with system.open_input_file(name) as file:
                    rows, held = [], 0
                    for position, text in Archive(file, size).records(start, min(start + range_bytes, size)):
                        rows.append({"path": path, "position": position, **parse_record(text)})
                        held += len(text)
                        if held > 8 * BLOCK_BYTES:
                            yield pd.DataFrame(rows)
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows)

    ranges = files.where("size > 0").select(
        "path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long")))
        .alias("start"))
    # A stated number of tasks: ranges are a few bytes each, which adaptive execution would put into one task.
    return ranges.repartition(max(1, min(ranges.count(), MAX_TASKS))).mapInPandas(
        read, "path string, position long, record_type string, record_id string, target_uri string, "
              "refers_to string, payload binary, payload_bytes long, payload_digest string")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, and list the records that the archives then hold."""
    files = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), scratch_path(spark, "archives"))
    page_id = [F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long") for c in ("record_id", "refers_to")]
    return read_archives(files).select(page_id[0].alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                       page_id[1].alias("refers_to"), "target_uri")
