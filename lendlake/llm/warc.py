"""Web archives: write WARC files with an index, then read chosen records by byte range.

Every record is a gzip member of its own. The index, a table saved beside the
archives, gives each record's file, offset, length, URL and payload digest. A
reader sorts the entries it wants and fetches neighbouring ones in one read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.common import saved, text_slices
from lendlake.session import run_folder

LAST_ID = (1 << 63) - 1
#: One read fetches at most so many bytes, and skips gaps up to the second size.
READ_BYTES, GAP_BYTES = 8 << 20, 64 << 10
INDEX_SCHEMA = "archive string, offset long, length long, url string, digest string, page_id long"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, digest string, payload_bytes long, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """One WARC record and its payload's digest; a revisit carries no payload."""
    digest = payload_digest(payload)
    revisit = refers_to is not None
    block = HTTP if revisit else HTTP + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": record_id(refers_to) if revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", digest


def parse_record(record: bytes) -> dict:
    """Fields of a record as its reader needs them, payload included."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    number = lambda name: int(fields[name]) if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number("Page-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("Refers-To-Page-ID"),
        "digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": number("Payload-Length"),
        "payload": None if revisit else block.partition(b"\r\n\r\n")[2],
    }


def write_archives(
    pages: DataFrame, folder: str | None = None, date: str = "2000-01-01T00:00:00Z", min_revisit_bytes: int = 0,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """Write every page as a WARC record and return the saved index.

    Among pages with equal payloads of at least ``min_revisit_bytes`` the one
    with the smallest id is written in full, the others as revisits of it. Rows
    that repeat both id and payload are each written like the first. A null html
    is an empty payload, a null url is left out, and null ids come last. Files
    are named afresh by each task attempt, and the index lists only those of
    attempts that succeeded. ``folder`` must be reachable by all executors.
    """
    folder = folder or run_folder(pages.sparkSession, "archives")
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("text"),
    ).withColumn("sha", F.sha2(F.col("text").cast("binary"), 256))
    first = (
        rows.where(F.octet_length("text") >= min_revisit_bytes)
        .groupBy("sha").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    )
    # Saved, so that the join can split a payload that many pages share.
    marked = rows.join(saved(first.select("sha", "first_id"), "shared-payloads"), "sha", "left").select(
        "page_id", "url", "text", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for part in text_slices(batches):
                index = []
                for page in part.to_pylist():
                    record, digest = make_record(page["page_id"], page["url"], page["text"].encode(), page["refers_to"], date)
                    member = gzip.compress(record, 3, mtime=0)
                    out.write(member)
                    index.append((f"{folder}/{name}", at, len(member), page["url"], digest, page["page_id"]))
                    at += len(member)
                columns = [pa.array(c, t) for c, t in zip(zip(*index), (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["archive", "offset", "length", "url", "digest", "page_id"])

    return saved(marked.mapInArrow(run, INDEX_SCHEMA), "archive-index")


def byte_ranges(entries: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Runs of sorted (archive, offset, length) entries that one read can fetch."""
    held: list[tuple[str, int, int]] = []
    for entry in entries:
        if held and (
            entry[0] != held[-1][0]
            or entry[1] - (held[-1][1] + held[-1][2]) > GAP_BYTES
            or entry[1] + entry[2] - held[0][1] > READ_BYTES
        ):
            yield held
            held = []
        held.append(entry)
    if held:
        yield held


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, read from their archives and checked against their digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
        ])
        for batch in batches:
            entries = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            for run_of in byte_ranges(entries):
                store, path = fs.FileSystem.from_uri(run_of[0][0])
                begin, end = run_of[0][1], run_of[-1][1] + run_of[-1][2]
                with store.open_input_file(path) as file:
                    data = file.read_at(end - begin, begin)
                records = [parse_record(gzip.decompress(data[o - begin : o - begin + n])) for _, o, n in run_of]
                for record in records:
                    if record["payload"] is not None and payload_digest(record["payload"]) != record["digest"]:
                        raise ValueError(f"damaged record of page {record['page_id']} in {path}")
                yield pa.RecordBatch.from_pylist(records, shape)

    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = index.select("archive", "offset", "length").repartitionByRange(parts, "archive", "offset")
    return chosen.sortWithinPartitions("archive", "offset").mapInArrow(run, RECORD_SCHEMA)
