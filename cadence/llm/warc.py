"""WARC archives of web pages: a deduplicating writer and a splittable reader.

The writer stores each page as one gzip member.  Of pages with equal payloads the
one with the smallest id is stored whole (``response``); the others refer to it
(``revisit``).  The reader cuts archives into byte ranges of equal length: a task
looks for gzip magic in its range, decodes the start of each candidate to see
whether a WARC header is there, and reads every record that begins in its range,
wherever it ends.

A null page counts as an empty payload; null page ids rank last.  Rows repeated
with one id and payload are told apart by their place in the table, so exactly
one is stored whole.  Pages are read twice, so they must come from stored files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import filesystem, read_table, stored, work_folder

RANGE_BYTES = 8 << 20
_MAGIC = b"\x1f\x8b\x08"
_STEP = 1 << 20
_ENTITY = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_DATE = "1970-01-01T00:00:00Z"
_HEADER = re.compile(rb"WARC/1\.[01]\r\n")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame, folder: str) -> DataFrame:
    """``(record, page_id, url, html, first_id, first_record)`` for every page.

    ``record`` numbers the rows; ``first_record`` is that of the page that holds
    the payload.  The numbers depend on how Spark splits the files when it reads them,
    so the numbered rows are stored and read from there.  Groups are found on digests alone and stored, so that the join
    back to the pages can split a payload that very many pages share.
    """
    rows = stored(pages.select(
        F.monotonically_increasing_id().alias("record"), "page_id", "url",
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("digest", F.unhex(F.sha1("html"))), f"{folder}/rows")
    order = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "record")
    firsts = stored(
        rows.groupBy("digest").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", F.col("first.page_id").alias("first_id"), F.col("first.record").alias("first_record")),
        f"{folder}/repeated",
    )
    return rows.join(firsts, "digest", "left").drop("digest")


def _record(row: dict, level: int) -> bytes:
    payload = row["html"].encode("utf-8", "surrogatepass")
    revisit = row["first_record"] is not None and row["first_record"] != row["record"]
    name = "<urn:page:{}:{}>".format
    page = "" if row["page_id"] is None else row["page_id"]
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {name(page, row['record'])}",
        f"WARC-Date: {_DATE}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"Payload-Length: {len(payload)}",
        "Content-Type: application/http;msgtype=response",
    ]
    if row["url"]:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"]))
    if revisit:
        first = "" if row["first_id"] is None else row["first_id"]
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: {name(first, row['first_record'])}")
    block = _ENTITY if revisit else _ENTITY + payload
    head.append(f"Content-Length: {len(block)}")
    pack = zlib.compressobj(level, zlib.DEFLATED, 31)
    text = "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n"
    return pack.compress(text + block + b"\r\n\r\n") + pack.flush()


def write_archives(marked: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """One archive per task under ``folder``; the stored list ``(path, bytes)``.

    An archive is part of the result only if the list names it, so what a lost
    attempt leaves behind is never read.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, sink, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                data = b"".join(_record(r, level) for r in batch.slice(at, 200).to_pylist())
                if sink is None:
                    files, inner = filesystem(path)
                    files.create_dir(inner.rpartition("/")[0], recursive=True)
                    sink = files.open_output_stream(inner, compression=None)
                sink.write(data)
                size += len(data)
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    return stored(marked.mapInArrow(write, "path string, bytes long"), f"{folder}/list")


def _inflate(source, at: int, end: int, most: int | None = None) -> tuple[bytes, int] | None:
    """The gzip member at ``at`` (its first ``most`` bytes) and its end, if there is one."""
    unpack, parts, size = zlib.decompressobj(31), [], 0
    step = 4096
    while at < end:
        data = source.read_at(min(step, end - at), at)
        try:
            parts.append(unpack.decompress(data, 0 if most is None else most - size))
        except zlib.error:
            return None
        at, size, step = at + len(data), size + len(parts[-1]), _STEP
        if unpack.eof:
            return b"".join(parts), at - len(unpack.unused_data)
        if most is not None and size >= most:
            return b"".join(parts), at
    return (b"".join(parts), end) if most is not None and size else None


def records_from(source, start: int, stop: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record that begins in ``[start, stop)``."""
    at = start
    while at < stop:
        # The magic may begin on the last byte of a step, so steps overlap by two.
        data = source.read_at(min(_STEP, stop - at) + 2, at)
        found = data.find(_MAGIC)
        if found < 0:
            at += max(1, len(data) - 2)
            continue
        at += found
        if at >= stop:
            return
        begin = _inflate(source, at, end, 16)
        whole = _inflate(source, at, end) if begin and _HEADER.match(begin[0]) else None
        if whole is None:
            at += 1
            continue
        head, _, rest = whole[0].partition(b"\r\n\r\n")
        lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
        fields = dict(x.split(": ", 1) for x in lines)
        yield fields, rest[: int(fields["Content-Length"])]
        at = whole[1]


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record: page, payload facts, type and the page it refers to.

    ``intact`` tells whether the stored payload has the digest its header gives;
    a revisit has no payload of its own and counts as intact.
    """
    ranges = archives.select(
        "path", "bytes",
        F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(range_bytes))).alias("start"),
    ).where("bytes > 0")
    kind = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
            "refers_to long, url string, intact boolean")

    def page(uri: str | None) -> int | None:
        # Other writers name records in their own ways, which hold no page id.
        found = re.match(r"<urn:page:(-?\d+):", uri or "")
        return int(found[1]) if found else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                files, inner = filesystem(part["path"])
                rows = []
                with files.open_input_file(inner) as source:
                    stop = min(part["start"] + range_bytes, part["bytes"])
                    for fields, block in records_from(source, part["start"], stop, part["bytes"]):
                        revisit = fields["WARC-Type"] == "revisit"
                        http = fields.get("Content-Type", "").startswith("application/http")
                        payload = block.partition(b"\r\n\r\n")[2] if http else block
                        digest = fields.get("WARC-Payload-Digest", "sha1:" + payload_digest(payload)).removeprefix("sha1:")
                        length = fields.get("Payload-Length", None if revisit else len(payload))
                        rows.append((
                            page(fields["WARC-Record-ID"]), None if length is None else int(length), digest,
                            fields["WARC-Type"], page(fields.get("WARC-Refers-To")),
                            fields.get("WARC-Target-URI"), revisit or payload_digest(payload) == digest,
                        ))
                names = [x.split()[0] for x in kind.split(", ")]
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.bool_()]
                columns = list(zip(*rows)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], names
                )

    tasks = max(1, archives.sparkSession.sparkContext.defaultParallelism * 4)
    return ranges.repartition(tasks).mapInArrow(read, kind)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and reads the archives back."""
    folder = work_folder(spark, "warc")
    marked = mark_revisits(read_table(spark, source_dir, "pages"), folder)
    return read_archives(write_archives(marked, f"{folder}/archives"))
