"""Web archives (WARC) with an index, read back by ranges of bytes.

Writing stores each page once: equal payloads get one response record, the others revisit it. The
index has the file, offset, length, address and digest of every record. A reader picks rows of the
index, sorts them by place, and fetches neighbouring records with one read.

Archives are gzip files with one member per record, so that any record can be read alone. They
lie in a folder that all executors share.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm.storage import stored
from tallyhall.session import new_run_dir
from tallyhall.sources.tables import read_table

#: A file is closed once it is this long. One read fetches at most as much, beyond single records.
FILE_BYTES = 256 << 20
READ_BYTES = 8 << 20
#: Bytes of archives that one task reads back.
TASK_BYTES = 32 << 20
#: Unwanted bytes between two records that a read may fetch to save another read.
GAP_BYTES = 64 << 10
#: The standard's name for revisits of an identical payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, file string, offset long, length long, payload_digest string"
RECORD = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload string"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(
    page_id: int | None, url: str, digest: str, refers_to: int | None, payload: bytes
) -> bytes:
    """One WARC record as a gzip member. A revisit has the page's HTTP head but no payload."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    block = http.encode() + (payload if refers_to is None else b"")
    kind = "response" if refers_to is None else "revisit"
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {' '.join(url.split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append(f"WARC-Profile: {SAME_PAYLOAD}")
    packer = zlib.compressobj(1, wbits=31)
    data = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return packer.compress(data) + packer.flush()


def parse_record(member: bytes) -> tuple:
    """The fields of ``RECORD`` from one gzip member."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x[16:]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and payload_digest(payload) != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} doesn't match its digest")
    page_id, refers_to = (
        int(v.removeprefix("<urn:page:").rstrip(">")) if v and v != "<urn:page:None>" else None
        for v in (fields["WARC-Record-ID"], fields.get("WARC-Refers-To"))
    )
    text = payload.decode() if kind == "response" else None
    return page_id, fields["WARC-Target-URI"], kind, refers_to, size, digest, text


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a record below ``folder``; return the
    stored index.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the largest page_id is the
    response and the others revisit it. A null html is an empty payload and a null url an empty
    address. Repeated rows stay records of their own; those with the response's id are responses
    too, and so is a row without a page_id. Each attempt of a task writes files of its own, and only files of finished tasks are in the index, so lost
    executors and repeated tasks do no harm.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    keyed = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
        html.alias("html"),
        F.unhex(F.sha1(html)).alias("sha"),
    )
    # Counting by digest keeps one row per task for each payload, however many copies there are.
    copies = (
        keyed.where((F.octet_length("html") >= min_revisit_bytes) & F.col("page_id").isNotNull())
        .groupBy("sha")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    rows = keyed.join(copies, "sha", "left").select(
        "page_id",
        "url",
        "html",
        F.when(
            (F.octet_length("html") >= min_revisit_bytes) & F.col("page_id").isNotNull(),
            F.col("original"),
        ).alias("original"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, file, offset = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, html, original in zip(*batch.columns, strict=True):
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    file, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{file}", compression=None)
                page_id, url, original = page_id.as_py(), url.as_py(), original.as_py()
                refers_to = None if original == page_id else original
                payload = html.as_py().encode()
                digest = payload_digest(payload)
                data = make_record(page_id, url, digest, refers_to, payload)
                out.write(data)
                index.append((page_id, url, file, offset, len(data), digest))
                offset += len(data)
            yield record_batch(index, INDEX)
        if out is not None:
            out.close()

    return stored(rows.mapInArrow(write, INDEX), "archive-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` (all or some rows of it) lists, with the columns of ``RECORD``.

    A revisit's payload is null; ``refers_to`` names the page that has it. Records are sorted by
    file and offset and dealt out in stretches, so that a task reads each of its files forwards
    and fetches neighbours together. A record that doesn't match its digest raises ValueError.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        source, opened = None, None
        for batch in batches:
            for file, start, ranges in stretches(zip(*(c.to_pylist() for c in batch.columns), strict=True)):
                if file != opened:
                    if source is not None:
                        source.close()
                    source, opened = store.open_input_file(f"{root}/{file}"), file
                data = source.read_at(ranges[-1][1] - start, start)
                yield record_batch([parse_record(data[a - start : b - start]) for a, b in ranges], RECORD)
        if source is not None:
            source.close()

    places = index.select("file", "offset", "length")
    # Index rows are tiny, so the number of tasks follows from the bytes that they point to.
    tasks = 1 + (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions(
        "file", "offset"
    ).mapInArrow(read, RECORD)


def record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows of ``long`` and ``string`` columns as Arrow data, which keeps large numbers exact beside
    nulls."""
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays(
        [pa.array(c, types[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields]
    )


def stretches(places: Iterable[tuple[str, int, int]]) -> Iterator[tuple[str, int, list[tuple[int, int]]]]:
    """(file, start, [(start, end) of each record]) of the reads that cover the sorted places (file,
    offset, length)."""
    file, ranges = None, []
    for at, offset, length in places:
        end = offset + length
        if ranges and (
            at != file or offset - ranges[-1][1] > GAP_BYTES or end - ranges[0][0] > READ_BYTES
        ):
            yield file, ranges[0][0], ranges
            ranges = []
        file = at
        ranges.append((offset, end))
    if ranges:
        yield file, ranges[0][0], ranges


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as archives in the shared folder, read them back by the index, and list
    each record with the size and digest of its full payload."""
    folder = new_run_dir(spark, "archives")
    index = write_archives(read_table(spark, source_dir, "pages"), folder)
    return read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
