"""Write web pages to WARC archives, and assemble captures from archives.

A capture is a request, its response (or a revisit that refers to an earlier
response with the same payload) and a metadata record. The request and the
metadata name the response's record in WARC-Concurrent-To. Other writers link
the records in other ways; assembly brings together all that are connected.

Archives hold one gzip member per record. Tasks build whole archives of a
limited size, which Spark's own writer commits, so a lost executor leaves no
partial archive. Each ends with one zero byte of padding, which gzip ignores.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debitflow.config import new_run_dir
from debitflow.llm.components import components
from debitflow.llm.rows import broadcast_if_small, read_corpus_table

#: Shorter payloads are always stored, even when they repeat.
MIN_REVISIT_BYTES = 1000
#: An archive is closed once it has this many compressed bytes.
ARCHIVE_BYTES = 16_000_000
VERSION = b"WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_DATE = "2024-07-01T00:00:00Z"
FIELDS = "kind string, record_id string, concurrent_to array<string>, target_uri string, fields map<string,string>, payload_bytes long, payload_digest string, payload binary"


def _record(kind: str, record_id: str, headers: dict[str, str], block: bytes) -> bytes:
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": CAPTURE_DATE, **headers}
    head = "".join(f"{name}: {value}\r\n" for name, value in lines.items()).encode()
    whole = VERSION + b"\r\n" + head + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(whole) + packer.flush()


def _capture(name: str, page: dict) -> bytes:
    """The records of one page: request, response or revisit, and metadata."""
    main, payload, url = f"urn:capture:{name}:main", page["payload"], page["url"] or ""
    uri = {"WARC-Target-URI": " ".join(url.split())}
    together = uri | {"WARC-Concurrent-To": f"<{main}>"}
    digest = {"WARC-Payload-Digest": f"sha1:{page['digest']}"}
    facts = {"payload-bytes": len(payload), "page-id": page["page_id"]}
    answer = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if page["is_revisit"]:
        kind, block = "revisit", answer
        digest |= {"WARC-Profile": SAME_PAYLOAD}
        facts |= {"refers-to-page": page["first_id"]}
    else:
        kind, block = "response", answer + payload
    http = {"Content-Type": "application/http; msgtype=response"}
    request = {"Content-Type": "application/http; msgtype=request"}
    stated = "".join(f"{key}: {value}\r\n" for key, value in facts.items() if value is not None)
    return (
        _record("request", f"urn:capture:{name}:request", together | request, b"GET / HTTP/1.1\r\n\r\n")
        + _record(kind, main, uri | digest | http, block)
        + _record("metadata", f"urn:capture:{name}:metadata", together | {"Content-Type": "application/warc-fields"}, stated.encode())
    )


def _revisits(pages: DataFrame) -> DataFrame:
    """Pages with payload, digest and, for repeated payloads, the page that keeps it."""
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    repeated = (
        pages.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy(F.col("digest").alias("repeated"))
        .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
        .checkpoint()
    )
    is_revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("repeated").isNotNull(), F.lit(False))
    joined = pages.join(broadcast_if_small(repeated), F.col("digest") == F.col("repeated"), "left")
    return joined.withColumn("is_revisit", is_revisit).drop("repeated")


def write_archives(pages: DataFrame, folder: str) -> None:
    """Archive every page (page_id, url, html) below `folder`.

    Of pages with equal payloads of at least MIN_REVISIT_BYTES, the one with
    the largest page_id is the response and others revisit it; rows that share
    that id are responses each. A NULL payload is empty, a NULL id is smallest.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, parts, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                page = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                parts.append(_capture(f"{task}-{number}-{page['digest']}", page))
                number, size = number + 1, size + len(parts[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_pydict({"archive": pa.array([b"".join(parts)], pa.binary())})
                    parts, size = [], 0
        if parts:
            yield pa.RecordBatch.from_pydict({"archive": pa.array([b"".join(parts)], pa.binary())})

    archives = _revisits(pages).mapInArrow(pack, "archive binary")
    # The text writer puts the bytes of a string as they are; one row makes one file.
    archives.select(F.col("archive").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(folder)


def _read_records(content: bytes) -> Iterator[dict]:
    """Headers and block of each record; WARC-Concurrent-To may be repeated, so its values are a list."""
    with gzip.open(io.BytesIO(content)) as archive:
        while line := archive.readline():
            if line.rstrip() != VERSION:
                raise ValueError(f"not a WARC record: {line[:40]!r}")
            lines = list(iter(archive.readline, b"\r\n"))
            headers = _fields(iter(lines))
            named = [value.decode().strip().strip("<>") for name, _, value in (line.partition(b":") for line in lines) if name.strip().lower() == b"warc-concurrent-to"]
            block = archive.read(int(headers["content-length"]))
            if archive.read(4) != b"\r\n\r\n":
                raise ValueError(f"record {headers['warc-record-id']} does not end where it should")
            yield headers | {"block": block, "concurrent_to": named}


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record. Digests of responses are computed from what was read."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield from _as_batches(content.as_py(), payloads)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(unpack, FIELDS)


def _as_batches(content: bytes, payloads: bool) -> Iterator[pa.RecordBatch]:
    rows, schema = [], pa.schema(
        [("kind", pa.string()), ("record_id", pa.string()), ("concurrent_to", pa.list_(pa.string())), ("target_uri", pa.string())]
        + [("fields", pa.map_(pa.string(), pa.string())), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )
    for record in _read_records(content):
        kind, payload, fields = record["warc-type"], None, None
        digest = record.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if kind == "response":
            payload = record["block"].partition(b"\r\n\r\n")[2]
            digest = hashlib.sha1(payload).hexdigest()
        elif kind == "metadata":
            fields = list(_fields(iter(record["block"].splitlines())).items())
        rows.append(
            {
                "kind": kind,
                "record_id": record["warc-record-id"].strip("<>"),
                "concurrent_to": record["concurrent_to"],
                "target_uri": record.get("warc-target-uri"),
                "fields": fields,
                "payload_bytes": None if payload is None else len(payload),
                "payload_digest": digest,
                "payload": payload if payloads else None,
            }
        )
        if len(rows) == 1000:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture with its request, response (or revisit) and metadata nested.

    Records belong together if WARC-Concurrent-To connects them, in either
    direction and over any number of steps. A missing part is NULL. If a capture
    has several records of a kind, the first by record_id is nested as that part;
    all others, and records of other kinds, are in `others`.

    `records` is read twice.
    """
    node = F.xxhash64("record_id")
    links = records.select(node.alias("a"), F.explode("concurrent_to").alias("named")).select("a", F.xxhash64("named").alias("b"))
    record = F.struct("record_id", "kind", "target_uri", "fields", "payload_bytes", "payload_digest", "payload")

    def by_id(left: Column, right: Column) -> Column:
        return F.when(left["record_id"] < right["record_id"], -1).when(left["record_id"] > right["record_id"], 1).otherwise(0)

    def place(*kinds: str) -> Column:
        return F.array_position(F.transform("records", lambda one: one["kind"].isin(*kinds)), True).cast("int") - 1

    def part(name: str, *columns: str) -> Column:
        one = F.get("records", F.col(f"{name}_at"))
        return F.when(one.isNotNull(), F.struct(*(one[column].alias(column) for column in columns))).alias(name)

    return (
        records.join(components(links), node == F.col("node"), "left")
        .groupBy(F.coalesce("component", node).alias("together"))
        .agg(F.array_sort(F.collect_list(record), by_id).alias("records"))
        .select("records", place("request").alias("request_at"), place("response", "revisit").alias("response_at"), place("metadata").alias("metadata_at"))
        .select(
            F.coalesce(F.get("records", F.col("response_at")), F.get("records", F.lit(0)))["record_id"].alias("capture"),
            part("request", "record_id", "target_uri"),
            part("response", "record_id", "kind", "target_uri", "payload_bytes", "payload_digest", "payload"),
            F.get("records", F.col("metadata_at"))["fields"].alias("metadata"),
            F.filter("records", lambda _, i: ~i.isin(F.col("request_at"), F.col("response_at"), F.col("metadata_at"))).alias("others"),
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and return what each capture holds."""
    folder = f"{new_run_dir(spark, 'archives')}/warc"
    write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    captures = assemble_captures(read_archives(spark, folder, payloads=False).checkpoint())
    return captures.select(
        F.col("metadata")["page-id"].cast("long").alias("page_id"),
        F.coalesce("response.payload_bytes", F.col("metadata")["payload-bytes"].cast("long")).alias("payload_bytes"),
        "response.payload_digest",
        F.col("response.kind").alias("record_type"),
        F.col("metadata")["refers-to-page"].cast("long").alias("refers_to"),
        F.col("request.target_uri").alias("url"),
    )
