"""Write web captures as WARC files, and assemble captures from the records of such files.

Each page becomes a request, a response and a metadata record, tied together by
``WARC-Concurrent-To``. A payload that other pages repeat is stored once; the others
are revisit records that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast.session import new_location

# Repeats of shorter payloads are stored in full.
REVISIT_BYTES = 1000
FILE_BYTES = 16_000_000  # uncompressed, on average
RECORD = ("record_id string, type string, concurrent_to string, refers_to string, uri string, "
          "payload_bytes long, payload_digest string, payload binary, fields map<string,string>")
END = "\r\n"


def _record(kind: Column | str, record_id: Column, url: Column, block: Column, *headers: Column) -> Column:
    """A record's text without its closing blank lines; a NULL header is left out."""
    text = lambda x: F.lit(x) if isinstance(x, str) else x
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), text(kind)), F.concat(F.lit("WARC-Record-ID: "), record_id),
             F.lit("WARC-Date: 1970-01-01T00:00:00Z"), F.concat(F.lit("WARC-Target-URI: "), url), *headers,
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(END, *lines), F.lit(END + END), block)


def write_captures(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> str:
    """Write every row of ``pages`` to gzipped WARC files in a new folder of shared storage; returns its path.

    Of equal payloads of 1,000 bytes or more, the one with the largest id is a response and
    the others revisit it; among rows that repeat that id, one is. A NULL html is an empty
    payload, a NULL url an empty one. The tables hold no capture time, so records carry the epoch.
    """
    html, number = F.coalesce(F.col(html_column), F.lit("")), F.col(id_column).cast("long")
    url = F.regexp_replace(F.coalesce(F.col(url_column), F.lit("")), r"[\r\n]", "")
    rows = pages.select(number.alias("page"), F.monotonically_increasing_id().alias("row"), url.alias("url"), html.alias("html"),
                        F.sha1(html.cast("binary")).alias("digest"))
    repeated = (rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
                .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct(F.col("page").alias("page"), F.col("row").alias("row"))).alias("kept"))
                .where("n > 1").select("digest", "kept"))
    urn = lambda role, page, row: F.concat(F.lit("<urn:capture:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit("-"), row.cast("string"), F.lit(f":{role}>"))
    own = F.struct("page", "row")
    revisits = F.col("kept").isNotNull() & ~F.col("kept").eqNullSafe(own)
    response = urn("response", F.col("page"), F.col("row"))
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}"), F.when(revisits, "").otherwise(F.col("html")))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    with_response = header("WARC-Concurrent-To", response)
    records = F.array(
        _record("request", urn("request", F.col("page"), F.col("row")), F.col("url"),
                F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{END}{END}")), with_response, F.lit("Content-Type: application/http; msgtype=request")),
        _record(F.when(revisits, "revisit").otherwise("response"), response, F.col("url"), answer,
                F.lit("Content-Type: application/http; msgtype=response"), header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
                F.when(revisits, header("WARC-Refers-To", urn("response", F.col("kept.page"), F.col("kept.row"))))),
        _record("metadata", urn("metadata", F.col("page"), F.col("row")), F.col("url"),
                F.coalesce(F.concat(F.lit("page-id: "), F.col("page").cast("string")), F.lit("")), with_response, F.lit("Content-Type: application/warc-fields")))
    average = rows.agg(F.avg(F.octet_length("html") + 1000).alias("n")).first()["n"] or 1000
    path = new_location(pages.sparkSession, "warc")
    # A record ends with two line ends, which is what this writer puts after each value.
    (rows.join(repeated, "digest", "left").select(F.explode(records).alias("record"))
     .write.option("lineSep", END + END).option("compression", "gzip").option("maxRecordsPerFile", max(3, int(3 * FILE_BYTES / average))).text(path))
    return path


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(size := int(headers["content-length"]))
        if len(block) < size:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, block


def read_records(spark: SparkSession, path: str, kinds: tuple[str, ...], payloads: bool = True) -> DataFrame:
    """The records of the given types in the WARC files of a folder, gzipped or not.

    Sizes and digests of responses come from the payload read; a revisit has its stored digest
    and no size. With ``payloads=False`` the payloads themselves are left out.
    """
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()), ("uri", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("fields", pa.map_(pa.string(), pa.string()))])

    def row(headers: dict[str, str], block: bytes) -> dict:
        kind, http = headers["warc-type"], headers.get("content-type", "").startswith("application/http")
        payload = block.partition(b"\r\n\r\n")[2] if http else block
        full = kind == "response"
        fields = [] if http else [tuple(x.strip() for x in line.split(":", 1)) for line in block.decode("utf-8", "replace").splitlines() if ":" in line]
        return {"record_id": headers["warc-record-id"], "type": kind, "concurrent_to": headers.get("warc-concurrent-to"),
                "refers_to": headers.get("warc-refers-to"), "uri": headers.get("warc-target-uri"), "payload_bytes": len(payload) if full else None,
                "payload_digest": hashlib.sha1(payload).hexdigest() if full else headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                "payload": payload if full and payloads else None, "fields": fields}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                raw = io.BytesIO(content.as_py())
                stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if raw.getbuffer()[:2] == b"\x1f\x8b" else raw
                held, size = [], 0
                for headers, block in parse_records(stream):
                    if headers["warc-type"] in kinds:
                        held.append(row(headers, block))
                        size += 500 + len(block) * payloads
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def assemble_captures(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One nested row per capture: its ``uri`` and the structs ``response``, ``request`` and ``metadata``.

    Requests and metadata are found through the record they are concurrent to; a capture that
    lacks one has NULL there. ``response`` may be a revisit, whose ``refers_to`` names the response.
    """
    answers = read_records(spark, path, ("response", "revisit"), payloads)
    beside = lambda kind: read_records(spark, path, (kind,), False).select(
        F.col("concurrent_to").alias("answer"), F.struct("record_id", "uri", "fields").alias(kind))
    response = F.struct("record_id", "type", "refers_to", "payload_bytes", "payload_digest", "payload")
    return (answers.select("uri", response.alias("response"), F.col("record_id").alias("answer"))
            .join(beside("request"), "answer", "left").join(beside("metadata"), "answer", "left").drop("answer"))
