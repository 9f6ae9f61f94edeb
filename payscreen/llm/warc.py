"""Web archives: writing pages as WARC records, and reading archives back.

The writer emits a record per page. A page whose payload another page with a
smaller id has already becomes a revisit of that one. Responses carry chunked
transfer framing, as servers send it, and a long one is cut into segments: the
first is the response record, the others are continuation records.

The reader takes any gzipped or plain WARC 1.x files. It parses each file's
records, brings the segments of a record together by the identifier of the
first one, orders them by segment number, verifies that none is missing and
that they have the total length, and removes the transfer framing.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from payscreen.session import stored

#: Payloads at least this long are stored once.
REVISIT_BYTES = 100
#: Bytes of content that a record holds at most.
SEGMENT = 1 << 20
#: Bytes in a chunk of transfer framing.
CHUNK = 1 << 16
#: Records in an archive file at most.
FILE_RECORDS = 20_000

_LINE = "\r\n"
_HTTP = f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}"


def with_originals(pages: DataFrame) -> DataFrame:
    """page_id, url, html, digest (SHA-256) and refers_to of each page.

    ``refers_to`` is the smallest page_id with an equal payload of at least
    REVISIT_BYTES where that is another page's, else null. Repeated rows of one
    page are all kept, as records of their own. Null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    # Counts and minima are formed in each task first, so a payload that very
    # many pages share stays small; the join back may split such a payload.
    groups = rows.filter(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
    groups = groups.agg(F.count("*").alias("n"), F.min("page_id").alias("first")).filter("n > 1")
    originals = stored(groups.select(F.col("digest").alias("of"), "first"), "repeated-payloads")
    joined = rows.join(originals, rows["digest"] == originals["of"], "left")
    other = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    return joined.select("page_id", "url", "html", "digest", other.alias("refers_to"))


def _pieces(content: Column, size: int) -> Column:
    """A binary value cut into an array of ``size`` bytes each; one at least."""
    last = F.greatest(F.ceil(F.octet_length(content) / size) - 1, F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(content, i * size + 1, F.lit(size)))


def records(pages: DataFrame, segment: int = SEGMENT, chunk: int = CHUNK) -> DataFrame:
    """The WARC records of with_originals() pages, as text in column ``value``."""
    length = F.octet_length("html")
    chunks = F.transform(
        _pieces(F.col("html").cast("binary"), chunk),
        lambda c: F.concat(F.hex(F.octet_length(c).cast("long")), F.lit(_LINE), c.cast("string"), F.lit(_LINE)),
    )
    framed = F.when(length > 0, F.array_join(chunks, "")).otherwise("")
    response = F.concat(F.lit(f"{_HTTP}Transfer-Encoding: chunked{_LINE * 2}"), framed, F.lit(f"0{_LINE * 2}"))
    revisit = F.concat(F.lit(f"{_HTTP}Content-Length: "), length.cast("string"), F.lit(_LINE * 2))
    again = F.col("refers_to").isNotNull()
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    content = F.when(again, revisit).otherwise(response).cast("binary")
    rows = pages.select("page_id", "refers_to", "digest", url.alias("url"), content.alias("content"), F.uuid().alias("id"))
    rows = rows.select("*", F.octet_length("content").alias("total"), F.posexplode(_pieces(F.col("content"), segment)))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_LINE)), F.lit(""))
    number, count = F.col("pos") + 1, F.ceil(F.col("total") / segment)
    first, split = F.col("pos") == 0, F.col("total") > segment
    kind = F.when(~first, "continuation").when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")
    header = F.concat(
        F.lit(f"WARC/1.1{_LINE}"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.when(first, F.col("id")).otherwise(F.uuid()), F.lit(">"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Segment-Number", F.when(split, number)),
        line("WARC-Segment-Origin-ID", F.when(~first, F.concat(F.lit("<urn:uuid:"), F.col("id"), F.lit(">")))),
        line("WARC-Segment-Total-Length", F.when(split & (number == count), F.col("total"))),
        line("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha256:"), F.col("digest")))),
        line("Page-ID", F.when(first, F.col("page_id"))),
        line("Refers-To-Page-ID", F.when(first, F.col("refers_to"))),
        F.lit(f"Content-Type: application/http; msgtype=response{_LINE}"),
        line("Content-Length", F.octet_length("col")),
    )
    return rows.select(F.concat(header, F.lit(_LINE), F.col("col").cast("string")).alias("value"))


def write_archives(pages: DataFrame, path: str, segment: int = SEGMENT, chunk: int = CHUNK) -> None:
    """Write ``pages`` as gzipped WARC files under ``path``, by all tasks.

    An empty line ends each record, which Spark's text files write as the line
    separator.
    """
    writer = records(with_originals(pages), segment, chunk).write.option("lineSep", _LINE * 2)
    writer.option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and content of each record of a file."""
    unzip = zlib.decompressobj(31) if archive[:2] == b"\x1f\x8b" else None
    data, at = (b"", 0) if unzip else (archive, 0)
    rest = archive if unzip else b""

    def need(done) -> bool:
        """Unzip on until ``done()`` or the end of the file."""
        nonlocal data, at, rest, unzip
        while not done():
            if not rest:
                return False
            more = [data[at:]]
            size = 0
            while rest and size < (4 << 20) + len(more[0]):
                more.append(unzip.decompress(rest, 4 << 20))
                size += len(more[-1])
                rest = unzip.unconsumed_tail
                if unzip.eof:
                    rest, unzip = unzip.unused_data, zlib.decompressobj(31)
            data, at = b"".join(more), 0
        return True

    while need(lambda: data.find(b"\r\n\r\n", at) >= 0):
        end = data.find(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").strip().split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record where one should begin: {lines[0][:80]!r}")
        at, size = end + 4, int(fields["content-length"])
        need(lambda: len(data) - at >= size)
        yield fields, data[at : at + size]
        at += size
        need(lambda: len(data) - at >= 4)
        at += 4


def unframe(message: bytes) -> tuple[bytes, int | None]:
    """The payload of an HTTP message, and the length that its header states."""
    head, _, body = message.partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    if not re.search(rb"(?im)^transfer-encoding:.*chunked", head):
        return body, int(stated[1]) if stated else None
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16) if end >= 0 else 0
        if not size:
            return b"".join(parts), None
        parts.append(body[end + 2 : end + 2 + size])
        at = end + size + 4


def _outcome(message: bytes, revisit: bool, payload: bool) -> tuple:
    body, stated = unframe(message)
    length = stated if revisit and stated is not None else len(body)
    return length, None if revisit else hashlib.sha256(body).hexdigest(), body if payload and not revisit else None


_RECORD = (
    "origin string, number int, total long, content binary, record_type string, url string, page_id long, refers_to long, "
    "stated_digest string, payload_bytes long, digest string, payload binary"
)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """One row per response or revisit record in the archives under ``path``.

    Columns: record_type, url, page_id, refers_to, payload_bytes,
    payload_digest, payload (null for revisits, and everywhere unless
    ``payload``) and ``complete``: whether all segments were there, had the
    stated total length, and gave the stated digest. Incomplete records have no
    payload. A segment that the archives hold twice counts once.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for f, content in parse(archive.as_py()):
                    kind = f.get("warc-type")
                    if kind not in ("response", "revisit", "continuation"):
                        continue
                    number = f.get("warc-segment-number")
                    whole = (None,) * 3 if number else _outcome(content, kind == "revisit", payload)
                    asked = [f.get(k) for k in ("warc-segment-total-length", "page-id", "refers-to-page-id")]
                    total, page, refers = (int(x) if x else None for x in asked)
                    stated = f.get("warc-payload-digest", "").partition(":")[2] or None
                    origin = f.get("warc-segment-origin-id") or f.get("warc-record-id")
                    kept = content if number else None
                    rows.append((origin, number and int(number), total, kept, kind, f.get("warc-target-uri"), page, refers, stated, *whole))
                    size += len(kept or whole[2] or b"") + 200
                    if size > 8 << 20:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*((n, kinds[t]) for n, t in (c.split() for c in _RECORD.split(", "))))
    names = list(names)
    files = spark.read.format("binaryFile").load(path).select("content")
    found = stored(files.mapInArrow(read, _RECORD), "archive-records")

    out = ["record_type", "url", "page_id", "refers_to", "payload_bytes"]
    same = F.coalesce(F.col("digest") == F.col("stated_digest"), F.lit(True))
    digest = F.coalesce("digest", "stated_digest").alias("payload_digest")
    whole = found.filter("number IS NULL AND record_type <> 'continuation'").select(*out, digest, "payload", same.alias("complete"))

    # All segments of one record meet in one task; together they are one page.
    split = found.filter("number IS NOT NULL").dropDuplicates(["origin", "number"]).groupBy("origin")
    split = split.agg(
        F.sort_array(F.collect_list(F.struct("number", "content"))).alias("segments"),
        F.max("total").alias("total"),
        *[F.max_by(c, -F.col("number")).alias(c) for c in ("record_type", "url", "page_id", "refers_to", "stated_digest")],
    )
    content = F.array_join(F.transform("segments", lambda s: s["content"].cast("string")), "").cast("binary")
    ordered = F.element_at("segments", -1)["number"] == F.size("segments")
    split = split.withColumn("content", content).withColumn("sound", ordered & (F.octet_length("content") == F.col("total")))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            made = []
            for message, kind, sound in zip(b["content"], b["record_type"], b["sound"]):
                ok = sound.as_py()
                made.append(_outcome(message.as_py(), kind.as_py() == "revisit", payload) if ok else (None,) * 3)
            columns = list(zip(*made)) or [[]] * 3
            new = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([b[c] for c in joined] + new, joined + ["payload_bytes", "digest", "payload"])

    joined = ["record_type", "url", "page_id", "refers_to", "stated_digest", "sound"]
    schema = "record_type string, url string, page_id long, refers_to long, stated_digest string, sound boolean, payload_bytes long, digest string, payload binary"
    split = split.select("content", *joined).mapInArrow(join, schema)
    return whole.unionByName(split.select(*out, digest, "payload", (F.coalesce("sound", F.lit(False)) & same).alias("complete")))
