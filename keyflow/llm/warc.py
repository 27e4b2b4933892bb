"""Web archives: write captures as WARC records and assemble them again.

Each capture is a response or a revisit, with a request and a metadata record that
name it in ``WARC-Concurrent-To``. Spark's text writer and reader do the file work,
with the record separator as line separator, so archives can lie in any store and a
lost task is simply written again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import materialize

END = "\r\n\r\n"
_NEXT = b"\r\n\r\nWARC/"
# Payloads that occur twice or more, at about 50 bytes each, are sent to every task up to this many.
BROADCAST_DIGESTS = 200_000
RECORD = "headers map<string, string>, http string, payload binary"


def base32_sha1(data: Column) -> Column:
    """Upper-case base-32 SHA-1 of bytes, as archives write payload digests."""
    digest = F.sha1(data)
    # Five hexadecimal digits are four base-32 digits.
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _identifier(kind: str, *parts: Column) -> Column:
    digest = F.md5(F.concat_ws("|", F.lit(kind), *parts))
    cuts = [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *(F.substring(digest, a, n) for a, n in cuts)), F.lit(">"))


def _record(kind: str, headers: dict[str, Column], content_type: str, block: Column) -> Column:
    """One record without its end; headers that are NULL are left out."""
    fields = {"WARC-Type": F.lit(kind), **headers, "Content-Type": F.lit(content_type)}
    fields["Content-Length"] = F.octet_length(block).cast("string")
    lines = [F.concat(F.lit(f"{name}: "), F.regexp_replace(v, "[\r\n]", " ")) for name, v in fields.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(END), block)


def write_captures(
    pages: DataFrame,
    path: str,
    *,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    least_bytes: int = 0,
) -> None:
    """Write every page as a capture into gzip files in the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest id is stored as a response and the others as revisits of it. A NULL
    payload is empty. NULL urls and ids are left out of the records. Rows that repeat
    both id and payload are written with the same record identifier.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(page_id).alias("id"),
        F.col(url).alias("url"),
        payload.alias("payload"),
        base32_sha1(payload.cast("binary")).alias("digest"),
    )
    counted = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    repeated = materialize(counted.where("n > 1").select("digest", "first", F.lit(True).alias("again")), "repeated")
    # Few payloads repeat as a rule; then the pages are written where they are read.
    few = repeated.count() <= BROADCAST_DIGESTS
    rows = rows.join(F.broadcast(repeated) if few else repeated, "digest", "left")
    known = F.coalesce(F.col("again") & ~F.col("id").eqNullSafe(F.col("first")), F.lit(False))
    known &= F.octet_length("payload") >= least_bytes
    own = _identifier("capture", F.col("id").cast("string"), F.col("digest"))
    common = {"WARC-Target-URI": F.col("url"), "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")}
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest"))}
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(END),
    )
    revisit = {
        "WARC-Refers-To": _identifier("capture", F.col("first").cast("string"), F.col("digest")),
        "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
    }
    answer = "application/http;msgtype=response"
    main = F.when(
        known, _record("revisit", {"WARC-Record-ID": own, **common, **digest, **revisit}, answer, http)
    ).otherwise(_record("response", {"WARC-Record-ID": own, **common, **digest}, answer, F.concat(http, "payload")))
    about = {"WARC-Concurrent-To": own, **common}
    host = F.regexp_extract("url", r"(?s)://([^/?#\r\n]*)", 1)
    request = _record(
        "request",
        {"WARC-Record-ID": _identifier("request", own), **about},
        "application/http;msgtype=request",
        F.concat(F.lit("GET / HTTP/1.1\r\nHost: "), F.coalesce(host, F.lit("")), F.lit(END)),
    )
    metadata = _record(
        "metadata",
        {"WARC-Record-ID": _identifier("metadata", own), **about},
        "application/warc-fields",
        F.coalesce(F.concat(F.lit("page-id: "), F.col("id").cast("string"), F.lit("\r\n")), F.lit("")),
    )
    records = rows.select(F.explode(F.array(request, main, metadata)).alias("value"))
    records.write.option("lineSep", END).option("compression", "gzip").text(path)


def _first_record(data: bytes) -> tuple[dict | None, bytes, bool]:
    """The first record of some bytes, what follows it, and whether it was complete.

    The bytes start behind ``WARC/``. Usually nothing follows, but a reader can miss a
    separator that lies across two of its buffers.
    """
    head, end, block = data.partition(b"\r\n\r\n")
    lines = [x.partition(b":") for x in head.split(b"\r\n")[1:]]
    headers = {k.strip().decode().lower(): v.strip().decode("utf-8", "replace") for k, _, v in lines}
    length = int(headers.get("content-length", 0))
    if not end or len(block) < length:
        return None, data, False
    http, payload, rest = "", block[:length], block[length:]
    if headers.get("content-type", "").startswith("application/http"):
        start, _, payload = payload.partition(b"\r\n\r\n")
        http = start.decode("utf-8", "replace")
    rest = rest[len(_NEXT) :] if rest.startswith(_NEXT) else b""
    return {"headers": list(headers.items()), "http": http, "payload": payload}, rest, True


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC files, gzipped or plain: lower-case ``headers``, ``http`` header and ``payload``.

    Files are read as a stream of records, never whole. A payload that itself holds
    a record separator is put together again by its stated length. Plain files must
    not be split inside such a payload; gzip files never are.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = b""
        for batch in batches:
            rows = []
            for piece in batch.column(0).to_pylist():
                whole = pending + _NEXT + piece if pending else piece.removeprefix(b"WARC/")
                while whole:
                    found, whole, complete = _first_record(whole)
                    if not complete:
                        break
                    rows.append(found)
                pending = whole
            kind = pa.schema(
                [("headers", pa.map_(pa.string(), pa.string())), ("http", pa.string()), ("payload", pa.binary())]
            )
            yield pa.RecordBatch.from_pylist(rows, kind)
        if pending:
            raise ValueError("an archive ends inside a record")

    pieces = spark.read.option("lineSep", _NEXT.decode()).text(path)
    return pieces.select(F.col("value").cast("binary")).mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame, content: dict[str, Column] | None = None) -> DataFrame:
    """One nested row for each response or revisit, with the records that are concurrent to it.

    Returns ``record_id, record_type, refers_to, url, http, payload, request`` (the HTTP
    request) and ``metadata`` (the blocks of its metadata records). ``content`` names columns
    to compute from a record in place of ``payload``, so that payloads need not be shuffled. Captures without
    request or metadata have NULL there; records concurrent to no capture are dropped.
    """
    header = F.col("headers").getItem
    kind = header("warc-type")
    main = records.where(kind.isin("response", "revisit")).select(
        header("warc-record-id").alias("record_id"),
        kind.alias("record_type"),
        header("warc-refers-to").alias("refers_to"),
        header("warc-target-uri").alias("url"),
        "http",
        *(column.alias(name) for name, column in (content or {"payload": F.col("payload")}).items()),
    )
    beside = (
        records.where(kind.isin("request", "metadata"))
        .groupBy(header("warc-concurrent-to").alias("record_id"))
        .agg(
            F.min(F.when(kind == "request", F.col("http"))).alias("request"),
            F.collect_set(F.when(kind == "metadata", F.col("payload").cast("string"))).alias("metadata"),
        )
    )
    return main.join(beside, "record_id", "left")
