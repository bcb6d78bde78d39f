"""Write web archives (WARC 1.1) and read them back, damaged ones included.

Each record is a gzip member of its own, as web archives usually have it. The archives are
written through Spark's text writer: the line separator is an empty gzip member, which
every reader skips, so that archives are committed like any Spark output and reach every
store that Spark can write to.

The reader checks every record: gzip checksum, lengths and payload digest. After a failed
check it searches for the next gzip member or version line from which a whole, valid record
can be read, goes on there, and logs the bytes it had to leave out as a gap. A gzip member may
hold many records, so the search goes on inside it too: one bad record costs none of the others,
and a member that is cut off or damaged gives those that can still be checked.
"""

from __future__ import annotations

import base64
import hashlib
import re
import urllib.parse
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.llm.batches import for_texts

_STARTS = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_PIECE = 1 << 16
_CUT_OFF = "cut off"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


_EMPTY = _member(b"")


def payload_digest(payload: Column) -> Column:
    """SHA-1 of binary data as 32 characters of base32, as web archives note it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Decide which pages repeat the payload of another one.

    ``pages`` has ``id``, ``uri`` and binary ``payload`` (not null). Of equal payloads of at
    least ``least_bytes``, the page with the largest id is kept and the others refer to it.
    Adds ``digest`` and ``refers_to`` (null for kept pages)."""
    pages = pages.withColumn("digest", payload_digest(F.col("payload")))
    kept = (pages.where(F.length("payload") >= least_bytes).groupBy("digest")
            .agg(F.max("id").alias("_kept"), F.count(F.lit(1)).alias("_n"))
            .where("_n > 1").withColumnRenamed("digest", "_digest"))
    # Only repeated payloads have a row in ``kept``; all others pass the join unmatched.
    found = pages.join(kept, (F.col("digest") == F.col("_digest")) & (F.length("payload") >= least_bytes), "left")
    return found.select("id", "uri", "payload", "digest",
                        F.when(F.col("_kept") != F.col("id"), F.col("_kept")).alias("refers_to"))


def _record(id_: int, uri: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = _HTTP.format(len(payload)).encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{id_}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if uri is not None:
        fields.append(("WARC-Target-URI", urllib.parse.quote(uri, safe="!#$%&'()*+,/:;=?@[]~")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", _SAME)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = 1 << 26) -> None:
    """Write a record per row of ``mark_revisits`` into compressed archives in ``folder``.

    An archive ends once it has about ``archive_bytes``, because a reader holds it whole. Spark
    counts rows, not bytes, so records are handed to it in rows of an eighth of that size."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches):
        members, held = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("id", "uri", "payload", "digest", "refers_to")), strict=True):
                members.append(_member(_record(*row, date)))
                held += len(members[-1])
                if 8 * held >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["members"])
                    members, held = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["members"])

    (for_texts(pages).mapInArrow(pack, "members binary").select(F.col("members").cast("string"))
     .write.option("lineSep", _EMPTY.decode("latin-1")).option("encoding", "ISO-8859-1")
     .option("maxRecordsPerFile", 8).text(folder))


@dataclass
class Found:
    """A record, or a gap if ``problem`` is set, and where it lies in its archive."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes = b""
    problem: str | None = None


def _inflate(data: bytes, start: int, damaged: bool = False) -> tuple[bytes, int, str | None]:
    """What the gzip member at ``start`` holds, where it ends, and its fault if it has one. A
    damaged member gives what comes before the damage, and the place where reading stopped."""
    unpacker, out, view, size, at = zlib.decompressobj(31), [], memoryview(data), _PIECE, start
    while not unpacker.eof:
        if at >= len(data):
            return b"".join(out), at, _CUT_OFF
        piece, before = view[at:at + size], unpacker.copy() if damaged else None
        try:
            out.append(unpacker.decompress(piece))
        except zlib.error as problem:
            if not damaged:
                return _inflate(data, start, True)
            if size == 1:
                return b"".join(out), at, str(problem)
            unpacker, size = before, max(1, size // 16)  # read up to the damage in smaller pieces
            continue
        at += len(piece)
    return b"".join(out), at - len(unpacker.unused_data), None


def _parse(data: bytes, at: int, need_digest: bool = False) -> tuple[dict[str, str], bytes, int]:
    """The plain record at ``at`` and where it ends. Raises ``ValueError`` if a check fails, or
    if a digest is needed and there is none to check."""
    head = data.find(b"\r\n\r\n", at)
    if head < 0 or not data.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n"), at):
        raise ValueError("no record header")
    lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, colon, v in (x.partition(":") for x in lines) if colon}
    if not re.fullmatch(r"[0-9]{1,15}", fields.get("content-length", "")):
        raise ValueError("no length")
    end = head + 4 + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("the length does not lead to the record's end")
    block = data[head + 4:end]
    digest = fields.get("warc-payload-digest", "")
    if fields.get("warc-type") == "response" and digest.startswith("sha1:"):
        payload = block.partition(b"\r\n\r\n")[2]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest[5:]:
            raise ValueError("the payload does not match its digest")
    elif need_digest:
        raise ValueError("no digest to check in a damaged member")
    return fields, block, end + 4


def _records(plain: bytes, need_digest: bool) -> Iterator[tuple[dict[str, str], bytes] | str]:
    """Every valid record in unpacked bytes, and a description of every gap between them."""
    at, bad, why = 0, None, ""
    while at < len(plain):
        try:
            fields, block, end = _parse(plain, at, need_digest)
        except ValueError as problem:
            if bad is None:
                bad, why = at, str(problem)
            found = _VERSION.search(plain, at + 1)
            at = found.start() if found else len(plain)
            continue
        if bad is not None:
            yield f"{why} (unpacked bytes {bad} to {at})"
            bad = None
        yield fields, block
        at = end
    if bad is not None:
        yield f"{why} (unpacked bytes {bad} to {at})"


def salvage(data: bytes) -> Iterator[Found]:
    """Every valid record of an archive and every gap between them, in order.

    Records have the place of their gzip member. A bad record in a sound member is a gap with
    that place too. A damaged member is a gap up to where reading can go on, and the records
    saved from it come first. If its checksum or coding is wrong, they need a digest that fits;
    if it is only cut off, all whole records before the cut count."""
    at, bad, why, unpacked = 0, None, "", 0
    while at < len(data):
        found: list[Found] = []
        if data.startswith(b"\x1f\x8b", at):
            plain, end, problem = _inflate(data, at)
            for x in _records(plain, problem not in (None, _CUT_OFF)):
                if not isinstance(x, str):
                    found.append(Found(at, end - at, *x))
                elif problem is None:
                    found.append(Found(at, end - at, {}, problem=x))
            if problem and found:
                unpacked = max(unpacked, end)
        else:
            try:
                fields, block, end = _parse(data, at)
                found, problem = [Found(at, end - at, fields, block)], None
            except ValueError as fault:
                problem = str(fault)
        if bad is not None and (found or problem is None):
            yield Found(bad, at - bad, {}, problem=why)
            bad = None
        yield from found
        if problem is None:
            at = end
            continue
        if bad is None:
            bad, why = at, problem
        # Records saved from a damaged member may also stand in it uncompressed: not again.
        starts = (x.start() for x in _STARTS.finditer(data, at + 1))
        at = next((x for x in starts if x >= unpacked or data[x] == 0x1F), len(data))
    if bad is not None:
        yield Found(bad, len(data) - bad, {}, problem=why)


_SCHEMA = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_type", pa.string()),
                     ("record_id", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
                     ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
                     ("problem", pa.string())])


def _row(file: str, found: Found, with_payload: bool) -> tuple:
    fields = found.fields
    http, _, payload = found.block.partition(b"\r\n\r\n")
    size = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)
    whole = fields.get("warc-type") != "revisit"
    digest = fields.get("warc-payload-digest")
    return (file, found.offset, found.length, fields.get("warc-type"), fields.get("warc-record-id"), fields.get("warc-target-uri"),
            fields.get("warc-refers-to"), digest and digest.removeprefix("sha1:"),
            None if found.problem else int(size[1]) if size and not whole else len(payload),
            payload if whole and with_payload and not found.problem else None, found.problem)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True, batch_bytes: int = 1 << 24) -> DataFrame:
    """All records of the archives in ``folder``, compressed or plain, and all gaps.

    A gap is a row with ``problem`` (the check that failed first), ``offset`` and ``length``.
    A revisit has the size and digest of the payload it repeats, and no ``payload``. An empty
    file has no rows. One archive is held in memory by one task."""
    def read(batches):
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows, held = [], 0
                for found in salvage(content.as_py()):
                    rows.append(_row(file, found, with_payload))
                    held += len(found.block)
                    if held >= batch_bytes:
                        yield _batch(rows)
                        rows, held = [], 0
                yield _batch(rows)

    archives = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
    return archives.mapInArrow(read, "file string, offset long, length long, record_type string, record_id string, uri string, "
                               "refers_to string, payload_digest string, payload_bytes long, payload binary, problem string")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(_SCHEMA)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA, strict=True)], schema=_SCHEMA)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive all web pages in ``folder`` and list what the archives hold.

    ``pages`` has ``page_id``, ``url`` and ``html`` (null: empty). Returns ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    write_archives(mark_revisits(pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), payload.alias("payload"))), folder)
    found = read_archives(pages.sparkSession, folder, with_payload=False).where("problem IS NULL")
    number = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return found.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))
