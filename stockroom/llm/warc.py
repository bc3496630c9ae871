"""Web archives (WARC): writing pages with revisit records, and reading that survives damaged files."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from typing import BinaryIO

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import stage

VERSION = b"WARC/1.1\r\n"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One record: version line, header lines with the block's length, the block and two line ends."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return VERSION + lines.encode("utf-8") + b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block)


def _locate(path: str):
    """The file system of a path, and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if path.startswith("file:") else path)


@dataclass
class Source:
    """Bytes of an archive from ``at`` on, read piece by piece so that a large file never lies in memory whole."""

    stream: BinaryIO
    size: int | None = None
    at: int = 0
    held: bytes = b""
    ended: bool = False

    def more(self) -> bool:
        piece = b"" if self.ended else self.stream.read(READ_BYTES)
        self.ended = not piece
        self.held += piece
        return bool(piece)

    def has(self, size: int) -> bool:
        while len(self.held) < size and self.more():
            pass
        return len(self.held) >= size

    def skip(self, size: int) -> None:
        self.held, self.at = self.held[size:], self.at + size


@dataclass
class Found:
    """A record, or (with ``error``) a gap of bytes that hold none."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    error: str | None = None


def parse_record(data: bytes) -> tuple[dict[str, str], int, int]:
    """Headers of the record at the start of ``data``, and where its block begins and ends. ValueError if it is damaged."""
    version = VERSION_LINE.match(data)
    head = data.find(b"\r\n\r\n")
    if not version or head < 0:
        raise ValueError("no complete record header")
    headers = {}
    for line in data[version.end() : head].split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("header line without a colon")
        headers[name.decode("utf-8", "replace").strip().lower()] = value.decode("utf-8", "replace").strip()
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    return headers, head + 4, head + 4 + int(headers["content-length"])


def check_block(headers: dict[str, str], block: bytes) -> None:
    """ValueError if the record gives a SHA-256 digest that its block does not have."""
    digest = headers.get("warc-block-digest", "")
    if digest.startswith("sha256:") and digest[7:].lower() != hashlib.sha256(block).hexdigest():
        raise ValueError("block digest differs")


class DamagedMember(ValueError):
    """A gzip member that is cut off or fails a check; ``data`` is what could be uncompressed before that."""

    def __init__(self, reason: str, data: bytes):
        super().__init__(reason)
        self.data = data


def _member(source: Source) -> tuple[bytes, int]:
    """The uncompressed gzip member at the source's position and its compressed size."""
    inflate, parts, used = zlib.decompressobj(31), [], 0
    while not inflate.eof:
        if used == len(source.held) and not source.more():
            raise DamagedMember("compressed member is cut off", b"".join(parts))
        piece, before = source.held[used : used + READ_BYTES], inflate.copy()
        try:
            parts.append(inflate.decompress(piece))
        except zlib.error as failure:
            try:  # once more byte by byte, up to the damage
                for at in range(len(piece)):
                    parts.append(before.decompress(piece[at : at + 1]))
            except zlib.error:
                pass
            raise DamagedMember(str(failure), b"".join(parts)) from failure
        used += len(piece) - len(inflate.unused_data)
        if not used and not parts[0]:
            raise ValueError("no compressed member")
    return b"".join(parts), used


def _whole(data: bytes) -> tuple[Found, int]:
    """The record at the start of ``data`` and where it ends. ValueError if any check fails."""
    headers, start, end = parse_record(data)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    block = data[start:end]
    check_block(headers, block)
    return Found(0, 0, headers, block), end + 4


def _records(source: Source) -> tuple[int, Iterable[Found]]:
    """Size in the file and records of what lies at the source's position: a gzip member or one uncompressed record.

    ValueError if it holds no intact record.
    """
    if source.held.startswith(MEMBER[:2]):
        data, size = _member(source)
        try:
            first, end = _whole(data)
        except ValueError:
            found = list(salvage(io.BytesIO(data)))
            if all(f.error for f in found):
                raise
            return size, found
        return size, [first] if end == len(data) else chain([first], salvage(io.BytesIO(data[end:])))
    while b"\r\n\r\n" not in source.held and not VERSION_LINE.search(source.held, 1) and source.more():
        pass
    end = parse_record(source.held)[2] + 4
    if source.size is not None and source.at + end > source.size:
        raise ValueError("record is longer than the rest of the file")
    source.has(end)
    record, size = _whole(source.held)
    return size, [record]


def salvage(stream: BinaryIO, size: int | None = None) -> Iterator[Found]:
    """All intact records of an archive, compressed or not, and the gaps between them.

    Records and gaps inside one gzip member all have that member's offset and length. A member is uncompressed in memory. One that is
    cut off or fails its checksum gives the intact records before the damage, with length 0, and is a gap otherwise. With the
    ``size`` of the archive, a damaged length that points behind its end costs no reading.

    Where a check fails, the search goes on at the next gzip member or version line from which a whole record can
    be read. The bytes passed over become one gap that names the first failure.
    """
    source = Source(stream, size)
    gap: Found | None = None
    while source.has(1):
        source.has(len(VERSION))
        try:
            taken, records = _records(source)
        except (ValueError, zlib.error) as failure:
            for found in salvage(io.BytesIO(failure.data)) if isinstance(failure, DamagedMember) else ():
                if not found.error:
                    found.offset, found.length = source.at, 0
                    yield found
            gap = gap or Found(source.at, 0, error=str(failure))
            while True:  # on to the next place where a record may begin
                places = [source.held.find(MEMBER, 1)]
                places += [m.start() for m in [VERSION_LINE.search(source.held, 1)] if m]
                places = [p for p in places if p > 0]
                if places:
                    source.skip(min(places))
                    break
                source.skip(max(len(source.held) - len(VERSION), 0))
                if not source.more():
                    source.skip(len(source.held))
                    break
            continue
        if gap:
            gap.length = source.at - gap.offset
            yield gap
            gap = None
        for found in records:
            found.offset, found.length = source.at, taken
            yield found
        source.skip(taken)
    if gap:
        gap.length = source.at - gap.offset
        yield gap


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read every archive under ``path``, passing over damage.

    Returns a row per record and per gap: ``file``, ``offset`` and ``length`` in it, ``headers`` (names in lower case),
    ``payload`` (for HTTP records what follows the HTTP headers) and ``error``, which is null for records and tells for a
    gap why its first byte could not be read. Files are streamed, one record or gzip member at a time in memory; an empty file has no rows.
    """

    def parse(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["file", "offset", "length", "headers", "payload", "error"]
        for file, length in (row for batch in batches for row in zip(batch["path"], batch["length"])):
            rows, size = [], 0
            files, name = _locate(file)
            # The parser undoes the compression itself, member by member.
            with files.open_input_stream(name, compression=None) as stream:
                for found in salvage(stream, int(length)):
                    payload = found.block
                    if found.headers.get("content-type", "").startswith("application/http"):
                        payload = payload.partition(b"\r\n\r\n")[2]
                    rows.append((file, found.offset, found.length, found.headers, payload, found.error))
                    size += len(payload)
                    if size > 8_000_000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "length")
    return files.mapInPandas(
        parse, "file string, offset long, length long, headers map<string,string>, payload binary, error string"
    )


def plan_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Decide which pages are stored whole and which only refer to an earlier copy.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is an empty payload. Among equal payloads of at least
    ``min_bytes`` the page with the smallest id is stored and the others refer to it. Adds ``payload``,
    ``digest`` (SHA-256) and ``refers_to``, null for stored pages; other columns are dropped. Pages without an id are always stored,
    and so is every row that has the smallest id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    known = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = known.filter(F.length("payload") >= min_bytes)
    first = stage(large.groupBy("digest").agg(F.min("page_id").alias("__first"), F.count("*").alias("__n")).filter("__n > 1"))
    refers = F.when((F.col("page_id") != F.col("__first")) & (F.length("payload") >= min_bytes), F.col("__first"))
    return known.join(first, "digest", "left").withColumn("refers_to", refers).drop("__first", "__n")


def write_archives(pages: DataFrame, path: str, file_bytes: int = 256_000_000) -> DataFrame:
    """Write pages from ``plan_revisits`` as archives under ``path``, each record compressed by itself.

    Every task writes files of about ``file_bytes``. A file gets its final name once it is whole, and a task that runs again
    replaces its own files, so a lost executor leaves no doubles. Returns the files with their number of records. Repeated pages are
    written each time; a page without an id has a record whose name ends without one.
    """

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = TaskContext.get()
        files, folder = _locate(path)
        files.create_dir(folder, recursive=True)
        out, number, size, records, done = None, 0, 0, 0, []

        def close() -> None:
            nonlocal out
            out.close()
            name = f"{folder}/part-{context.partitionId():06d}-{number:04d}.warc.gz"
            files.move(f"{folder}/.writing-{context.taskAttemptId()}-{number}", name)
            done.append((name, records))
            out = None

        for batch in batches:
            for page in batch.itertuples():
                if out is None:
                    out, size, records = files.open_output_stream(f"{folder}/.writing-{context.taskAttemptId()}-{number}", compression=None), 0, 0
                revisit = not pd.isna(page.refers_to)
                block = HTTP if revisit else HTTP + page.payload
                headers = {
                    "WARC-Type": "revisit" if revisit else "response",
                    "WARC-Record-ID": f"<urn:page:{page.page_id or ''}>",
                    "WARC-Target-URI": re.sub(r"\s", "%20", page.url or ""),
                    "WARC-Date": "1970-01-01T00:00:00Z",
                    "Content-Type": "application/http; msgtype=response",
                    "WARC-Payload-Digest": f"sha256:{page.digest}",
                    "WARC-Payload-Length": str(len(page.payload)),
                    "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
                }
                if revisit:
                    headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{page.refers_to}>"}
                member = gzip.compress(record_bytes(headers, block), 6, mtime=0)
                out.write(member)
                size, records = size + len(member), records + 1
                if size >= file_bytes:
                    close()
                    number += 1
        if out is not None:
            close()
        yield pd.DataFrame(done, columns=["file", "records"])

    # As numbers, ids would turn into floats wherever one is missing.
    ids = {c: F.col(c).cast("string") for c in ("page_id", "refers_to")}
    return pages.withColumns(ids).select("page_id", "url", "payload", "digest", "refers_to").mapInPandas(write, "file string, records long")


def page_records(archives: DataFrame) -> DataFrame:
    """What archives from ``write_archives`` hold of each page; payloads that are stored are measured anew.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. A revisit's size and digest
    are those that its record states. Gaps have no row, and pages without an id have a null one.
    """
    stored = F.col("headers")["warc-type"] == "response"

    def number(name: str) -> Column:
        return F.regexp_extract(F.col("headers")[name], r"(-?\d+)>$", 1).try_cast("long")

    return archives.filter(F.col("error").isNull()).select(
        number("warc-record-id").alias("page_id"),
        F.when(stored, F.length("payload")).otherwise(F.col("headers")["warc-payload-length"].cast("long")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256))
        .otherwise(F.replace(F.col("headers")["warc-payload-digest"], F.lit("sha256:"), F.lit("")))
        .alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        F.when(~stored, number("warc-refers-to")).alias("refers_to"),
    )
