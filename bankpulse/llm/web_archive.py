"""Web archives packaged as ZIP files: write pages as WARC records, and read records by byte range."""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import broadcast_if_small
from ..session import cut_lineage, shared_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
END, END64, LOCATOR64, ENTRY = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02"
TASK_BYTES, MOST_TASKS = 4 << 20, 50_000  # compressed bytes that a task reads back
FULL_16, FULL_32 = 0xFFFF, 0xFFFFFFFF
RECORD_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long, payload binary")


def open_file(uri: str, write: bool = False) -> BinaryIO:
    """Open a file of any store that Arrow knows, by URI or local path."""
    store, path = fs.FileSystem.from_uri(uri)
    if write:
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        return store.open_output_stream(path)
    return store.open_input_file(path)


def _read_at(file: BinaryIO, start: int, length: int) -> bytes:
    file.seek(start)
    return file.read(length)


def stored_members(file: BinaryIO) -> dict[str, tuple[int, int]]:
    """Start and length of the data of every stored member of a ZIP file.

    Reads the end record, the ZIP64 records if there are any, the central directory, and each
    member's own header, whose extra fields may differ in length. Compressed members are left out:
    ranges of them can't be read.
    """
    file.seek(0, 2)
    size = file.tell()
    tail_start = max(0, size - 22 - FULL_16 - 20)
    tail = _read_at(file, tail_start, size - tail_start)
    end = tail.rfind(END)
    while end >= 0 and (end + 22 > len(tail) or end + 22 + struct.unpack_from("<H", tail, end + 20)[0] != len(tail)):
        end = tail.rfind(END, 0, end)
    if end < 0:
        raise ValueError("not a ZIP file: no end record")
    length, start = struct.unpack_from("<LL", tail, end + 12)
    directory_end = tail_start + end
    if tail[max(0, end - 20):end][:4] == LOCATOR64:
        at = struct.unpack_from("<Q", tail, end - 20 + 8)[0]
        record = _read_at(file, at, 56)
        if record[:4] != END64:
            raise ValueError("ZIP64 end record is not where its locator says")
        length, start = struct.unpack_from("<QQ", record, 40)
        directory_end = at
    shift = directory_end - start - length  # bytes that stand before the archive
    directory, at, members = _read_at(file, start + shift, length), 0, {}
    while at < len(directory):
        if directory[at:at + 4] != ENTRY:
            raise ValueError("broken central directory")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<LLHHH", directory, at + 20)
        header = struct.unpack_from("<L", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == FULL_32 else plain
                packed = next(wide) if packed == FULL_32 else packed
                header = next(wide) if header == FULL_32 else header
            extra = extra[4 + n:]
        if method == zipfile.ZIP_STORED:
            own_name, own_extra = struct.unpack("<HH", _read_at(file, header + shift + 26, 4))
            members[name] = (header + shift + 30 + own_name + own_extra, plain)
        at += 46 + n_name + n_extra + n_comment
    return members


def _base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, written: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, whose length field tells the payload's size."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {"WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": f"<urn:page:{'none' if page_id is None else page_id}>",
            "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
            "WARC-Date": written, "WARC-Payload-Digest": f"sha1:{_base32_sha1(payload)}",
            "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as WARC records into ZIP-packaged archives under ``folder``.

    Each partition becomes one archive with a gzipped record per page and an index of their places,
    both stored without further compression. Of records with equal payloads of at least
    ``min_revisit_bytes`` bytes, the one with the smallest page_id is a response and the others
    revisit it. Rows that repeat that page_id are responses too; a NULL page_id never gives the
    response. Returns ``archive, records``; an archive of a failed attempt is not listed.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    copies = cut_lineage(pages.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
                         .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    revisit = F.when(~F.coalesce(F.col("page_id") == F.col("first"), F.lit(False)), F.col("first"))
    written = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, index, at = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
        with open_file(path, write=True) as file, zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(DATA, "w", force_zip64=True) as data:
                for batch in batches:
                    for page_id, url, html, first in batch.itertuples(index=False):
                        record = gzip.compress(_record(page_id, url, html.encode(), first, written), 6, mtime=0)
                        data.write(record)
                        index.append(f"{url or '-'}".replace(" ", "%20").replace("\n", "%0A") + " "
                                     + re.sub(r"\D", "", written) + " " + json.dumps({"offset": at, "length": len(record)}))
                        at += len(record)
            archive.writestr(INDEX, "\n".join(index))
        yield pd.DataFrame({"archive": [path], "records": [len(index)]})

    return cut_lineage(pages.join(broadcast_if_small(copies), "digest", "left").select(F.col("page_id").cast("string"), "url", "html", revisit.cast("string").alias("first"))
                       .mapInPandas(write, "archive string, records long"))


def _headers(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode().split("\r\n")[1:])}


def _parsed(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    head = _headers(head)
    http, _, payload = block[:int(head["content-length"])].partition(b"\r\n\r\n")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(\d+|-\d+)>", head.get(name, ""))) else None
    digest = head["warc-payload-digest"].partition(":")[2]
    if head["warc-type"] == "response" and _base32_sha1(payload) != digest:
        raise ValueError(f"payload of {head['warc-record-id']} does not match its digest")
    return (page("warc-record-id"), head.get("warc-target-uri"), int(_headers(http)["content-length"]), digest,
            head["warc-type"], page("warc-refers-to"), payload if head["warc-type"] == "response" else None)


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record of the archives in column ``archive`` without extracting them.

    The indexes give each record's byte range; ranges are dealt out in order, so a large archive is
    read by many tasks. Returns ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, payload``; the payload of a revisit is NULL, its size and digest are those of the full payload.
    """
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["archive"]):
            with open_file(path) as file:
                members = stored_members(file)
                start, length = members[INDEX]
                entries = [json.loads(x.split(" ", 2)[2]) for x in _read_at(file, start, length).decode().split("\n") if x]
            yield pd.DataFrame({"archive": path, "start": [members[DATA][0] + x["offset"] for x in entries],
                                "length": [x["length"] for x in entries]})

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for path, some in batch.groupby("archive"):
                with open_file(path) as file:
                    for at in range(0, len(some), 500):
                        part = some.iloc[at:at + 500]
                        found = zip(*(_parsed(gzip.decompress(_read_at(file, int(s), int(n))))
                                      for s, n in zip(part["start"], part["length"])))
                        yield pd.DataFrame({name: pd.array(values, "Int64") if name in ("page_id", "refers_to") else values
                                            for name, values in zip(columns, found)})

    ranges = cut_lineage(archives.select("archive").mapInPandas(places, "archive string, start long, length long"))
    size = ranges.agg(F.sum("length")).first()[0] or 0
    tasks = int(min(1 + size // TASK_BYTES, MOST_TASKS))
    return ranges.repartitionByRange(tasks, "archive", "start").sortWithinPartitions("archive", "start").mapInPandas(records, RECORD_SCHEMA)


def archive_round_trip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, then read the records' headers back."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return read_archives(write_archives(pages, shared_dir(spark, "web-archives"))).drop("payload", "url")
