"""WARC archives of web pages, compressed record by record with a dictionary of their own.

Each archive starts with a skippable frame that holds a Zstandard dictionary trained on records of
the same collection; every record is a frame of its own, so one record can be read at its offset.
A page whose payload was seen before is written as a revisit that refers to the first one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import time
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatkit.llm.storage import (
    BLOCK_BYTES,
    DICTIONARY_MAGIC,
    ROW_END,
    dictionary_of,
    frames,
    read_files,
    sampled,
    skippable,
    trained_dictionary,
    write_blocks,
)

DICTIONARY_BYTES = 64 << 10
#: Pages, about, that the dictionary is trained on, picked by a hash of their id.
DICTIONARY_PAGES = 1000
PAGE_URN = "urn:x-page:"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(kind: str, page_id: int | None, block: bytes, date: str, **headers: str | None) -> bytes:
    own = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        **{name.replace("_", "-"): value for name, value in headers.items() if value is not None},
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in own.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    """The record of one page: a response, or with ``first_id`` a revisit of that page's payload.
    White space and control characters in the address are percent-encoded; a null one is left out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    common = {
        "WARC_Target_URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC_Payload_Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    }
    if first_id is None:
        return _record("response", page_id, http.encode() + payload, date, **common)
    common |= {"WARC_Profile": IDENTICAL, "WARC_Refers_To": f"<{PAGE_URN}{first_id}>"}
    return _record("revisit", page_id, http.encode(), date, **common)


def with_first_copy(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds ``first_id``: for a page whose payload has at least ``least_bytes`` bytes and equals
    that of a page with a smaller id, the smallest such id, else null."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(payload).alias("digest"))
    firsts = (
        pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("smallest"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = pages.join(firsts, "digest", "left")
    return joined.select("page_id", "url", "html", F.when(F.col("page_id") > F.col("smallest"), F.col("smallest")).alias("first_id"))


def write_warc(pages: DataFrame, least_bytes: int = 0) -> str:
    """Archives every row of ``pages`` (``page_id``, ``url``, ``html``; more columns are left out)
    and returns the folder. A null html is an empty payload. Repeated rows of the page that
    others refer to are all responses; a page without an id is a response. An empty table gives a
    folder without records."""
    pages = pages.select("page_id", "url", "html")
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    sample = sampled(pages, DICTIONARY_PAGES).collect()
    records = sorted(page_record(r["page_id"], r["url"], (r["html"] or "").encode(), None, date) for r in sample)
    dictionary = trained_dictionary(records, DICTIONARY_BYTES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary_of(dictionary))
        block = bytearray(head := skippable(DICTIONARY_MAGIC, dictionary))
        done = lambda: pa.RecordBatch.from_arrays([pa.array([bytes(block) + ROW_END], pa.binary())], ["block"])
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                page_id, url, html, first_id = row
                block += compressor.compress(page_record(page_id, url, (html or "").encode(), first_id, date))
                if len(block) > BLOCK_BYTES:
                    yield done()
                    block = bytearray(head)
        if len(block) > len(head):
            yield done()

    return write_blocks(pages.sparkSession, with_first_copy(pages, least_bytes).mapInArrow(pack, "block binary"), "warc")


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:] if ": " in line)


def records_in(content: bytes) -> Iterator[dict]:
    """Every record of one archive. Of a response, the payload's digest is checked."""
    data, reader = memoryview(content), zstandard.ZstdDecompressor()
    number = lambda urn: int(urn.strip("<>").removeprefix(PAGE_URN) or -1) if urn else None
    for magic, start, end in frames(data):
        if magic == DICTIONARY_MAGIC:
            reader = zstandard.ZstdDecompressor(dict_data=dictionary_of(bytes(data[start:end])))
        elif magic & 0xFFFFFFF0 != 0x184D2A50:
            head, _, block = reader.decompress(data[start:end]).partition(b"\r\n\r\n")
            own = _headers(head)
            http, _, payload = block[: int(own["Content-Length"])].partition(b"\r\n\r\n")
            digest = own["WARC-Payload-Digest"].removeprefix("sha1:")
            if own["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"the payload of {own['WARC-Record-ID']} differs from its digest")
            named = own["WARC-Record-ID"] != f"<{PAGE_URN}>"
            yield {
                "page_id": number(own["WARC-Record-ID"]) if named else None,
                "payload_bytes": int(_headers(http)["Content-Length"]),
                "payload_digest": digest,
                "record_type": own["WARC-Type"],
                "refers_to": number(own.get("WARC-Refers-To")),
                "url": own.get("WARC-Target-URI"),
                "offset": start,
                "payload": payload if own["WARC-Type"] == "response" else None,
            }


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record: page, payload size and digest, record type, the page a revisit refers
    to, address, archive file and offset, and with ``payloads`` the payload of responses."""
    fields = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    fields += [("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("offset", pa.int64())]
    fields += [("payload", pa.binary())] * payloads + [("file", pa.string())]
    schema = pa.schema(fields)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = []
                for record in records_in(content.as_py()):
                    rows.append({name: file if name == "file" else record[name] for name in schema.names})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    names = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return read_files(spark, path).mapInArrow(unpack, ", ".join(f"{name} {names[kind]}" for name, kind in fields))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives the ``pages`` table and lists the records that the archives hold."""
    return read_warc(spark, write_warc(spark.read.parquet(f"{folder}/pages.parquet")), payloads=False)
