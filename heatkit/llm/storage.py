"""Binary files written and read through Spark's own sources.

The text writer puts a row's bytes to a file as they are and ends the row with a newline. A row
that ends in the header of a one-byte Zstandard skippable frame turns that newline into the
frame's content, so the file as a whole is a valid Zstandard stream. Files thus go through
Spark's commit protocol to any file system Spark can write, and a lost task is simply redone.
"""

from __future__ import annotations

import ctypes
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatkit.session import new_run_dir, state_path

DICTIONARY_MAGIC = 0x184D2A5D
INDEX_MAGIC = 0x184D2A5E
FILLER_MAGIC = 0x184D2A50
BLOCK_BYTES = 4 << 20
BLOCKS_PER_FILE = 8


def release_memory() -> None:
    """Gives freed memory back to the system, where the C library can. Python workers outlive their task, and
    what one stage freed but kept is missing in the next."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


#: Ends a row: the writer's newline is this frame's single byte.
ROW_END = struct.pack("<II", FILLER_MAGIC, 1)


def sampled(rows: DataFrame, about: int) -> DataFrame:
    """About ``about`` distinct rows of a table of any size (all of a smaller one; fewer where rows
    repeat), picked by a hash of all columns: the same rows each time. For fitting dictionaries,
    never for results."""
    share = min(1.0, about / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(1_000_000)) < int(1_000_000 * share) + 1).distinct()


def stored(rows: DataFrame, kind: str) -> DataFrame:
    """``rows`` computed once, written as Parquet to a new folder under the shared state folder, and
    read from there: later steps neither repeat the work before it nor lose it with an executor."""
    path = new_run_dir(state_path(rows.sparkSession, kind))
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_blocks(spark: SparkSession, blocks: DataFrame, kind: str) -> str:
    """Writes a one-column DataFrame of binary blocks, each ending in ``ROW_END``, to a new
    folder under the shared state folder and returns that folder. A file holds at most
    ``BLOCKS_PER_FILE`` blocks, so that a reader can take a file whole."""
    path = new_run_dir(state_path(spark, kind))
    column = F.col(blocks.columns[0]).cast("string")
    blocks.select(column.alias("value")).write.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(path)
    return path


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``content`` of each file of a folder written by ``write_blocks``."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def trained_dictionary(samples: list[bytes], size: int) -> bytes:
    """A Zstandard dictionary learnt from ``samples``. Too few or too uniform samples can't be
    trained on; their own bytes then serve as a raw dictionary (empty without any)."""
    samples = [s for s in samples if s]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def dictionary_of(data: bytes) -> zstandard.ZstdCompressionDict | None:
    """None for fewer than 8 bytes, which the library takes for no dictionary."""
    return zstandard.ZstdCompressionDict(data) if len(data) >= 8 else None


def frames(data: memoryview) -> Iterator[tuple[int, int, int]]:
    """``(magic, start, end)`` of every frame of a Zstandard stream, found by its block headers
    without decompressing. A skippable frame's start is that of its content."""
    at = 0
    while at < len(data):
        magic = int.from_bytes(data[at : at + 4], "little")
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            end = at + 8 + int.from_bytes(data[at + 4 : at + 8], "little")
            yield magic, at + 8, end
        else:
            head = bytes(data[at : at + 18])
            end, last = at + zstandard.frame_header_size(head), False
            while not last:
                header = int.from_bytes(data[end : end + 3], "little")
                last = bool(header & 1)
                end += 3 + (1 if header >> 1 & 3 == 1 else header >> 3)
            end += 4 * zstandard.get_frame_parameters(head).has_checksum
            yield magic, at, end
        at = end
