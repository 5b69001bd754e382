"""Token ids as compressed binary files with access to single documents.

A file is a sequence of blocks. Each block starts with two Zstandard skippable frames: the shared
dictionary, then an index (SHA-256 of the dictionary, and per document its id, compressed length
and token count). One frame per document follows, holding its ids as little-endian unsigned
integers. A reader finds a document by the index and decompresses that frame alone. Blocks and
files are in ascending order of the document id.
"""

from __future__ import annotations

import functools
import hashlib
import os
import string
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heatkit.llm.storage import (
    BLOCK_BYTES,
    DICTIONARY_MAGIC,
    INDEX_MAGIC,
    ROW_END,
    dictionary_of,
    frames,
    read_files,
    sampled,
    skippable,
    trained_dictionary,
    write_blocks,
)
from heatkit.session import materialize

END_ID = 2
DICTIONARY_BYTES = 64 << 10
#: Documents, about, that the dictionary is trained on, picked by a hash of their id.
DICTIONARY_DOCUMENTS = 1000
CACHED_WORDS = 1_000_000
#: A word that the tokenizer turns into one id, put between words that are encoded together.
SEPARATOR = "\x00"


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer: bytes) -> Callable[[list[str]], list[np.ndarray]]:
    """Encodes texts by their words, keeping the ids of words already seen.

    Holds for tokenizers that drop white space and never merge across it. Each distinct word is
    encoded once, together with others between separators. A Python worker keeps the encoder, and
    so its words, from one task to the next."""
    model = Tokenizer.from_str(tokenizer.decode())
    model.encode_special_tokens = False
    separator = model.encode(SEPARATOR, add_special_tokens=False).ids
    assert len(separator) == 1, "the tokenizer gives the separator several ids"
    letters = [model.encode(x, add_special_tokens=False).ids for x in (string.ascii_letters.upper(), string.ascii_letters.lower())]
    folded = letters[0] == letters[1]
    known: dict[bytes, bytes] = {}

    def learn(words: list[bytes]) -> None:
        plain = [w for w in words if b"\x00" not in w]
        for at in range(0, len(plain), 500):
            some = plain[at : at + 500]
            text = f" {SEPARATOR} ".join(w.decode() for w in some)
            ids = np.array(model.encode(text, add_special_tokens=False).ids, "<u4")
            cuts = np.flatnonzero(ids == separator[0])
            starts, data = [0, *(cuts + 1).tolist()], ids.tobytes()
            known.update((w, data[4 * a : 4 * b]) for w, a, b in zip(some, starts, [*cuts.tolist(), len(ids)], strict=True))
        for w in set(words).difference(plain):
            known[w] = np.array(model.encode(w.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def encode(texts: list[str]) -> list[np.ndarray]:
        split = [(t.encode().lower() if folded else t.encode()).split() for t in texts]
        if len(known) > CACHED_WORDS:
            known.clear()
        learn(list(set().union(*split).difference(known)))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4") for words in split]

    return encode


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[tuple[list, list]]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part.column(0).to_pylist(), [t or "" for t in part.column(1).to_pylist()]


def write_token_archive(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> str:
    """Writes the ids of every document of ``docs`` (``doc_id``, ``text``; more columns are left
    out) and returns the folder. Each document ends with ``end_id``; null and empty texts have
    that id alone. Rows with equal ids of the document stay, next to each other; a null id comes
    first. An empty table gives a folder without blocks."""
    spark, docs = docs.sparkSession, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with open(tokenizer_file, "rb") as f:
        tokenizer = f.read()
    sample = sampled(docs, DICTIONARY_DOCUMENTS).select("text")
    texts = sorted(r[0] or "" for r in sample.collect())
    narrow = Tokenizer.from_str(tokenizer.decode()).get_vocab_size() <= 1 << 16 and end_id < 1 << 16
    kind = "<u2" if narrow else "<u4"
    dictionary = trained_dictionary([x.astype(kind).tobytes() for x in word_encoder(tokenizer)(texts)], DICTIONARY_BYTES)
    digest = hashlib.sha256(dictionary).digest()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary_of(dictionary), write_checksum=False)

        def block() -> pa.RecordBatch:
            index = digest + struct.pack("<II", np.dtype(kind).itemsize, len(ids))
            known = np.array([i is not None for i in ids], "u1")
            index += np.array([i or 0 for i in ids], "<i8").tobytes() + known.tobytes()
            index += np.array([len(x) for x in packed], "<u4").tobytes() + np.array(counts, "<u4").tobytes()
            head = skippable(DICTIONARY_MAGIC, dictionary) + skippable(INDEX_MAGIC, index)
            return pa.RecordBatch.from_arrays([pa.array([head + b"".join(packed) + ROW_END], pa.binary())], ["block"])

        ids, packed, counts, size = [], [], [], 0
        for some, texts in _slices(batches):
            for i, found in zip(some, encode(texts), strict=True):
                ids.append(i)
                counts.append(len(found) + 1)
                packed.append(compressor.compress(np.append(found, end_id).astype(kind).tobytes()))
                size += len(packed[-1])
            if size > BLOCK_BYTES:
                yield block()
                ids, packed, counts, size = [], [], [], 0
        if ids:
            yield block()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return write_blocks(spark, ordered.mapInArrow(pack, "block binary"), "token_ids")


def documents_in(content: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """``(doc_id, ids)`` of every document of one file, in order."""
    data, todo, width, reader, shared = memoryview(content), iter(()), 4, None, b""
    for magic, start, end in frames(data):
        if magic == DICTIONARY_MAGIC:
            shared = bytes(data[start:end])
            reader = zstandard.ZstdDecompressor(dict_data=dictionary_of(shared))
        elif magic == INDEX_MAGIC:
            if bytes(data[start : start + 32]) != hashlib.sha256(shared).digest():
                raise ValueError("the dictionary's hash differs from the index")
            width, n = struct.unpack("<II", data[start + 32 : start + 40])
            ids = np.frombuffer(data, "<i8", n, start + 40).tolist()
            known = np.frombuffer(data, "u1", n, start + 40 + 8 * n).tolist()
            todo = iter([i if k else None for i, k in zip(ids, known, strict=True)])
        elif magic & 0xFFFFFFF0 != 0x184D2A50:
            yield next(todo), np.frombuffer(reader.decompress(data[start:end]), f"<u{width}")


def read_token_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids stored before it), ``n_tokens``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and its ``file``."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows, at = [], 0
                for i, ids in documents_in(content.as_py()):
                    rows.append((i, at, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), file))
                    at += len(ids)
                columns = list(zip(*rows, strict=True)) or [()] * 5
                types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], NAMES)

    NAMES = ["doc_id", "start", "n_tokens", "ids_crc32", "file"]
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long, file string"
    rows = materialize(read_files(spark, path).mapInArrow(unpack, schema))
    # One row per file: file names follow the order of the documents.
    files = {r["file"]: r["n"] for r in rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).collect()}
    before = np.cumsum([0, *(files[f] for f in sorted(files))]).tolist()
    offsets = spark.createDataFrame(list(zip(sorted(files), before, strict=False)), "file string, before long")
    joined = rows.join(offsets, "file")
    return joined.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "file")


def document_token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives the token ids of the ``documents`` table and lists what the files hold. The
    tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = write_token_archive(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_archive(spark, path)
