"""Passages of a hundred bytes or more that also occur earlier in the corpus.

A cover sample of text positions stands for all suffixes: every hundred-byte window has one sampled
position, chosen by its content, so equal windows have theirs at the same offset. Sampled suffixes are
sorted into buckets by the bytes they start with. The longer part of a window lies before or after its
sample's bytes, so a suffix that shares neither side with another of its bucket can't repeat and is
dropped. If all the windows that a sample stands for are met again, its hash tells. For the others, one
bucket at a time, the windows around the sample are compared in the order of the corpus. A phrase
shorter than a window can put very many different suffixes into one bucket; the windows of such a
bucket are dealt out by their own bytes, so no bucket's distinct windows are many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 100
#: Bytes by which suffixes are put into buckets: a power of two.
GRAM = 32
CHUNK = 4 << 20
#: Buckets of this many suffixes or more are dealt out by window.
CROWDED = 1000
#: Contexts and windows that a task remembers to recognise repeats before they are shuffled.
KNOWN = 500_000
#: States of a sample.
PLAIN, CROWD, WHOLE = range(3)
POSITION_BITS = np.uint64((1 << 23) - 1)


def cover_sample(data: bytes) -> tuple[np.ndarray, ...]:
    """Sampled positions of a text, the hash of the gram at each, the first and last window that it stands
    for, and 16 bits each of the hashes of the grams before and after. Texts shorter than a window have none."""
    found = []
    for at in range(0, len(data) - WINDOW + 1, CHUNK):
        part = np.frombuffer(data[at : at + CHUNK + WINDOW - 1], "u1")
        grams, width = part.astype("u8") + np.uint64(1), 1
        while width < GRAM:
            grams = grams[:-width] * np.uint64(0x9E3779B97F4A7C15 ^ width << 20) + grams[width:]
            grams ^= grams >> np.uint64(31)
            width *= 2
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        # The smallest gram of each window; the leftmost of equal ones.
        least, width, span = (grams & ~POSITION_BITS) | np.arange(len(grams), dtype="u8"), 1, WINDOW - GRAM + 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[: len(least) - span + width], least[span - width :])
        places = (least & POSITION_BITS).astype("i8")
        first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        last = np.append(first[1:], len(places)) - 1
        at_gram = places[first]
        before, after = grams[np.maximum(at_gram - GRAM, 0)], grams[np.minimum(at_gram + GRAM, len(grams) - 1)]
        sides = (before >> np.uint64(48) << np.uint64(16) | after >> np.uint64(48)).astype("i8")
        found.append((at_gram + at, grams[at_gram].view("i8"), first + at, last + at, sides))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else tuple(np.empty((5, 0), "i8"))


def shares_a_side(grams: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Whether another sample has the same gram and the same bytes before it, or the same after it. Equal
    windows always do: at least ``GRAM`` bytes of a window lie on one side of its gram."""
    shared = np.zeros(len(grams), bool)
    for side in (sides >> 16 & 0xFFFF, sides & 0xFFFF):
        _, which, times = np.unique(grams ^ side << 20, return_inverse=True, return_counts=True)
        shared |= times[which] > 1
    return shared


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def repeated_samples(docs: DataFrame) -> DataFrame:
    """What may repeat, or does: ``doc_id`` and the bytes from ``first`` to ``stop``, with their ``state``. A
    ``WHOLE`` one is known to occur earlier. Others are the windows around a sample that shares its ``gram`` and
    a side of it with different text; those in the ``CROWD`` have a gram of ``CROWDED`` samples or more."""
    names = ["gram", "doc_id", "first", "stop", "state", "sides", "digest"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int8(), pa.int32(), pa.int64()]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that has sent a crowd of one gram knows it for crowded. Further ones need no counting
        # and go to any task. So do passages that the task has met in a document of no larger id, in one row
        # for as long as they go on.
        times: dict[int, int] = {}
        known: dict[int, int] = {}
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = (text.as_py() or "").encode()
                _, grams, firsts, lasts, sides = cover_sample(data)
                rows, repeats = [], []
                for gram, first, last, side in zip(grams.tolist(), firsts.tolist(), lasts.tolist(), sides.tolist(), strict=True):
                    stop = last + WINDOW
                    digest = xxhash.xxh3_64_intdigest(data[first:stop]) - (1 << 63)
                    if known.get(digest, doc_id + 1) <= doc_id:
                        repeats.append((first, stop))
                        continue
                    known[digest] = doc_id
                    times[gram] = n = times.get(gram, 0) + 1
                    rows.append((gram, first, stop, PLAIN, side, digest) if n <= CROWDED else (hash((doc_id, first)), first, stop, CROWD, side, digest))
                rows += [(hash((doc_id, start)), start, stop, WHOLE, 0, start) for start, stop in merged(repeats)]
                for memory in (times, known):
                    if len(memory) > KNOWN:
                        memory.clear()
                if rows:
                    grams, firsts, stops, states, sides, digests = zip(*rows, strict=True)
                    sides = np.array(sides, "u4").view("i4")
                    columns = [grams, [doc_id] * len(rows), firsts, stops, states, sides, digests]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    def compared(rows: pa.RecordBatch, crowded: np.ndarray) -> pa.RecordBatch:
        """The rows to pass on, given all of a gram or a part of a crowd."""
        grams, sides, digests = (rows.column(i).to_numpy() for i in (0, 5, 6))
        states = np.where(crowded & (rows.column(4).to_numpy() == PLAIN), CROWD, rows.column(4).to_numpy())
        # Rows are in the order of the corpus: all but the first of equal ones repeat.
        again = np.ones(len(grams), bool)
        again[np.unique(grams * 3 ^ digests, return_index=True)[1]] = False
        states[again] = WHOLE
        kept, different = states != PLAIN, np.flatnonzero(states == PLAIN)
        kept[different] = shares_a_side(grams[different], sides[different].astype("i8"))
        columns = [*rows.columns[:4], pa.array(states, pa.int8())]
        return pa.RecordBatch.from_arrays(columns, names[:5]).filter(pa.array(kept))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come by gram. Those of the last gram wait for the next batch until they are a crowd.
        held, crowd = None, None
        for batch in (b for b in batches if b.num_rows):
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
            grams = rows.column(0).to_numpy()
            starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
            sizes = np.diff(np.append(starts, len(grams)))
            crowded = sizes >= CROWDED
            crowded[0] |= grams[0] == crowd
            crowd = grams[-1] if crowded[-1] else None
            done = len(grams) if crowded[-1] else starts[-1]
            held = rows.slice(done)
            yield compared(rows.slice(0, done), np.repeat(crowded, sizes)[:done])
        if held is not None:
            yield compared(held, np.zeros(held.num_rows, bool))

    schema = "gram long, doc_id long, first int, stop int, state tinyint"
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(sample, f"{schema}, sides int, digest long")
    return rows.repartition("gram").sortWithinPartitions("gram", "doc_id", "first").mapInArrow(shared, schema)


def bucketed_contexts(docs: DataFrame) -> DataFrame:
    """What is compared within each bucket (``gram``): ``doc_id``, the bytes from ``first`` to ``stop``,
    and those bytes as ``context``. A single window of a crowded gram has a hash for its context; a
    passage already known to repeat has none, and may be in any bucket."""
    samples = repeated_samples(docs).groupBy("doc_id").agg(F.collect_list(F.struct("gram", "first", "stop", "state")).alias("samples"))
    names = ["gram", "doc_id", "first", "stop", "context"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Documents come by id, so a window seen before repeats.
        seen: set[bytes] = set()
        for batch in batches:
            for doc_id, text, samples in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                if not samples.is_valid:
                    continue
                data, rows, repeats = (text.as_py() or "").encode(), [], []
                for first, stop, gram, state in sorted((r["first"], r["stop"], r["gram"], r["state"]) for r in samples.as_py()):
                    if state == WHOLE:
                        repeats.append((first, stop))
                    elif stop > len(data):
                        pass  # sampled from another row with this id
                    elif state == PLAIN:
                        rows.append((gram, doc_id, first, stop, data[first:stop]))
                    else:
                        for i in range(first, stop - WINDOW + 1):
                            window = xxhash.xxh3_128_digest(data[i : i + WINDOW])
                            if window in seen:
                                repeats.append((i, i + WINDOW))
                            else:
                                seen.add(window)
                                rows.append((int.from_bytes(window[:8], "little", signed=True), doc_id, i, i + WINDOW, window[8:]))
                rows += [(hash((doc_id, start)), doc_id, start, end, None) for start, end in merged(repeats)]
                if len(seen) > KNOWN:
                    seen.clear()
                columns = zip(*rows, strict=True) if rows else [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    # No filter and an outer join, so that this shuffle of the texts also serves when they are cut.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(samples, "doc_id", "left")
    return texts.sortWithinPartitions("doc_id").mapInArrow(contexts, "gram long, doc_id long, first int, stop int, context binary")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (byte ranges, end exclusive, not merged) of passages that also start
    earlier: in a document with a smaller id, or before in the same one."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, seen = None, set()
        for batch in batches:
            ids, spans = [], []
            for gram, doc_id, first, stop, context in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if context is None:
                    ids.append(doc_id)
                    spans.append({"start": first, "end": stop})
                    continue
                if gram != bucket:
                    bucket, seen = gram, set()
                windows = [context[i : i + WINDOW] for i in range(max(1, len(context) - WINDOW + 1))]
                found = []
                for i, window in enumerate(windows, first):
                    if window in seen:
                        found.append((i, i + WINDOW))
                    seen.add(window)
                for start, end in merged(found):
                    ids.append(doc_id)
                    spans.append({"start": start, "end": end})
            kind = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(spans, kind)], ["doc_id", "span"])

    ordered = bucketed_contexts(docs).repartition("gram").sortWithinPartitions("gram", "doc_id", "first")
    found = ordered.mapInArrow(compare, "doc_id long, span struct<start:int,end:int>")
    return found.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``removed`` (merged byte
    ranges) of every row of ``docs`` (``doc_id``, ``text``; more columns are left out). Null and empty
    texts, and texts under a hundred bytes, lose nothing; nor do documents without an id. Rows that
    repeat an id lose what any of them would."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<array<int>>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(", ")]
        for batch in batches:
            columns: list[list] = [[] for _ in names]
            for doc_id, text, found in zip(*batch.columns, strict=True):
                data = (text.as_py() or "").encode()
                gone = [(a, min(b, len(data))) for a, b in merged([(s["start"], s["end"]) for s in found.as_py() or []]) if a < len(data)]
                digest, at = hashlib.sha256(), 0
                for start, end in gone:
                    digest.update(data[at:start])
                    at = end
                digest.update(data[at:])
                row = (doc_id.as_py(), len(data), sum(b - a for a, b in gone), len(gone), digest.hexdigest(), [list(g) for g in gone])
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
            kinds = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.join(repeated_spans(docs), "doc_id", "left").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document of the ``documents`` table keeps without repeated passages."""
    return remove_repeated(spark.read.parquet(f"{folder}/documents.parquet"))
