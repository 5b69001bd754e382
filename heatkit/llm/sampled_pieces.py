"""Sampled SentencePiece segmentations that repeat for a row, and their exact decoding.

All ways to cut a word into pieces form a lattice. A forward pass sums the weights of the paths to
each place; walking backwards, every piece is drawn with its share of that sum, so a segmentation
comes with the probability that the model gives it. The random numbers are a function of the row's
key, so a row gets the same pieces in any run, partition or order.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatkit.llm.storage import release_memory

#: Under 1, weights are flatter and segmentations vary more.
SHARPNESS = 1.0
#: Characters of the texts whose words share one set of lattices.
BATCH = 500_000
#: No piece crosses from one of these parts of a text to the next.
PARTS = re.compile(r" *[^ \n]+|\n| +")
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def uniform(keys: np.ndarray) -> np.ndarray:
    """A number below 2^32 for each unsigned 64-bit key, by the SplitMix64 finaliser."""
    x = keys * GOLDEN
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (x >> np.uint64(32)).astype("i8")


class Symbols(dict):
    """For ``str.translate``: characters that are pieces stay, others become their bytes."""

    def __missing__(self, code: int) -> str:
        self[code] = "".join(chr(0xDC00 + b) for b in chr(code).encode())
        return self[code]


class PieceLattice:
    """Lattices of words over the pieces of one model.

    A place is an end within a word; its incoming pieces have cumulated shares, in units of 2^-32, that
    lie between the place's number and the next, so one sorted search draws a piece for many places at once. Places
    are numbered by their distance from the word's start, so one step sums them for all words."""

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = processor.get_piece_size()
        special = [processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) for i in range(n)]
        pieces = [processor.id_to_piece(i).replace("▁", " ") for i in range(n)]
        scores = np.array([processor.get_score(i) for i in range(n)])
        # Merge models score a piece by its negative rank, which is given Zipf's law; others by a log probability.
        self.logs = SHARPNESS * (-np.log(2 - scores) - np.log(np.log(n)) if scores.min() < -1000 else scores)
        self.bytes_of = [b"" if s else p.encode() for p, s in zip(pieces, special, strict=True)]
        ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        if any(len(p) > 1 and "\n" in p or re.search("[^ ] ", p) for p in ids):
            raise ValueError("the model has pieces that span words")
        # A character without a piece is spelt in bytes, which lone surrogates stand for.
        self.symbols = Symbols((ord(p), p) for p in ids if len(p) == 1)
        for value in range(256):
            i = processor.piece_to_id(f"<0x{value:02X}>")
            self.bytes_of[i] = bytes([value])
            ids[chr(0xDC00 + value)] = i
        self.grow(ids)

    def grow(self, ids: dict[str, int]) -> None:
        """Builds the tree of the pieces' beginnings: sorted keys of (node, next character)."""
        nodes = {"": 0}
        for piece in ids:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        steps = sorted((nodes[p[:-1]] << 21 | ord(p[-1]), node, ids.get(p, -1)) for p, node in nodes.items() if p)
        self.steps, self.nodes, self.ids = np.array(steps, "i8").T.copy()

    def pieces_in(self, codes: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, ...]:
        """First and last position and id of every piece found in the characters ``codes``, none of
        them beyond the word's end in ``stops``."""
        at, node, size, found = np.arange(len(codes)), np.zeros(len(codes), "i8"), 0, []
        while len(at):
            keys = node << 21 | codes[at + size]
            step = np.minimum(np.searchsorted(self.steps, keys), len(self.steps) - 1)
            known = self.steps[step] == keys
            at, step = at[known], step[known]
            whole = self.ids[step] >= 0
            found.append((at[whole], at[whole] + size, self.ids[step[whole]]))
            size += 1
            inside = at + size < stops[at]
            at, node = at[inside], self.nodes[step[inside]]
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def lattices(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """The last place of each word (none of them empty), and of all incoming pieces, by place:
        cumulated share, place before the piece (-1 at a word's start) and id."""
        spelt = [w.translate(self.symbols) for w in words]
        sizes = np.fromiter(map(len, spelt), "i8", len(spelt))
        codes = np.frombuffer("".join(spelt).encode("utf-32-le", "surrogatepass"), "u4").astype("i8")
        stops = np.cumsum(sizes)
        distance = np.arange(len(codes)) - np.repeat(stops - sizes, sizes)
        place = np.empty(len(codes), "i8")
        place[np.argsort(distance, kind="stable")] = np.arange(len(codes))
        first, last, ids = self.pieces_in(codes, np.repeat(stops, sizes))
        order = np.argsort(place[last], kind="stable")
        first, ids = first[order], ids[order]
        previous = np.where(distance[first] > 0, place[first - 1], -1)
        counts = np.bincount(place[last], minlength=len(codes))
        edges = np.append(0, np.cumsum(counts))
        # Logarithms of the paths' summed weights; the last one is that of every word's start.
        sums, logs, low = np.zeros(len(codes) + 1), self.logs[ids], 0
        for high in np.cumsum(np.bincount(distance)).tolist():
            own = slice(edges[low], edges[high])
            sums[low:high] = np.logaddexp.reduceat(sums[previous[own]] + logs[own], edges[low:high] - edges[low])
            low = high
        shares = np.exp(sums[previous] + logs - np.repeat(sums[:-1], counts))
        for k in range(1, counts.max()):
            own = edges[:-1][counts > k] + k
            shares[own] += shares[own - 1]
        shares[edges[1:] - 1] = 1
        # Whole numbers, so that a draw does not depend on the other words.
        shares = np.rint(np.minimum(shares, 1) * 2.0**32).astype("i8")
        return place[stops - 1], shares + (np.repeat(np.arange(len(codes)), counts) << 32), previous, ids

    def encode(self, texts: list[str], seeds: np.ndarray) -> list[np.ndarray]:
        """The ids of one sampled segmentation of each text."""
        words = [PARTS.findall(" " + t) if t else [] for t in texts]
        sizes = np.array([len(w) for w in words])
        if not sizes.sum():
            return [np.empty(0, "i4") for _ in texts]
        number_of = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(words)))}
        ends, shares, previous, ids = self.lattices(list(number_of))
        places = ends[np.fromiter(map(number_of.__getitem__, chain.from_iterable(words)), "i8", int(sizes.sum()))]
        number = np.arange(len(places)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        keys = np.repeat(uniform_seed(seeds), sizes) + number.astype("u8") * np.uint64(0xD1342543DE82EF95)
        drawn, step, who = [], 0, np.arange(len(places))
        counts = np.zeros(len(places), "i8")
        while len(who):
            edge = np.searchsorted(shares, (places << 32) + uniform(keys[who] + np.uint64(step)), side="right")
            drawn.append((who, ids[edge]))
            counts[who] += 1
            places = previous[edge]
            who, places, step = who[places >= 0], places[places >= 0], step + 1
        stops = np.cumsum(counts)
        out = np.empty(int(counts.sum()), "i4")
        for step, (who, found) in enumerate(drawn):
            out[stops[who] - 1 - step] = found
        return np.split(out, np.append(0, stops)[np.cumsum(sizes)][:-1])

    def decode(self, ids: list[int]) -> str:
        """The text that ``encode`` was given."""
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode()


def uniform_seed(seeds: np.ndarray) -> np.ndarray:
    """Spreads row keys, which often follow each other, over all 64-bit numbers."""
    x = seeds * GOLDEN
    return (x ^ x >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)


@functools.lru_cache(maxsize=1)
def lattice_of(model: bytes) -> PieceLattice:
    return PieceLattice(model)


def encode_pieces(docs: DataFrame, model_file: str, seed: int = 0) -> DataFrame:
    """``doc_id``, ``piece_ids`` and ``lossless`` (the ids decode to the text) of every row of ``docs``
    (``doc_id``, ``text``; more columns are left out). Null and empty texts have no ids. Rows with
    equal id and text get equal pieces; a null id counts as 0."""
    with open(model_file, "rb") as f:
        model = f.read()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattice_of(model)
        for batch in (b for b in batches if b.num_rows):
            sizes = np.cumsum([len(t.as_py() or "") for t in batch.column(1)])
            cuts = [0, *(np.flatnonzero(np.diff(sizes // BATCH)) + 1).tolist(), batch.num_rows]
            for start, stop in pairwise(cuts):
                part = batch.slice(start, stop - start)
                texts = [t or "" for t in part.column(1).to_pylist()]
                found = lattice.encode(texts, part.column(2).to_numpy().view("u8"))
                same = [lattice.decode(ids.tolist()) == text for ids, text in zip(found, texts, strict=True)]
                offsets = np.append(0, np.cumsum([len(ids) for ids in found])).astype("i4")
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids, pa.array(same)], ["doc_id", "piece_ids", "lossless"])
                # Before the next lattice is built, which takes the most.
                del texts, found, same, offsets, ids
                release_memory()

    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), F.lit(seed))
    return docs.select(F.col("doc_id").cast("long"), "text", key).mapInArrow(encoded, "doc_id long, piece_ids array<int>, lossless boolean")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Adds ``text``, decoded from ``piece_ids``; null ids give a null text."""
    with open(model_file, "rb") as f:
        model = f.read()

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else lattice_of(model).decode(x))

    return encoded.withColumn("text", decoded("piece_ids"))


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document of the ``documents`` table."""
    return encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"), default_model())
