"""Near-duplicate documents: all pairs whose five-word shingles have a Jaccard similarity of 0.75.

Three filters lead to few comparisons, and none loses a link:

1. *Extended prefixes.* Of a document's shingles in hash order, the first half is indexed. A
   document with a partner shares a fixed number of these, so one with fewer shingles that occur
   elsewhere is left out.
2. *Token combinations.* Among the rest, shingles are put in order of class: rare, then frequent.
   Partners share a rare shingle of their prefixes, or else both consist of frequent shingles for
   three quarters; then at least two that follow each other in both are the same, and such pairs are
   indexed instead of single shingles.
3. *Verification.* Documents joined by any index key form a group. Documents are compared with
   their whole group, one after the other, until all not yet compared are known to be connected.
   A group too large for one task is first compared in parts that have some documents in common;
   after that, only documents outside its largest component meet the whole group.

Documents with equal shingle sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatkit.llm.components import connected
from heatkit.llm.storage import release_memory
from heatkit.session import materialize

WORDS = 5
#: Percent of the union that two sets must share.
SIMILARITY = 75
#: A shingle in more documents than this is frequent.
RARE = 16
#: Groups with more shingles than this are compared in parts of about as many.
BLOCK = 1 << 22
#: Documents, about, that all parts of a group have in common.
PIVOTS = 16
#: Up to this many ids go to all executors; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of the whole text; with fewer words, of the
    whole sequence; empty without words."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words))
    if not len(hashes):
        return hashes
    width = min(WORDS, len(hashes))
    found = np.full(len(hashes) - width + 1, width, "u8")
    for i in range(width):
        found = (found ^ hashes[i : i + len(found)]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return np.unique(found)


def _mapped(docs: DataFrame, schema: str, rows_of) -> DataFrame:
    """Runs ``rows_of(doc_id, sets)`` on the ids and shingle sets of 500 documents at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield rows_of(part.column(0), [shingles(t.as_py()) for t in part.column(1)])
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _key(shingle_set: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingle_set.tobytes()) - (1 << 63)


def _spare(n: np.ndarray | int):
    """How many of n shingles a partner may lack."""
    return n - -(-n * SIMILARITY // 100)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``node``, equal for documents with equal sets."""

    def rows(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        columns = [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array([_key(s) for s in sets], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node"])

    return _mapped(docs, "doc_id long, n_shingles long, node long", rows)


def with_shared_prefix(docs: DataFrame) -> DataFrame:
    """``node`` and ``shared``: how many shingles of its extended prefix other nodes' prefixes hold."""

    def prefixes(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        kept = [s[: _spare(len(s)) + max(1, _spare(len(s)))] for s in sets]
        nodes = np.repeat(np.array([_key(s) for s in sets], "i8"), [len(k) for k in kept])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(kept).view("i8")), pa.array(nodes)], ["shingle", "node"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come by shingle, then node. The last row waits for the next batch; tied: it has a partner.
        last, tied = np.empty((2, 0), "i8"), False
        for batch in (b for b in batches if b.num_rows):
            rows = np.concatenate([last, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            new = np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))
            rows = rows[:, new]
            same = rows[0, 1:] == rows[0, :-1]
            partner = np.append(tied, same) | np.append(same, False)
            last, tied = rows[:, -1:], bool(partner[-1])
            nodes, counts = np.unique(rows[1, :-1][partner[:-1]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(counts)], ["node", "shared"])
        if tied:
            yield pa.RecordBatch.from_arrays([pa.array(last[1]), pa.array([1])], ["node", "shared"])

    rows = _mapped(docs, "shingle long, node long", prefixes)
    ordered = rows.repartition("shingle").sortWithinPartitions("shingle", "node")
    return ordered.mapInArrow(count, "node long, shared long").groupBy("node").agg(F.sum("shared").alias("shared"))


def candidate_edges(sets: DataFrame) -> DataFrame:
    """Pairs of ``node`` and the smallest node with the same index key, from ``node``, ``n`` and
    ``shingles`` (array)."""
    spare = F.col("n") - F.ceil(F.col("n") * SIMILARITY / 100)
    held = sets.select("node", F.explode("shingles").alias("shingle")).repartition("shingle")
    common = held.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("node").alias("least")).where("holders > 1")
    # A partner is among these nodes and has all but the spare ones of a node's shingles.
    shared = held.join(common.select("shingle"), "shingle", "left_semi").groupBy("node").agg(F.count("*").alias("shared"))
    likely = sets.select("node", "n").join(shared, "node").where(F.col("shared") >= F.col("n") - spare).select("node", "n")
    ranked = held.join(common, "shingle").join(likely, "node").groupBy("node", "n").agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle", "least"))).alias("s")
    )
    ranked = materialize(ranked)
    # Shingles without another holder are the rarest and fill the first places of the prefix.
    places = (spare + 1 - F.col("n") + F.size("s")).cast("int")
    rare = ranked.select("node", F.explode(F.slice("s", F.lit(1), places)).alias("e")).where(F.col("e.holders") <= RARE)
    frequent = F.filter("s", lambda e: e["holders"] > RARE)
    # Partners differ in few shingles, each of which parts one pair at most or moves it by one place:
    # by half of a node's shingles in all, and by two less for each that isn't frequent.
    width = (F.floor(F.col("n") / 2) + 1 - 2 * (F.col("n") - F.size("f"))).cast("int")
    width = F.least(F.greatest(width, F.lit(1)), F.size("f") - 1)
    pairs = F.zip_with(F.slice("f", F.lit(1), width), F.slice("f", F.lit(2), width), lambda x, y: F.xxhash64(x["shingle"], y["shingle"]))
    dense = ranked.select("node", "n", frequent.alias("f")).where((F.size("f") >= F.col("n") - spare) & (F.size("f") > 1))
    dense = dense.select("node", F.explode(pairs).alias("pair"))
    least = dense.groupBy("pair").agg(F.min("node").alias("least"), F.count("*").alias("holders")).where("holders > 1")
    return rare.select("node", "e.least").unionByName(dense.join(least, "pair").select("node", "least")).where("node <> least").distinct()


def linked(nodes: np.ndarray, sets: list[np.ndarray], known: np.ndarray) -> np.ndarray:
    """For each node of a group, the smallest node that it is connected with by links. A document is
    compared with those that share one of its rarest shingles within the group. Nodes with the same
    ``known`` are connected already."""
    sizes = np.array([len(s) for s in sets])
    words, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.append(0, np.cumsum(sizes))
    owner = np.repeat(np.arange(len(nodes)), sizes)
    by_rarity = np.lexsort((flat, np.bincount(flat)[flat], owner))
    prefix = by_rarity[np.arange(len(flat)) - starts[owner] <= _spare(sizes)[owner]]
    prefix_starts = np.append(0, np.cumsum(_spare(sizes) + 1))
    by_word = prefix[np.argsort(flat[prefix], kind="stable")]
    holders, edges = owner[by_word], np.searchsorted(flat[by_word], np.arange(len(words) + 1))
    label, waiting = np.unique(known, return_inverse=True)[1], np.ones(len(nodes), bool)
    own = np.zeros(len(words), "i8")
    while True:
        counts = np.bincount(label[waiting], minlength=len(nodes))
        groups = np.flatnonzero(counts)
        if len(groups) < 2:
            break
        # Any pair of documents not yet compared would be in the largest group at the end.
        i = int(np.flatnonzero(waiting & (label == groups[np.argmin(counts[groups])]))[0])
        waiting[i] = False
        rare = flat[prefix[prefix_starts[i] : prefix_starts[i + 1]]]
        common = np.bincount(np.concatenate([holders[edges[w] : edges[w + 1]] for w in rare]), minlength=len(nodes))
        others = np.flatnonzero((common > 0) & (label != label[i]))
        others = others[np.argsort(-common[others], kind="stable")]
        least, most = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[100 * least >= SIMILARITY * most]
        own[flat[starts[i] : starts[i + 1]]] = 1
        width = 32
        # The likeliest come first: one link spares the comparison with all that it connects.
        while len(others := others[label[others] != label[i]]):
            part, others, width = others[:width], others[width:], width * 8
            ends = np.cumsum(sizes[part])
            held = np.arange(ends[-1]) + np.repeat(starts[part] - ends + sizes[part], sizes[part])
            shared = np.add.reduceat(own[flat[held]], ends - sizes[part])
            links = part[100 * shared >= SIMILARITY * (sizes[part] + sizes[i] - shared)]
            if len(links):
                label[np.isin(label, label[links])] = label[i]
        own[flat[starts[i] : starts[i + 1]]] = 0
    smallest = np.full(len(nodes), np.iinfo("i8").max)
    np.minimum.at(smallest, label, nodes)
    return smallest[label]


def group_parts(members: DataFrame) -> DataFrame:
    """``i``, the parts of its group that each row of ``members`` (``root``, ``node``, ``n``) is in, and
    how many ``parts`` there are: one for most groups."""
    sizes = members.groupBy("root").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("parts"), F.count("*").alias("members"))
    pivot = (F.col("parts") > 1) & (F.pmod(F.xxhash64("node", F.lit(1)), F.col("members")) < PIVOTS)
    mine = F.array(F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    places = F.when(pivot, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(mine)
    return members.join(sizes, "root").select("root", "node", "n", "parts", F.explode(places).alias("i"))


def remaining_parts(members: DataFrame) -> DataFrame:
    """``i`` and ``j``, the parts in which documents outside the largest component of their group meet
    the whole group, from ``root``, ``node``, ``n`` and ``known`` (component)."""
    weights = members.groupBy("root", "known").agg(F.sum("n").alias("weight"))
    largest = weights.groupBy("root").agg(F.max_by("known", F.struct("weight", "known")).alias("largest"))
    outside = F.col("known") != F.col("largest")
    members = members.join(largest, "root").withColumn("outside", outside)
    half = BLOCK / 2
    sizes = members.groupBy("root").agg(
        F.ceil(F.sum(F.when(F.col("outside"), F.col("n"))) / half).cast("int").alias("rows"), F.ceil(F.sum("n") / half).cast("int").alias("columns")
    )
    row, column = (F.pmod(F.xxhash64("node"), F.col(name)).cast("int") for name in ("rows", "columns"))
    down = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda i: F.struct(i.alias("i"), column.alias("j")))
    across = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda j: F.struct(row.alias("i"), j.alias("j")))
    places = F.when(F.col("outside"), F.array_distinct(F.concat(down, across))).otherwise(down)
    # Groups of one component have no rows.
    return members.join(sizes.where("rows > 0"), "root").select("root", "node", "known", F.explode(places).alias("place")).select("root", "node", "known", "place.*")


def group_links(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """``node`` and ``least``, a smaller or the same node: edges that connect what links connect within
    each group (``node``, ``root``)."""
    grouped = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = rows["node"].to_numpy()
        return pd.DataFrame({"node": nodes, "least": linked(nodes, list(rows["shingles"]), rows["known"].to_numpy())})

    def compared(dealt: DataFrame) -> DataFrame:
        held = dealt.join(sets.select("node", "shingles"), "node")
        return materialize(held.groupBy("root", "i", "j").applyInPandas(compare, "node long, least long"))

    parts = materialize(group_parts(grouped.join(sets.select("node", "n"), "node")))
    links = compared(parts.select("root", "i", F.lit(0).alias("j"), "node", F.col("node").alias("known")))
    large = parts.where("parts > 1").select("root", "node", "n").distinct()
    if large.isEmpty():
        return links
    known = connected(links).withColumnRenamed("root", "known")
    members = large.join(known, "node", "left").withColumn("known", F.coalesce("known", "node"))
    return links.unionByName(compared(remaining_parts(members)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; more columns are left out): ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id of the documents that links connect it
    with. Null and empty texts, and texts of blanks, link with nothing and are their own component.
    Rows that repeat an id are treated as documents of that id."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    own = materialize(shingle_sets(docs))
    nodes = own.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    spare = F.col("n") - F.ceil(F.col("n") * SIMILARITY / 100)
    # The partner's prefix is shorter by a quarter at most.
    enough = F.greatest(F.lit(1), F.floor(spare * SIMILARITY / 100) - 1)
    chosen = materialize(nodes.join(with_shared_prefix(docs), "node").where(F.col("shared") >= enough).select("doc_id", "n"))

    def whole(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        columns = [pa.array([_key(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64())]
        return pa.RecordBatch.from_arrays([*columns, pa.array([s.view("i8") for s in sets], pa.list_(pa.int64()))], ["node", "n", "shingles"])

    ids = chosen.select("doc_id")
    texts = docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")
    sets = materialize(_mapped(texts, "node long, n long, shingles array<long>", whole).where("n > 0").dropDuplicates(["node"]))
    roots = connected(group_links(connected(candidate_edges(sets)), sets))
    rooted = own.where("n_shingles > 0").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = rooted.join(least, "root").select("doc_id", "n_shingles", "component_id")
    return found.unionByName(own.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
