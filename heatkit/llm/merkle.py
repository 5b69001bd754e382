"""Merkle manifests of a dataset: one digest vouches for every row, and a short proof for each.

Rows are the leaves of one tree per group, and the groups' roots those of a tree above. A node is the
digest of up to eight children, and its record (digest, children) is all that is stored: equal parts
of two datasets share their records. Proofs come from a descent through those records: requests go
down from the root, at every node to the child that the next octal digit of their position names, and
note the children that they pass by. Requests below one node descend as one row, so a step handles
an eighth of the next one's rows and no record is asked for by more than its own children.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatkit.llm.storage import stored
from heatkit.operators.ordering import positions

#: Children of a node are 2 ** BITS.
BITS = 3


def row_digest(*columns: Column) -> Column:
    """Lowercase hex SHA-256 of the values, each as its length in UTF-8 bytes, a colon and its text, or
    ``-`` for null, so that no two rows of different values read the same."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@dataclass
class Forest:
    """Trees of one level of grouping: the records (``digest``, ``children``) of all their nodes, and
    per ``tree`` its ``root`` and ``depth``, the number of records above a leaf."""

    records: DataFrame
    roots: DataFrame
    depth: int


@dataclass
class Manifest:
    """``leaves`` (``tree``, ``position``, ``leaf`` and the columns kept with them), the groups' trees,
    and the tree of their roots, whose leaves are ``groups`` (``tree`` is ``top`` there)."""

    leaves: DataFrame
    trees: Forest
    groups: DataFrame
    top: Forest


def grown(leaves: DataFrame) -> Forest:
    """The trees over ``leaves`` (``tree`` and its ``group_size``, ``position``, ``leaf``), level by level until one
    node is left."""
    nodes = leaves.select("tree", F.col("group_size").alias("size"), "position", F.col("leaf").alias("digest"))
    records, roots, depth = [], [], 0
    largest = leaves.agg(F.max("group_size")).first()[0] or 0
    while True:
        roots.append(nodes.where("size = 1").select("tree", F.col("digest").alias("root"), F.lit(depth).alias("depth")))
        if largest <= 1:
            break
        run = nodes.where("size > 1").groupBy("tree", F.shiftright("position", BITS).alias("position"))
        children = F.transform(F.sort_array(F.collect_list(F.struct("position", "digest"))), lambda child: child.digest)
        size = F.ceil(F.first("size") / (1 << BITS)).alias("size")
        parents = run.agg(children.alias("children"), size)
        nodes = stored(parents.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "merkle")
        records.append(nodes.select("digest", "children"))
        largest, depth = -(-largest // (1 << BITS)), depth + 1
    none = leaves.select(F.col("leaf").alias("digest"), F.array("leaf").alias("children")).limit(0)
    return Forest(_union(records or [none]), _union(roots), depth)


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def build_manifest(rows: DataFrame, group: str, order: str, leaf: Column, keep: dict[str, Column] | None = None) -> Manifest:
    """The manifest of ``rows``: per value of ``group`` a tree over the ``leaf`` digests in ascending order
    of ``order``, and a tree over those in order of ``group`` by UTF-8 bytes. Null comes first in both,
    and rows of equal order go by their digests, so the root does not depend on the table's files.
    ``keep`` names further columns of the leaves. An empty table has no leaves and no root."""
    label = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stored(rows.select(label.alias("tree"), F.col(order).alias("order"), leaf.alias("leaf"), *[c.alias(n) for n, c in (keep or {}).items()]), "merkle")
    leaves = stored(positions(leaves, ["tree"], ["order", "leaf"]).drop("order"), "merkle")
    trees = grown(leaves)
    below = trees.roots.select(F.lit("top").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("leaf"))
    groups = stored(positions(below, ["tree"], ["group"]), "merkle")
    return Manifest(leaves, trees, groups, grown(groups))


def descended(requests: DataFrame, forest: Forest, starts: DataFrame) -> DataFrame:
    """``requests`` (``tree``, ``position`` and more) with the columns of ``starts`` (one row per tree with
    ``path``), the path longer by the children passed by on the way down from the tree's root."""
    records = forest.records.dropDuplicates(["digest"])
    starts = starts.join(forest.roots, "tree").withColumns({"at": F.lit(0).cast("long"), "digest": F.col("root")}).drop("root")
    found = requests.join(starts.where("depth = 0").drop("at", "digest", "depth"), "tree")
    nodes = None
    for level in range(forest.depth, 0, -1):
        entering = starts.where(F.col("depth") == level).drop("depth")
        nodes = entering if nodes is None else nodes.unionByName(entering)
        below = F.shiftright("position", BITS * (level - 1))
        wanted = requests if level == 1 else requests.select("tree", below.alias("position")).distinct()
        digit = F.col("position").bitwiseAND((1 << BITS) - 1).cast("int")
        passed = F.struct(
            F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
            F.array_join(F.slice("children", digit + 2, F.lit(1 << BITS)), "").alias("after"),
        )
        opened = nodes.join(records, "digest").drop("digest")
        step = wanted.withColumn("at", F.shiftright("position", BITS)).join(opened, ["tree", "at"])
        step = step.withColumns({"path": F.concat("path", F.array(passed)), "digest": F.element_at("children", digit + 1)}).drop("children", "at")
        nodes = step.withColumnRenamed("position", "at") if level > 1 else None
        if level == 1:
            found = found.unionByName(step.drop("digest"))
    return found


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``requests``, any rows of the manifest's leaves, with ``subroot``, ``root`` and ``siblings``: from the
    leaf up, the digests ``before`` and ``after`` it among its parent's children, as one text each."""
    nothing = F.array().cast("array<struct<before: string, after: string>>")
    root = manifest.top.roots.select("tree", F.col("root").alias("top_root"), nothing.alias("path"))
    groups = descended(manifest.groups.withColumnRenamed("leaf", "subroot"), manifest.top, root)
    starts = stored(groups.select(F.col("group").alias("tree"), "subroot", "top_root", "path"), "merkle")
    found = descended(requests, manifest.trees, starts)
    return found.withColumn("siblings", F.reverse("path")).withColumnRenamed("top_root", "root").drop("path")


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def verified_documents(docs: DataFrame, claim: str) -> DataFrame:
    """Holds the texts in column ``claim``, as they came back from elsewhere, against the manifest of
    ``docs`` by language and id. Per document: its ``leaf``, ``subroot`` and ``root``, the digest of its proof's
    siblings, the root that the claimed text leads to, and whether that is the manifest's. More
    columns of ``docs`` are left out."""
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    keep = {"doc_id": F.col("doc_id"), "claimed": row_digest(*values, F.col(claim))}
    manifest = build_manifest(docs, "lang", "doc_id", row_digest(*values, F.col("text")), keep)
    passed = F.array_join(F.transform("siblings", lambda run: F.concat(run["before"], run["after"])), "")
    found = [F.sha2(passed, 256).alias("proof_sha256"), folded(F.col("claimed"), F.col("siblings")).alias("folded_root")]
    proofs = prove(manifest, manifest.leaves).select("doc_id", "leaf", "subroot", "root", *found)
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
