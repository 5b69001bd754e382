"""Merkle manifests, source mixes and spelling variants against plain Python, on small made-up texts
with nulls, empty and long texts, ties, repeated rows and columns whose names the operators use."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from heatkit.llm import merkle, mixing, spelling

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, size string, position int, word string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    stems = ["harbour", "lantern", "orchard", "journey", "évidence", "quarterly", "lanterns", "harbor"]
    texts = [None, "", " \n\t", "Harbour", "harbour " * 9000, "a-b", "Fußgänger Fußgänger ×÷×÷×÷×÷"]
    for _ in range(140):
        words = [rng.choice(stems) for _ in range(rng.randrange(1, 60))]
        i = rng.randrange(len(words))
        words[i] = words[i][:3] + rng.choice(["", "x"]) + words[i][4:]
        texts.append(" ".join(words))
    made = [
        (i, t, [None, "", "en", "en", "en", "de"][i % 6] if i else "xx", [None, "b", "a", "é", "z", "z", "z"][i % 7], len(t or "") or None)
        for i, t in enumerate(texts)
    ]
    made += [made[9], made[9], (None, "no id", "en", "a", None)]
    return [(*r, "t", "s", 7, "w") for r in made]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def read(*values) -> str:
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def test_manifest_root_and_proofs(docs, rows):
    trees = defaultdict(list)
    for doc_id, text, lang, source, n_chars, *_ in rows:
        trees[lang].append((doc_id is not None, doc_id or 0, sha(read(doc_id, source, lang, n_chars, text))))
    subroots = {lang: root_of([leaf for *_, leaf in sorted(leaves)]) for lang, leaves in trees.items()}
    root = root_of([subroots[lang] for lang in sorted(subroots, key=lambda x: (x is not None, (x or "").encode()))])

    claim = F.when(F.col("doc_id") % 4 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = merkle.verified_documents(docs.withColumn("claim", claim), "claim").collect()
    assert len(found) == len(rows) and {r.root for r in found} == {root}
    assert {r.subroot for r in found} == set(subroots.values())
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        assert r.verified == (r.doc_id is None or r.doc_id % 4 != 0 or texts[r.doc_id] is None), r


def test_a_proof_of_few_rows_is_that_of_all(docs):
    leaf = merkle.row_digest(F.col("doc_id"), F.col("text"))
    manifest = merkle.build_manifest(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), "lang", "doc_id", leaf, {"doc_id": F.col("doc_id")})
    every = {r.doc_id: r for r in merkle.prove(manifest, manifest.leaves).collect()}
    few = merkle.prove(manifest, manifest.leaves.where("doc_id % 50 = 3")).collect()
    assert sorted(r.doc_id for r in few) == [3, 53, 103]
    for r in few:
        assert r.siblings == every[r.doc_id].siblings
        node = r.leaf
        for run in r.siblings:
            node = sha(run.before + node + run.after)
        assert node == r.root


def test_sources_get_their_budget_to_the_word(docs, rows):
    sizes = [(r[3], len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))) for r in rows]
    whole = Counter()
    for source, size in sizes:
        whole[source] += size
    weights = dict(zip(sorted(whole, key=lambda x: (x is None, x or "")), [5, 2, 1, 5, 2]))
    targets, left = {}, set(whole)
    while left:
        share = (sum(whole.values()) - sum(targets.values())) / sum(weights[s] for s in left)
        full = {s for s in left if share * weights[s] > 3 * whole[s]}
        targets |= {s: 3 * whole[s] if full else share * weights[s] for s in full or left}
        left -= full or left
    found = mixing.mixed(docs).collect()
    assert Counter((r["source"], r["size"]) for r in found) == Counter(sizes)
    taken = Counter()
    for r in found:
        assert r.source_size == whole[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    assert all(taken[s] == pytest.approx(targets[s], abs=0.51) for s in whole)
    assert any(targets[s] == 3 * whole[s] for s in whole)
    again = mixing.mixed(docs.repartition(3)).collect()
    assert Counter(again) == Counter(found)


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark, docs, rows):
    words = Counter()
    for r in rows:
        words.update(w.encode().lower().decode() for w in re.findall("[A-Za-zÀ-ÿ]+", r[1] or ""))
    words = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    want = {}
    for w, n in words.items():
        near = sorted((x for x in words if one_letter_apart(w, x)), key=lambda x: (-words[x], x))
        strong = near and words[near[0]] >= 10 * n
        want[w] = (near[0] if strong else None, n, len(near), words[near[0]] if strong else None)
    counts = spelling.word_counts(docs)
    found = {r.word: r for r in spelling.variants(counts).collect()}
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in found.items()} == want
    assert any(v[0] for v in want.values())
    for w, r in found.items():
        while want[w][0]:
            w = want[w][0]
        assert r.root == w


def test_chains_of_variants_end_at_the_last_form(spark):
    counts = [("bcdefgh", 2), ("bcdefghi", 30), ("bcdefghij", 400), ("bcdefghijk", 5000), ("hgfedcb", 9)]
    found = spelling.variants(spark.createDataFrame(counts, "word string, n long")).collect()
    assert {r.word: r.root for r in found} == {w: w if w == "hgfedcb" else "bcdefghijk" for w, _ in counts}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert merkle.verified_documents(none, "text").count() == 0
    assert mixing.mixed(none).count() == 0
    assert spelling.variants(spelling.word_counts(none)).count() == 0
