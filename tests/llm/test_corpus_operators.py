"""The corpus operators against brute force and round trips, on small made-up texts with odd rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heatkit.llm import decontamination, language_id, line_quality, near_duplicates, pii, repeated_passages, sampled_pieces, storage, token_archive, toxicity, warc
from heatkit.llm.components import connected
from heatkit.llm.fm_index import FMIndex

SCHEMA = "doc_id long, text string, lang string, source string, shared int, node int"


def prose(seed: int, n: int, words: str = "the river runs past old mills and quiet towns where people trade wool salt iron") -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(words.split()) + str(rng.randrange(60)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    rows = [" ".join(base), " ".join(base), " ".join([*base[:60], "other", *base[61:]]), " ".join(prose(2, 90))]
    rows += [" ".join(prose(3, 40) + base[:40]), None, "", " \n\t ", "one", "one", "é▁ü \U0001f600  two\nlines ", "a" * 5000, "x " * 3000]
    return {i * 3: t for i, t in enumerate(rows)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    # shared and node are names that the operators use themselves
    return spark.createDataFrame([(i, t, None, "s", 1, 2) for i, t in texts.items()], SCHEMA)


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        words = (t or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    # a chain of copies, each with one more word changed, and copies of another text that shares half
    words, rows = prose(41, 200), []
    for i in range(60):
        words[(i * 7) % 200] = f"new{i}"
        rows.append((i, " ".join(words)))
    half = [*prose(41, 200)[:100], *prose(42, 100)]
    rows += [(100 + i, " ".join([*half[: 5 * i], "own", *half[5 * i :]])) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert set(whole.values()) == {0, 100}
    monkeypatch.setattr(near_duplicates, "BLOCK", 1500)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 2)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == whole
    # Few long documents are parted too, and of one component none is sent again.
    members = spark.range(300).selectExpr("0L root", "id node", "100L n", "0L known")
    parts = near_duplicates.group_parts(members)
    assert parts.groupBy("i").agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0] < 2 * 1500 + 1000
    assert parts.count() < 2 * 300 and near_duplicates.remaining_parts(members).isEmpty()


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in connected(edges).collect()} == {**dict.fromkeys(range(1, 41), 0), 91: 90}


def test_repeated_passages_equal_a_scan_of_all_windows(docs, texts):
    seen, expected = set(), {}
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for a in range(len(data) - 99):
            if data[a : a + 100] in seen:
                gone[a : a + 100] = b"\x01" * 100
            seen.add(data[a : a + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[i] = (len(data), sum(gone), (b"\0" + bytes(gone)).count(b"\0\x01"), hashlib.sha256(kept).hexdigest())
    found = repeated_passages.remove_repeated(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected


def test_repeated_passages_with_rows_that_share_an_id(spark):
    known, own = " ".join(prose(21, 60)), " ".join(prose(22, 80))
    rows = [(1, known), (2, f"{own} {known}"), (2, "short"), (2, ""), (None, known)]
    found = repeated_passages.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_bytes): r.n_removed for r in found} == {
        (1, len(known)): 0, (2, len(own) + 1 + len(known)): len(known), (2, 5): 0, (2, 0): 0, (None, len(known)): 0
    }


def test_a_phrase_of_many_documents_makes_no_large_bucket(spark):
    phrase, repeat = "all rights to these made-up lines stay with their writers, as ever", " ".join(prose(31, 12))
    rows = [(i, f"{' '.join(prose(i, 15))} {phrase} {' '.join(prose(9000 + i, 15))}") for i in range(1500)]
    # These also share what follows the phrase.
    rows += [(2000 + i, f"{' '.join(prose(4000 + i, 15))} {phrase} {repeat}") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    contexts = repeated_passages.bucketed_contexts(docs).where("context is not null")
    assert contexts.groupBy("gram").count().agg(F.max("count")).first()[0] < repeated_passages.CROWDED
    found = {r.doc_id: r.n_removed for r in repeated_passages.remove_repeated(docs).collect()}
    seen, expected = set(), {}
    for i, text in rows:
        windows = [text[a : a + 100] for a in range(len(text) - 99)]
        expected[i] = len({b for a, w in enumerate(windows) if w in seen for b in range(a, a + 100)})
        seen.update(windows)
    assert found == expected and expected[2001] > 100


def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(5)
    text = rng.integers(1, 6, 400)
    phrases = rng.integers(1, 8, (60, 3))
    rows, places = FMIndex(text).find(phrases)
    expected = {(i, j) for i, p in enumerate(phrases) for j in range(398) if (text[j : j + 3] == p).all()}
    assert set(zip(rows.tolist(), places.tolist(), strict=True)) == expected and len(rows) == len(expected)


def test_benchmark_passages_are_found_and_cut(spark):
    item = " ".join(prose(8, 14))
    bench = spark.createDataFrame([(1, item), (2, "Short item!"), (3, None), (4, "")], "item_id int, text string")
    rows = [(1, f"before {item.upper()}, after"), (2, "a short, ITEM b"), (3, None), (4, " ".join(item.split()[:9]))]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).orderBy("doc_id").collect()
    assert [r.leak_items for r in found] == [["1"], ["2"], [], []]
    assert [r.leak_spans for r in found] == [[[1, 15]], [[1, 3]], [], []]
    assert decontamination.text_without_spans(found[0].text, found[0].leak_spans) == "before , after"


def test_personal_data_is_found_and_masked(spark):
    # made-up data: a test card number, an example account number and addresses
    text = "é write a.b@mail.example.org, card 4111 1111 1111 1111, call +49 (30) 1234567; 10.0.0.256 10.0.0.25 GB82 WEST 1234 5698 7654 32"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "4111 1111 1111 1112 " + "1" * 20000)], "doc_id long, text string")
    found = pii.find_personal_data(docs).withColumn("masked", pii.masked(F.col("text"), F.col("pii"))).orderBy("doc_id").collect()
    assert [(s.kind, text[s.start : s.end]) for s in found[0].pii] == [
        ("email", "a.b@mail.example.org"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+49 (30) 1234567"),
        ("ip", "10.0.0.25"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert found[0].masked == "é write <EMAIL>, card <CARD>, call <PHONE>; 10.0.0.256 <IP> <IBAN>"
    assert [r.pii for r in found[1:]] == [[], [], []] and found[1].masked is None


def test_words_nearby_decide_on_local_phone_numbers(spark):
    # made-up numbers
    rows = [(1, "call (030) 1234 5678 now"), (2, "part 0301 2345 678 fits"), (3, "phone list of 01-02-2020")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = pii.find_personal_data(docs).withColumn("masked", pii.masked(F.col("text"), F.col("pii"))).orderBy("doc_id").collect()
    assert [r.masked for r in found] == ["call <LOCAL_PHONE> now", rows[1][1], rows[2][1]]
    assert [[s.score for s in r.pii] for r in found] == [[0.7], [0.3], []]


def test_sampled_pieces_repeat_and_decode(docs, texts):
    model = sampled_pieces.default_model()
    first, again = (sampled_pieces.encode_pieces(d, model) for d in (docs, docs.repartition(5)))
    rows = {r.doc_id: r for r in first.collect()}
    assert all(r.lossless for r in rows.values()) and len(rows) == len(texts)
    assert {r.doc_id: r.piece_ids for r in again.collect()} == {i: r.piece_ids for i, r in rows.items()}
    assert rows[0].piece_ids != rows[3].piece_ids  # equal texts, different keys
    decoded = {r.doc_id: r.text for r in sampled_pieces.decode_pieces(first, model).collect()}
    assert decoded == {i: t or "" for i, t in texts.items()}


def test_sampled_pieces_follow_the_model():
    with open(sampled_pieces.default_model(), "rb") as f:
        lattice = sampled_pieces.PieceLattice(f.read())
    weight = {i: math.exp(lattice.logs[i]) for i in range(len(lattice.logs))}
    # Ids 3 to 258 spell single bytes.
    piece_of = {b.decode(): i for i, b in enumerate(lattice.bytes_of) if b and b.isascii() and i not in range(3, 259)}

    def cuts(word):
        if not word:
            return [((), 1.0)]
        heads = [word[:n] for n in range(1, len(word) + 1) if word[:n] in piece_of]
        return [((piece_of[h], *rest), weight[piece_of[h]] * w) for h in heads for rest, w in cuts(word[len(h) :])]

    expected = dict(cuts(" then"))
    total, n = sum(expected.values()), 40_000
    seeds = np.arange(n).astype("u8")
    found = Counter(tuple(ids.tolist()) for ids in lattice.encode(["then"] * n, seeds))
    assert set(found) <= set(expected) and len(found) > 1
    assert all(abs(found[ids] / n - w / total) < 0.015 for ids, w in expected.items())
    # Other words in the batch don't change a draw.
    mixed = lattice.encode(["other words"] * 7 + ["then"] * 9, np.arange(16).astype("u8"))[7:]
    assert [m.tolist() for m in mixed] == [a.tolist() for a in lattice.encode(["then"] * 16, np.arange(16).astype("u8"))[7:]]


def test_token_archive_round_trip(spark, docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model, start, expected = Tokenizer.from_file(file), 0, []
    for i, t in sorted(texts.items()):
        ids = np.array([*model.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = token_archive.read_token_archive(spark, token_archive.write_token_archive(docs, file))
    assert [tuple(r)[:4] for r in found.orderBy("start").collect()] == expected


def test_archives_keep_pages_and_refer_to_first_copies(spark):
    rows = [(3, "http://a.example/x y", "same"), (1, None, "same"), (2, "u", None), (5, "u", ""), (9, "u", "own é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.read_warc(spark, warc.write_warc(pages)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 5: ("revisit", 2), 9: ("response", None)
    }
    assert found[9].payload.decode() == "own é" and found[3].payload_bytes == 4 and found[3].url == "http://a.example/x%20y"


def test_shared_lines_are_removed_per_host(spark):
    rows = [(i, f"{' '.join(prose(i, 30))}\nAll rights reserved {10 + i}", "a" if i < 30 else "b") for i in range(32)]
    rows += [(40, "All rights reserved 17\n" * 4, "a"), (41, None, None), (42, "few words", None)]
    found = {r.doc_id: r for r in line_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[3].shared_words == 4 and found[3].kept and found[31].shared_words == 0
    assert not found[40].kept and found[40].n_dup_lines == 3 and not found[41].kept and found[42].base_failed
    assert line_quality.text_without(rows[3][1], found[3].removed_lines) == " ".join(prose(3, 30))


def test_languages_of_held_out_texts(spark):
    words = {"xx": "zorka mirat plen duvo", "yy": "shaan keelu thobi waam"}
    rows = [(" ".join(prose(i, 30, words[lang])), lang) for i in range(30) for lang in words]
    model = language_id.fit_languages(spark.createDataFrame([*rows, (None, "xx"), ("text", None)], "text string, lang string"))
    found = model.predict([" ".join(prose(99, 25, words["yy"])), " ".join(prose(98, 25, words["xx"])), None, "", "12 !?"])
    assert [f[0] for f in found] == ["yy", "xx", "und", "und", "und"] and all(0 <= f[1] <= 1 for f in found)


def test_fitting_samples_are_bounded_for_null_keys_and_copies(spark):
    rows = spark.range(40_000).selectExpr("cast(null as long) doc_id", "concat('text ', id % 30000) text")
    assert 200 < storage.sampled(rows, 400).count() < 600
    copies = spark.range(6000).selectExpr("concat('text ', id % 40) text", "'xx' lang")
    assert 0 < language_id.language_sample(copies).count() <= 40


def test_nearest_examples_equal_all_cosines():
    rng = random.Random(2)
    insult = ["blorgface", "snarkwit", "grumblox"]  # made-up insults
    texts = [" ".join(prose(i, 20) + ([rng.choice(insult)] * rng.randrange(1, 3) if i % 4 == 0 else [])) for i in range(300)]
    index = toxicity.build_index(texts, [int(i % 4 == 0) for i in range(300)], list(range(300)))
    query = " ".join([*prose(999, 20), "snarkwit", "grumblox"])
    terms, weights = index.vector(query)
    dense = lambda t: np.bincount(index.vector(t)[0], index.vector(t)[1], minlength=len(index.idf))
    cosines = sorted((float(dense(t) @ np.bincount(terms, weights, minlength=len(index.idf))) for t in texts), reverse=True)
    assert index.nearest(query)[1] == pytest.approx(cosines[: toxicity.NEIGHBOURS])
    assert index.score(query)[0] > 0.5 > index.score(" ".join(prose(5000, 20)))[0] and index.score(None)[0] < 0.5
    assert re.fullmatch(r"\d+", str(index.score(query)[1][0]))


def test_a_copy_of_a_toxic_example_finds_it_by_words_that_no_other_has():
    rare = " ".join([*prose(700, 20), "vexwort", "quibnose"])  # made-up insults
    texts = [" ".join([*prose(i, 20), *["snarkwit"] * (i % 2)]) for i in range(400)] + [rare]
    index = toxicity.build_index(texts, [i % 2 for i in range(400)] + [1], list(range(401)))
    found, likeness = index.nearest(rare)
    assert found[0] == 400 and likeness[0] == pytest.approx(1) and index.score(rare)[1][0] == 400
    assert index.nearest("vexwort")[0].tolist()[0] == 400


def test_votes_of_a_thinned_class_count_for_all_its_texts():
    labels = [1] * 3 + [0] * 27
    score, _ = toxicity.build_index(["same words here"] * 6, [1] * 3 + [0] * 3, list(range(6)), [1.0] * 3 + [9.0] * 3).score("same words here")
    assert score == pytest.approx(sum(labels) / len(labels), abs=0.01)
    thinned = toxicity.build_index(["one text", "other text"], [1, 0], [1, 2], [1.0, 9.0])
    assert thinned.score(None)[0] == pytest.approx(0.1)


def test_spans_of_equal_start_follow_the_order_of_kinds(spark):
    text = "mail 10.0.0.5@host.example or " + " ".join(f"user{i}@host{i}.example" for i in range(200))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = pii.find_personal_data(docs).select(pii.listed(F.col("pii"))).first()[0].split(",")
    assert spans[:2] == ["email:5:26", "ip:5:13"]
    emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert [s for s in spans if s.startswith("email")] == [f"email:{a}:{b}" for a, b in emails]
