"""Results of the pipeline's stages on made-up documents whose columns have names that operators use."""

import pytest

import corpus_pipeline
from heatkit.llm import sampled_pieces
from tests.llm.test_corpus_operators import prose

SCHEMA = "doc_id long, text string, lang string, n_chars long, n_words int, pii string, lang_pred string, leak_text string, document int, _found int"
OWN = (7, "own", "mine", "kept", 5, 6)


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, None if t is None else len(t), *OWN) for i, t, lang in rows], SCHEMA)


def kept(found):
    """Text by id, after a look at the columns that documents came with."""
    rows = found.collect()
    assert found.columns == [part.split()[0] for part in SCHEMA.split(", ")]
    assert all(tuple(r)[4:] == OWN and r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_documents_in_a_known_language_stay(spark):
    words = {"xx": "zorka mirat plen duvo", "yy": "shaan keelu thobi waam"}
    texts = {i: (" ".join(prose(i, 30, words[lang])), lang) for i, lang in enumerate(["xx", "yy"] * 30)}
    rows = [(i, *row) for i, row in texts.items()] + [(100, texts[0][0], None), (101, "12 !?", "xx"), (102, None, "xx"), (103, "", None)]
    found = corpus_pipeline.known_language(spark, table(spark, rows), "")
    assert set(kept(found)) >= {*texts, 100} and not {101, 102, 103} & set(kept(found))
    assert {r.doc_id: r.lang for r in found.collect()}[100] == "xx"


def test_one_document_of_each_group_stays(spark):
    base = prose(1, 120)
    rows = [(4, " ".join(base), "a"), (2, " ".join([*base[:60], "other", *base[61:]]), "a"), (9, " ".join(base), "b")]
    rows += [(5, " ".join(prose(2, 90)), "a"), (6, None, None), (7, "", None), (8, "one", None)]
    assert set(kept(corpus_pipeline.one_of_each_group(spark, table(spark, rows), ""))) == {2, 5, 6, 7, 8}


def test_benchmark_passages_go(spark, tmp_path):
    item, own = " ".join(prose(5, 15)), " ".join(prose(6, 40))
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"{own} {item} {own}", "a"), (2, item, "a"), (3, own, "a"), (4, None, None), (5, "", None)]
    found = kept(corpus_pipeline.without_benchmarks(spark, table(spark, rows), str(tmp_path)))
    assert set(found) == {1, 3, 4, 5} and found[3] == own and found[4] is None
    assert item not in found[1] and found[1].startswith(own) and found[1].endswith(own)


def test_personal_data_is_masked(spark):
    # The address is made up for this test.
    rows = [(1, "write to jo@mail.example today", "a"), (2, "nothing here", None), (3, None, None), (4, "", None)]
    found = kept(corpus_pipeline.masked_personal_data(spark, table(spark, rows), ""))
    assert found == {1: "write to <EMAIL> today", 2: "nothing here", 3: None, 4: ""}


@pytest.mark.parametrize("rows", [[], [(1, "two  words\n", "a"), (1, "two  words\n", "a"), (2, None, None)]])
def test_pieces_decode_to_the_texts(spark, rows):
    found = corpus_pipeline.piece_ids(spark, table(spark, rows), "")
    decoded = sampled_pieces.decode_pieces(found, sampled_pieces.default_model()).collect()
    assert sorted((r.doc_id, r.text) for r in decoded) == sorted((i, t or "") for i, t, _ in rows)
