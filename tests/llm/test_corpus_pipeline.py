from collections import Counter

import pytest

import corpus_pipeline

CLASHING = ["copies", "copy", "doc", "key", "Shard", "SIZE", "component_id", "n_rows", "col"]
LABELS = "doc_id bigint, quality int, toxic int"
ITEMS = "item_id bigint, text string"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with the tables that stages read beside their documents; all texts are made up for the tests."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, 1, int(i < 20)) for i in range(60)] + [(70, None, None)], LABELS).write.parquet(f"{folder}/labels.parquet")
    item = "which river runs past the old mill of karnvel in spring? the slow green sorat river does."
    spark.createDataFrame([(1, item), (1, item), (None, item), (None, "x y z"), (None, "z y x"), (2, None), (3, "")], ITEMS).write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _documents(documents, rows):
    docs = documents(rows)
    for name in CLASHING:
        if name.lower() not in [c.lower() for c in docs.columns]:
            docs = docs.selectExpr("*", f"'{name}' as {name}")
    return docs


@pytest.mark.parametrize("name", STAGES)
def test_stages_take_odd_rows_and_clashing_columns(spark, documents, tables, odd_texts, name):
    rows = [(1000 + i, text, None if i % 3 else "s") for i, text in enumerate(odd_texts)]
    rows += [(None, "a row without an id and with few words", None), (5000, "one row twice over", "t"), (5000, "one row twice over", "t")]
    for given in (rows, []):
        docs = _documents(documents, given)
        got = STAGES[name](spark, docs, tables)
        if name != "sharding":
            assert got.columns == docs.columns
        texts, ids = Counter(r["doc_id"] for r in got.collect()), {i for i, _, _ in given}
        assert set(texts) <= ids
        if name in ("toxicity", "decontamination", "sharding"):
            assert texts == Counter(i for i, _, _ in given)
        if name == "near_duplicates" and given:
            assert {None, 5000} <= set(texts) and not {1001, 1002} & set(texts)


def test_stages_drop_what_they_look_for(spark, documents, tables):
    mild = "the ferry leaves at noon and the market opens after it on day"
    rows = [(i, f"{'vile drongo scum' if i < 20 or i == 80 else 'kind'} {mild} {i}", "s") for i in (*range(60), 80, 81)]
    rows += [(None, f"vile drongo scum {mild} 90", "s"), (None, f"kind {mild} 91", "s"), (None, f"kind {mild} 92", "s")]
    kept = [r["doc_id"] for r in STAGES["toxicity"](spark, documents(rows), tables).collect()]
    assert Counter(kept) == Counter([*range(20, 60), 81, None, None])
    leak = "notes: Which river runs past the old mill of Karnvel in spring? The slow green Sorat river does. end"
    given = [(1, leak, "s"), (2, mild, "s"), (None, leak, "s"), (None, mild, "s"), (None, "other words", "s")]
    clean = STAGES["decontamination"](spark, documents(given), tables).collect()
    assert sorted(r["text"] for r in clean) == sorted([mild, mild, "other words"])
    distinct = STAGES["near_duplicates"](spark, documents(given), tables).collect()
    assert {(r["doc_id"], r["text"]) for r in distinct} == {(1, leak), (2, mild), (None, "other words")} and len(distinct) == 3
