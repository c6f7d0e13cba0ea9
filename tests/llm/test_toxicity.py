import random
import zlib

import pytest

from sensorlake.llm.storage import read_text_table
from sensorlake.llm.toxicity import term_reader, toxic_documents

LABELS = "doc_id bigint, quality int, toxic int"


def _texts(n, rule):
    """Made-up texts that hold an insult, the name of a group, both or neither; ``rule`` tells which are toxic."""
    draw = random.Random(6)
    words = [a + b for a in "bdfgklmnprst" for b in ("an", "el", "ir", "os", "um", "ay")]
    rows, toxic = [], {}
    for i in range(n):
        insult, group = draw.random() < 0.5, draw.random() < 0.5
        text = draw.choices(words, k=40) + ["Zugling!"] * insult + ["quorvians,"] * group
        draw.shuffle(text)
        rows.append((i, " ".join(text), None))
        toxic[i] = int(rule(insult, group))
    return rows, toxic


@pytest.mark.parametrize("rule", [lambda insult, group: insult and group, lambda insult, group: insult == group])
def test_pairs_of_terms_are_learned_and_held_out_rows_are_predicted(spark, documents, rule):
    """In the second case neither word tells anything by itself."""
    rows, toxic = _texts(1500, rule)
    labels = spark.createDataFrame([(i, None, t) for i, t in toxic.items()] + [(None, 1, 1), (7, 1, None)], LABELS)
    got = toxic_documents(documents(rows), labels).collect()
    assert {r["doc_id"] for r in got} == set(toxic)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in got)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in got)
    held_out = [r for r in got if r["held_out"]]
    assert sum(r["predicted"] == toxic[r["doc_id"]] for r in held_out) / len(held_out) > 0.97


def test_labels_that_agree_or_are_missing_score_all_alike(spark, documents):
    docs = documents([(1, "a b", None), (2, None, None), (2, "", None), (None, "x", None)])
    for labels, predicted in (([], 0), ([(1, 0, 0), (2, 0, 0)], 0), ([(2, 0, 1), (1, 0, 1)], 1)):
        got = toxic_documents(docs, spark.createDataFrame(labels, LABELS)).collect()
        assert [r["predicted"] for r in got] == [predicted] * 4
    assert toxic_documents(documents([]), spark.createDataFrame([], LABELS)).count() == 0


def test_terms_of_long_and_garbled_words():
    read = term_reader()
    assert len(read("x" * 10**6 + " 𝄞" * 3)) == 8
    assert set(read("achlich")) & set(read("achlichkeiten")) and not set(read("ab")) & set(read("abc"))
    assert not len(read(None)) and not len(read(" !? "))


def test_held_out_documents_of_the_tables_are_found(spark, data_dir):
    docs, labels = (read_text_table(spark, f"{data_dir}/sf0.1", name) for name in ("documents", "labels"))
    got = toxic_documents(docs, labels).where("held_out").join(labels, "doc_id").groupBy("toxic").agg({"predicted": "sum", "*": "count"}).collect()
    found = {r["toxic"]: r["sum(predicted)"] / r["count(1)"] for r in got}
    assert found[1] >= 0.9 and found[0] <= 0.005
