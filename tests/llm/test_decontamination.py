import random
from collections import Counter

import numpy as np

from sensorlake.llm.decontamination import BLOCK_ITEMS, BenchmarkIndex, benchmark_leaks, overlap, question_and_answer, words_of

ITEMS = "item_id bigint, text string, source string"


def _world():
    """Made-up test items, and documents that hold whole items, questions only, shuffled items or none."""
    draw = random.Random(9)
    words = [a + b for a in ("ka", "lo", "mi", "re", "su", "to") for b in ("n", "t", "ra", "vel", "é", "x")]
    say = lambda n: " ".join(draw.choices(words, k=n))
    items = [(i, f"{say(draw.randrange(12, 60))}? {say(7)}.") for i in range(60)] + [(60, say(20)), (61, None), (62, "")]
    docs = []
    for i in range(300):
        text, kind = say(draw.randrange(0, 400)), i % 4
        item = items[i % 60][1]
        if kind == 0:
            text = f"{text} {item.upper() if i % 8 else item} {say(draw.randrange(100))}"
        elif kind == 1:
            text = f"{text} {item.split('?')[0]} {say(30)}"
        elif kind == 2:
            shuffled = item.split()
            draw.shuffle(shuffled)
            text = f"{text} {' '.join(shuffled)}"
        docs.append((i, text, None))
    return docs + [(900, None, None), (901, "", None)], items


def _expected(docs, items):
    found = set()
    for doc_id, text, _ in docs:
        words = words_of(text)
        for item_id, item in items:
            parts = question_and_answer(item)
            if any(parts) and words and all(overlap(p, words) >= 0.8 for p in parts):
                found.add((doc_id, item_id))
    return found


def test_leaks_equal_a_search_of_all_pairs(spark, documents):
    docs, items = _world()
    benchmark = spark.createDataFrame([(i, text, "s") for i, text in items], ITEMS)
    want = _expected(docs, items)
    assert len(want) >= 75
    for index_bytes in (1 << 24, 3000):
        got = benchmark_leaks(documents(docs), benchmark, index_bytes=index_bytes).collect()
        assert {(r["doc_id"], r["item_id"]) for r in got} == want and len(got) == len(want)


def test_an_item_is_found_far_from_a_passage_that_outscores_it(spark, documents):
    # Made-up test item; the decoys repeat one of its words, and its question.
    question = "which green lantern hangs above the narrow harbour gate at dusk"
    item = f"{question}? The keeper lights the seventh lamp."
    filler = " ".join(f"w{i}" for i in range(400))
    docs = [
        (1, f"{'the ' * 60}{filler} {item} {filler}", None),
        (2, f"{filler} {item} {filler} {question} {question} {question}", None),
        (3, f"{'the ' * 60}{filler} {question} {question}", None),
    ]
    benchmark = spark.createDataFrame([(7, item, "s"), (8, "other words stand here? Nothing of them leaks.", "s")], ITEMS)
    got = benchmark_leaks(documents(docs), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(1, 7), (2, 7)]
    assert all(r["question_overlap"] == r["answer_overlap"] == 1.0 for r in got)


def test_every_passage_that_reaches_an_item_meets_its_block():
    # Made-up items and texts of few words, common and rare, so that many passages come near the threshold.
    draw = random.Random(4)
    words = [f"w{n}" for n in range(400)]
    say = lambda n: " ".join(words[int(400 * draw.random() ** 3)] for _ in range(n))
    items = [((i, 1), say(draw.randrange(1, 40))) for i in range(500)]
    documents = Counter(w for _, text in items for w in set(words_of(text)))
    benchmark = BenchmarkIndex(items, documents, len(items), 20.0, 0.5)
    texts = [say(n) for n in (0, 1, 7, 60, 61, 900)] + [f"{say(50)} {items[i][1]} {say(50)}" for i in range(30)]
    lists = [[benchmark.numbers.get(w, 0) for w in words_of(text)] for text in texts]
    edges = np.concatenate([[0], np.cumsum([len(found) for found in lists])])
    together = np.array(sum(lists, []), dtype=np.int32)
    reached = 0
    for index in benchmark.indexes:
        met = set(index.passages(together, edges))
        for text, found in enumerate(lists):
            step = index.item_words
            for start in range(0, max(len(found) - step, min(len(found), 1)), step):
                held = set(found[start : start + 2 * step])
                for item in range(len(index.ids)):
                    own = slice(index.item_starts[item], index.item_starts[item + 1])
                    if sum(w for t, w in zip(index.terms[own].tolist(), index.weights[own].tolist()) if t in held) >= 1.001:
                        first = int(edges[text]) + start
                        assert (text, first, min(first + 2 * step, int(edges[text + 1])), item // BLOCK_ITEMS) in met
                        reached += 1
    assert reached > 100


def test_a_large_benchmark_is_searched_in_one_pass(spark, documents):
    # Made-up items; every fifth document holds one of them whole.
    draw = random.Random(6)
    say = lambda n: " ".join(f"w{int(30_000 * draw.random() ** 2)}" for _ in range(n))
    items = [(i, f"{say(30)}? {say(8)}.", "s") for i in range(8000)]
    docs = [(i, f"{say(200)} {items[i * 7][1] if i % 5 == 0 else ''} {say(100)}", None) for i in range(200)]
    found = benchmark_leaks(documents(docs), spark.createDataFrame(items, ITEMS))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i * 7) for i in range(0, 200, 5)]


def test_empty_tables_give_no_rows(spark, documents):
    none = spark.createDataFrame([], ITEMS)
    assert benchmark_leaks(documents([(1, "a b c", None)]), none).count() == 0
    assert benchmark_leaks(documents([]), spark.createDataFrame([(1, "a b c", None)], ITEMS)).count() == 0
