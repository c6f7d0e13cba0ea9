import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sensorlake.llm import lexical_search
from sensorlake.llm.lexical_search import rank_documents, weight_tiles

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id bigint, text string, doc_id string, score string"


def _terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _brute_force(docs, items, k):
    counts = [(i, Counter(_terms(text))) for i, text, _ in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    asked = {}
    for i, text in items:
        asked.setdefault(i, set()).update(_terms(text))
    found = []
    for item, terms in asked.items():
        scores = []
        for doc, c in counts:
            m = 100 - 50 + (50 * c.total() * n) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in terms)
            scores += [(-score, doc is None, doc or 0)] if score > 0 else []
        found += [(item, rank, None if none else doc, -score) for rank, (score, none, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("items_at_once", [7, 1000])
def test_equals_brute_force(spark, documents, odd_texts, monkeypatch, items_at_once):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", items_at_once)
    monkeypatch.setattr(lexical_search, "TILE_ITEMS", 5)
    monkeypatch.setattr(lexical_search, "TILE_TERMS", 11)
    docs = [(i, text, None) for i, text in enumerate(odd_texts)] + [(3, "KAn kan_lot", None), (None, "kan ... LORA", None), (900, "ÉKA éka É", None)]
    items = [(i, text) for i, text in enumerate(odd_texts) if i < 20] + [(None, "kan lot"), (1, "unseen"), (1, "kaé-lot"), (77, "éKA unseen"), (78, "unseen")]
    table = spark.createDataFrame([(*item, None, "x") for item in items], ITEMS)
    assert sorted(map(tuple, rank_documents(documents(docs), table, k=6).collect()), key=repr) == _brute_force(docs, items, 6)


def test_empty_tables_give_no_rows(spark, documents):
    item = spark.createDataFrame([(1, "a", None, None)], ITEMS)
    assert rank_documents(documents([]), item).count() == 0
    assert rank_documents(documents([(1, None, None)]), item).count() == 0
    assert rank_documents(documents([(1, "a b", None)]), item.limit(0)).count() == 0


def test_tiles_hold_every_weight_once(monkeypatch):
    monkeypatch.setattr(lexical_search, "TILE_ITEMS", 3)
    monkeypatch.setattr(lexical_search, "TILE_TERMS", 4)
    draw = random.Random(8)
    held = [np.array(draw.sample(range(40), n)) for n in (1, 9, 40, 3, 2, 17, 5)]
    weights, added = np.arange(1, 41), np.zeros((40, 7))
    for tile in weight_tiles(held, weights):
        inside = tile.column >= 0
        added[inside, tile.items] += tile.matrix[tile.column[inside]]
    assert (added == [[weight * (term in own) for own in held] for term, weight in enumerate(weights)]).all()
