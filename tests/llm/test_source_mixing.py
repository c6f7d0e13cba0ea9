import random
from collections import Counter

import pytest

from sensorlake.llm.source_mixing import mix_sources


def _targets(sizes, weights=(1, 2, 3), most=3):
    """Share by weight; sources above their limit keep it and the others share again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        share = sum(weight[s] for s in order if s not in full)
        targets = {s: most * sizes[s] if s in full else left * weight[s] / share for s in order}
        over = {s for s in order if targets[s] > most * sizes[s] + 1e-6}
        if not over:
            return targets
        full |= over


def _check(documents, rows, slack):
    got = mix_sources(documents(rows), part_rows=40).collect()
    words = {i: len((text or "").split()) for i, text, _ in rows}
    source = {i: s for i, _, s in rows}
    assert {r["doc_id"]: r["size"] for r in got} == words
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3
    targets = _targets(sizes)
    for r in got:
        assert r["target"] == pytest.approx(targets[source[r["doc_id"]]], rel=1e-9)
        assert r["source_size"] == sizes[source[r["doc_id"]]]
    for s, target in targets.items():
        assert abs(taken[s] - target) <= slack + 1, s
    return got


def test_taken_words_meet_targets(documents):
    draw = random.Random(1)
    names = ["b", "a", "Z", None, "é", "big", "big", "big", "big"]
    rows = [(i, "w " * int(draw.paretovariate(1.1) * 10), draw.choice(names)) for i in range(900)]
    rows += [(1000 + i, text, "tiny") for i, text in enumerate(["", None, "one two three"])]
    first = _check(documents, rows, slack=10)
    again = _check(documents, rows[::-1], slack=10)
    assert sorted(first) == sorted(again)


def test_one_source_keeps_all(documents):
    got = _check(documents, [(1, "a b", "s"), (2, "c", "s"), (3, None, "s")], slack=0)
    assert [r["copies"] for r in got] == [1, 1, 1]


def test_texts_without_words_and_no_documents(documents):
    assert [r["taken"] for r in mix_sources(documents([(1, "", None), (2, None, "a")])).collect()] == [0, 0]
    assert mix_sources(documents([])).count() == 0
