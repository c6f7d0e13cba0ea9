"""Shared by the tests of the text operators: small tables, with rows that often break things."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, level string, name string"


@pytest.fixture(scope="session")
def documents(spark):
    """A function from (doc_id, text, source) rows to a documents table with extra columns of clashing names."""

    def build(rows):
        return spark.createDataFrame([(i, text, None, source, None, "x", "y", "z") for i, text, source in rows], DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts: empty and NULL ones, copies, copies but for white space, near copies and a long one."""
    draw = random.Random(5)
    words = [a + b for a in ("ka", "lo", "mi", "re", "su") for b in ("n", "t", "ra", "vel", "é", "ßo", "")]
    text = lambda n: " ".join(draw.choices(words, k=n))
    base = text(300)
    near = base.split()
    near[150] = "other"
    return [None, "", " \t\n", "a", "a ", "a  b", "ab", base, base, base.replace(" ", "\n"), " ".join(near), text(9000), "İstanbul ſ 𝄞𝄞", *(text(n) for n in range(1, 40))]
