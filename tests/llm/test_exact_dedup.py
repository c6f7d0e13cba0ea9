import re
from collections import defaultdict
from hashlib import sha256

import pytest

from sensorlake.llm.exact_dedup import exact_duplicates


def _expected(rows):
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[bare(text)].append((-len(text or ""), i))
    out = []
    for i, text, _ in rows:
        group = groups[bare(text)]
        keep = min(group)[1]
        out.append((i, keep, len(group), i == keep, sha256(bare(text).encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [3, 64, 1024])
def test_groups_equal_those_of_whole_texts(documents, odd_texts, block_bytes):
    rows = [(100 - i, text, None) for i, text in enumerate(odd_texts)]
    assert sorted(map(tuple, exact_duplicates(documents(rows), block_bytes).collect())) == _expected(rows)


def test_blocks_in_another_order_are_another_text(documents):
    rows = [(1, "aaabbbccc", None), (2, "bbbaaaccc", None), (3, "aaabbb", None), (4, "aaabbbcccaaa", None), (5, "aaabbbccc", None)]
    got = {r["doc_id"]: r["keep_id"] for r in exact_duplicates(documents(rows), 3).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 4, 5: 1}


def test_rows_repeated_under_one_id_all_return(documents):
    got = exact_duplicates(documents([(1, "same", None), (1, "same", None), (1, "other", None)]), 3).collect()
    assert sorted((r["doc_id"], r["group_size"]) for r in got) == [(1, 1), (1, 2), (1, 2)]


def test_no_documents_give_no_rows(documents):
    assert exact_duplicates(documents([])).count() == 0


def test_a_text_that_most_rows_share_is_one_group(documents):
    rows = [(i, "the same block of text " * 3 if i % 4 else f"text {i}", None) for i in range(400)]
    got = exact_duplicates(documents(rows).repartition(7), 16).collect()
    assert sorted(map(tuple, got)) == _expected(rows)
