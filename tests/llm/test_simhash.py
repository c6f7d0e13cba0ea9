import random
import re

import xxhash

from sensorlake.llm.components import connected_components
from sensorlake.llm.simhash import near_duplicates, near_fingerprints


def _fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _components(nodes, near):
    label = {n: n for n in nodes}
    for n in sorted(nodes):
        stack = [n] if label[n] == n else []
        while stack:
            a = stack.pop()
            for b in nodes:
                if label[b] > n and near(a, b):
                    label[b] = n
                    stack.append(b)
    return label


def test_fingerprints_and_groups_equal_brute_force(documents, odd_texts):
    rows = [(i, text, None) for i, text in enumerate(odd_texts + [t.upper() for t in odd_texts if t and t.isascii()])]
    prints = {i: _fingerprint(text) for i, text, _ in rows}
    groups = _components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(documents(rows)).collect()}
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}


def test_join_finds_every_pair_within_the_distance(spark):
    draw = random.Random(8)
    bits = set()
    for _ in range(60):
        base = draw.getrandbits(64)
        bits |= {base} | {base ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 7))) for _ in range(6)}
    bits = sorted(bits | {0, (1 << 64) - 1, 15, 31})
    signed = lambda b: b - (1 << 64) if b >> 63 else b
    nodes = spark.createDataFrame([(i, signed(b)) for i, b in enumerate(bits)], "node long, bits long")
    for most, blocks in ((1, None), (4, 5), (4, 6), (4, None), (4, 8), (5, None)):
        want = {(i, j) for j, b in enumerate(bits) for i, a in enumerate(bits[:j]) if (a ^ b).bit_count() <= most}
        assert sorted(map(tuple, near_fingerprints(nodes, most, blocks).collect())) == sorted(want)


def test_cells_are_not_broadcast(spark):
    plan = near_fingerprints(spark.range(9).selectExpr("id as node", "id as bits"), 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_stars_and_repeats(spark):
    chain = [(i + 1, i) for i in range(100, 160)]
    links = [*chain, *chain[:5], *((5, i) for i in range(200, 230)), (7, 8)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 5: 5, **{i: 5 for i in range(200, 230)}, 7: 7, 8: 7}


def test_repeated_rows_and_no_documents(documents):
    got = near_duplicates(documents([(3, "a b", None), (3, "a b", None), (2, None, None), (1, "", None)])).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(1, 1), (2, 1), (3, 3), (3, 3)]
    assert near_duplicates(documents([])).count() == 0
