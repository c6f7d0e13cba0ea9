import random

from sensorlake.llm.sharding import assign_shards


def _by_shard(rows):
    shards = {}
    for r in rows:
        shards.setdefault(r["shard"], []).append(r)
    return shards


def test_shards_hold_nearly_equal_bytes_and_number_their_rows(documents):
    draw = random.Random(3)
    rows = [(i, "x" * draw.randrange(200), None) for i in range(2000)] + [(5000 + i, "copy " * 20, None) for i in range(1000)]
    got = assign_shards(documents(rows), shards=8, slot_rows=50).collect()
    assert {r["doc_id"]: r["size"] for r in got} == {i: len(text) + 1 for i, text, _ in rows}
    shards = _by_shard(got)
    sizes = [sum(r["size"] for r in shards[s]) for s in range(8)]
    assert max(sizes) - min(sizes) <= 2 * 201
    for members in shards.values():
        assert sorted(r["slot"] for r in members) == list(range(len(members)))


def test_copies_share_a_shard_where_they_fit(documents):
    rows = [(i, f"text {i // 3} " * 5, None) for i in range(3000)]
    got = assign_shards(documents(rows), shards=4, tolerance=0.02).collect()
    homes = {}
    for r in got:
        homes.setdefault(r["doc_id"] // 3, set()).add(r["shard"])
    assert all(len(h) == 1 for h in homes.values())


def test_a_boundary_among_copies_moves_to_their_nearer_end(documents):
    # Every group of copies is about half a percent of a shard, more than boundaries may otherwise be off.
    rows = [(i, f"text {i // 10} " * 5, None) for i in range(8000)]
    homes, sizes = {}, {}
    for r in assign_shards(documents(rows), shards=4).collect():
        homes.setdefault(r["doc_id"] // 10, set()).add(r["shard"])
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
    assert all(len(h) == 1 for h in homes.values())
    assert max(sizes.values()) <= 1.02 * sum(sizes.values()) / 4


def test_nulls_repeats_and_other_columns_are_kept(documents):
    rows = [(1, None, None), (1, None, None), (None, "é", None), (2, "", "s")]
    got = assign_shards(documents(rows), shards=3)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "level", "name", "size", "shard", "slot"]
    assert sorted(r["size"] for r in got.collect()) == [1, 1, 1, 3]


def test_no_documents_give_no_rows(documents):
    assert assign_shards(documents([])).count() == 0
