import hashlib
import random

from pyspark.sql import functions as F

from sensorlake.llm.manifest import build_manifest, fold, proof_digest, row_digest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, at string, tree string, path string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(i, text, lang, source, n):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)))


def _tree(leaves):
    """The root, and the siblings of every leaf."""
    level, siblings = [(digest, [at]) for at, digest in enumerate(leaves)], [[] for _ in leaves]
    while len(level) > 1:
        pairs = [level[i : i + 2] for i in range(0, len(level), 2)]
        for pair in pairs:
            for digest, below in pair:
                for at in below:
                    siblings[at] += [d for d, other in pair if other is not below]
        level = [(_hash(*(d for d, _ in pair)), [at for _, below in pair for at in below]) for pair in pairs]
    return level[0][0], siblings


def _expected(rows):
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, _leaf(*row[:5])))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(by_lang[lang])]) for lang in langs]
    root, upper = _tree([subroot for subroot, _ in trees])
    return sorted(
        (i if known else -1, leaf, subroot, root, _hash(*own, *above))
        for lang, (subroot, siblings), above in zip(langs, trees, upper)
        for (known, i, leaf), own in zip(sorted(by_lang[lang]), siblings)
    )


def _rows(sizes, draw):
    rows = [(None, None, lang, "s", None, None, None, None) for lang in sizes]
    for lang, n in sizes.items():
        for i in draw.sample(range(10**6), n):
            rows.append((i, draw.choice([None, "", "é" * 5, f"text {i}"]), lang, draw.choice([None, "web"]), draw.choice([None, i]), "x", "y", "z"))
    rows += rows[-2:]
    draw.shuffle(rows)
    return rows


def test_equals_a_tree_built_in_memory(spark):
    """One tree of several blocks with a lone last leaf, one exact block, small ones, and more than a block of languages."""
    draw = random.Random(9)
    for sizes in ({None: 1, "pt": 768, "en": 255, "é": 4, "z": 2}, {f"l{i}": i % 3 for i in range(300)}):
        rows = _rows(sizes, draw)
        docs = spark.createDataFrame(rows, SCHEMA)
        got = build_manifest(docs, row_digest(docs, {"n_chars": F.col("n_chars") + 1}))
        got = got.select(F.coalesce("doc_id", F.lit(-1)), "leaf", "subroot", "root", proof_digest(F.col("path")), fold(F.col("leaf"), F.col("path")), fold(F.col("received"), F.col("path")), "received").collect()
        assert sorted(tuple(r)[:5] for r in got) == _expected(rows)
        assert all(r[5] == r["root"] and (r[6] == r["root"]) == (r["leaf"] == r["received"]) for r in got)
        assert 0 < sum(r["leaf"] != r["received"] for r in got) < len(got)


def test_single_and_no_documents(spark):
    row = (5, "only", "en", None, 4, None, None, None)
    got = build_manifest(spark.createDataFrame([row], SCHEMA)).collect()
    assert [(r.leaf, r.subroot, r.root, r.path) for r in got] == [(_leaf(*row[:5]),) * 3 + ([],)]
    assert build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
