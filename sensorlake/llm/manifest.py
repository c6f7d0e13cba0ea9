"""A Merkle manifest of a table of documents: one root, and a proof for every row.

Rows are the leaves of one tree per language, and the roots of those trees
are the leaves of a last one. Every two neighbours on a level become the
digest of their digests, a lone last one the digest of itself, until one
digest is left.

A tree is built in aligned blocks of 256 nodes. A block keeps each of its
levels as one string of fixed-width hexadecimal digests, so a pair is a
substring, its parent a hash of it, and a node's sibling what flanks the
node in its pair. Eight levels shrink a block to one node, and the nodes of
all blocks are the next, 256 times smaller, table of nodes. No task holds
more than one block at a time, whatever the size of a language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.ordering import numbered
from sensorlake.llm.storage import saved

BLOCK_LEVELS = 8
DIGEST = 64  # hexadecimal characters
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest_of(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _field(value: Column) -> Column:
    """``-`` for NULL, else the length in UTF-8 bytes, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(docs: DataFrame, changed: dict[str, Column] | None = None) -> Column:
    """The digest of a document's fields, some of them perhaps ``changed``."""
    return digest_of(F.concat(*[_field((changed or {}).get(name, docs[name])) for name in FIELDS]))


def _parents(level: Column) -> Column:
    pairs = F.sequence(F.lit(0), ((F.length(level) - F.lit(1)) / F.lit(2 * DIGEST)).cast("int"))
    parent = lambda pair: F.sha2(F.substring(level, pair * F.lit(2 * DIGEST) + F.lit(1), F.lit(2 * DIGEST)), 256)
    return F.array_join(F.transform(pairs, parent), "").cast("binary")


def _levels(digests: Column, whole_tree: Column) -> Column:
    """All levels of a block, lowest first. A block that is its whole tree ends with its root, others after eight steps."""
    finished = lambda levels: whole_tree & (F.length(F.element_at(levels, -1)) == F.lit(DIGEST))
    grow = lambda levels, _: F.when(finished(levels), levels).otherwise(F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))
    return F.aggregate(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.array(F.array_join(digests, "").cast("binary")), grow)


def _flanks(levels: Column, place: Column) -> Column:
    """For each level below the last, what stands to the left and right of the node above ``place`` in its pair."""

    def flank(level: Column, height: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(2.0), height)).cast("int")
        odd = node % F.lit(2) == F.lit(1)
        beside = lambda at: F.substring(level, at * F.lit(DIGEST) + F.lit(1), F.lit(DIGEST)).cast("string")
        return F.struct(F.when(odd, beside(node - F.lit(1))).otherwise("").alias("left"), F.when(odd, "").otherwise(beside(node + F.lit(1))).alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - F.lit(1)), flank)


def _climb(nodes: DataFrame) -> DataFrame:
    """Each node with its flanks up to the top of its block, and that top's digest.

    ``nodes`` has tree (a struct, so that NULL equals NULL), at (from 0,
    without gaps), digest and item, which is passed on.
    """
    sizes = nodes.groupBy("tree").agg(F.max("at").alias("last"))
    members = F.array_sort(F.collect_list(F.struct("at", "digest", "item")))
    blocks = nodes.groupBy("tree", F.shiftright("at", BLOCK_LEVELS).alias("block")).agg(members.alias("members")).join(sizes, "tree")
    levelled = blocks.withColumn("levels", _levels(F.col("members.digest"), F.col("last") < F.lit(1 << BLOCK_LEVELS)))
    described = F.transform("members", lambda node, place: F.struct(node["at"].alias("at"), node["item"].alias("item"), _flanks(F.col("levels"), place).alias("path")))
    each = levelled.select("tree", "block", F.element_at("levels", -1).cast("string").alias("top"), F.explode(described).alias("node"))
    return each.select("tree", "block", "top", "node.*")


def _paths(nodes: DataFrame) -> DataFrame:
    """item, its path of flanks to the root of its tree, and that root, for every node."""
    last = nodes.agg(F.coalesce(F.max("at"), F.lit(0))).first()[0]
    climbed = saved(_climb(nodes), "manifest-nodes")
    if last < 1 << BLOCK_LEVELS:
        return climbed.select("item", "path", F.col("top").alias("tree_root"))
    tops = climbed.groupBy("tree", "block").agg(F.first("top").alias("digest"))
    above = _paths(tops.select("tree", F.col("block").alias("at"), "digest", F.struct("tree", "block").alias("item")))
    joined = climbed.withColumn("above", F.struct("tree", "block")).join(above.select(F.col("item").alias("above"), F.col("path").alias("onward"), "tree_root"), "above")
    return joined.select("item", F.concat("path", "onward").alias("path"), "tree_root")


def build_manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Every document's leaf, path and roots: doc_id, lang, leaf, received, path, subroot, root.

    Trees take their leaves by doc_id, rows repeated under one id by their
    digest, a missing id first; languages go by their bytes, a missing one
    first. ``received`` is a digest to keep beside each leaf, such as that of
    a copy to be verified. Other columns are ignored; an empty table gives
    no rows.
    """
    own = F.lit(None).cast("string") if received is None else received
    leaves = saved(docs.select("lang", "doc_id", row_digest(docs).alias("digest"), own.alias("received")), "manifest-leaves")
    placed = numbered(leaves, ["doc_id", "digest"], ["lang"], "at").withColumn("at", F.col("at") - F.lit(1))
    item = F.struct("lang", "doc_id", F.col("digest").alias("leaf"), "received")
    inside = saved(_paths(placed.select(F.struct("lang").alias("tree"), "at", "digest", item.alias("item"))), "manifest-paths")
    subroots = inside.select(F.struct("item.lang").alias("tree"), "tree_root").distinct()
    ordered = numbered(subroots.select("tree.lang", "tree", F.col("tree_root").alias("digest")), ["lang"], name="at")
    nodes = ordered.select(F.struct(F.lit("all").alias("tree")).alias("tree"), (F.col("at") - F.lit(1)).alias("at"), "digest", F.col("tree").alias("item"))
    langs = _paths(saved(nodes, "manifest-languages"))
    upward = langs.select(F.col("item").alias("tree"), F.col("path").alias("onward"), F.col("tree_root").alias("root"))
    joined = inside.withColumn("tree", F.struct("item.lang")).join(upward, "tree")
    return joined.select("item.doc_id", "item.lang", "item.leaf", "item.received", F.concat("path", "onward").alias("path"), F.col("tree_root").alias("subroot"), "root")


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda digest, step: digest_of(F.concat(step["left"], digest, step["right"])))


def proof_digest(path: Column) -> Column:
    """The digest of all siblings along ``path``."""
    return digest_of(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))
