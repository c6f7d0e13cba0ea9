"""SimHash near-duplicates, found by bit counts per segment.

A fingerprint has 64 bits; documents link when at most ``max_bits`` of them
differ. To find the links without comparing all pairs, each fingerprint is
mapped to a point: the number of set bits in each of 32 two-bit segments.
Flipping one bit moves the point by one, so the Manhattan distance of two
points is never more than the number of differing bits.

The 32 coordinates are cut into seven blocks. Points within a distance of 4
agree in three whole blocks at least, so they share a cell in one of the 35
grids that three blocks span. Pairs that meet in a cell are verified on the
fingerprints themselves. More blocks make for more grids with smaller cells,
so fewer pairs meet in vain; the links are the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components
from sensorlake.llm.storage import saved

SEGMENTS = 32
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in over half of the shingle hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
    shingles = max(1, len(words) - shingle_words + 1)
    firsts, ends = starts[:shingles].tolist(), (starts[min(shingle_words, len(words)) :] - 1).tolist()
    set_bits = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, shingles, HASHES_AT_ONCE):
        part = slice(at, at + HASHES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(firsts[part], ends[part])], dtype="<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and fingerprint (a signed long holding the 64 bits) of every row."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["content"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("content"))
    return texts.mapInArrow(digest, "doc_id long, fingerprint long")


def segment_counts(bits: Column) -> Column:
    """The number of set bits in each two-bit segment, written into that segment."""
    low, next_bit = F.lit(0x5555555555555555), F.shiftrightunsigned(bits, 1)
    return F.shiftleft(bits.bitwiseAND(next_bit).bitwiseAND(low), 1).bitwiseOR(bits.bitwiseXOR(next_bit).bitwiseAND(low))


def _grids(blocks: int, agreeing: int) -> tuple[list[int], list[list[int]]]:
    """For every choice of ``agreeing`` blocks: their bits, and the bits of each earlier block left out."""
    edges = [2 * (block * SEGMENTS // blocks) for block in range(blocks + 1)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    mask = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    chosen = list(combinations(range(blocks), agreeing))
    return [signed(sum(mask[k] for k in own)) for own in chosen], [[signed(mask[k]) for k in range(own[-1]) if k not in own] for own in chosen]


def near_fingerprints(distinct: DataFrame, max_bits: int, blocks: int | None = None) -> DataFrame:
    """All pairs (a, b) of ``distinct`` rows (node, bits) whose bits differ in 1 to ``max_bits`` places, each once.

    Each differing bit spoils one of the ``blocks`` at most, so all others agree.
    The cells outnumber the nodes many times, so both sides are shuffled and
    sorted; Spark would judge them by the size of the nodes and broadcast them.
    """
    blocks = blocks or max_bits + 3
    masks, left_out = _grids(blocks, blocks - max_bits)
    counts = segment_counts(F.col("bits"))
    cells = distinct.select("node", "bits", F.posexplode(F.transform(F.array(*map(F.lit, masks)), lambda mask: counts.bitwiseAND(mask))).alias("grid", "cell"))
    of = lambda side: cells.select(F.col("node").alias(side), F.col("bits").alias(f"{side}_bits"), "grid", "cell")
    close = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= max_bits
    # Points may agree in more blocks than a grid has; the pair counts in the first such grid only.
    apart = segment_counts(F.col("a_bits")).bitwiseXOR(segment_counts(F.col("b_bits")))
    earlier = F.array(*[F.array(*map(F.lit, masks)).cast("array<long>") for masks in left_out])
    first = F.forall(F.get(earlier, F.col("grid")), lambda mask: apart.bitwiseAND(mask) != 0)
    return of("a").join(of("b").hint("merge"), ["grid", "cell"]).where((F.col("a") < F.col("b")) & close & first).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Letters A-Z are lower-cased, words are runs of other characters than
    white space, and shingles are ``shingle_words`` words joined by blanks,
    repeats included. ``component_id`` is the smallest doc_id that can be
    reached over links of at most ``max_bits`` differing bits.

    A text of fewer words is one shingle. NULL and empty texts have the
    fingerprint zero and link like others. Documents of one fingerprint are
    one node of the join, whatever their number. Rows repeated under one
    doc_id each give a row; a NULL doc_id joins others only as a member.
    Other columns are ignored; an empty table gives no rows.
    """
    digests = saved(fingerprints(docs, shingle_words), "simhash-documents")
    nodes = saved(
        digests.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).withColumnRenamed("fingerprint", "bits"), "simhash-nodes"
    )
    groups = connected_components(near_fingerprints(nodes.where("node is not null"), max_bits))
    labelled = saved(
        nodes.join(groups, "node", "left").select(F.col("bits").alias("fingerprint"), F.coalesce("component", "node").alias("component_id")),
        "simhash-components",
    )
    return digests.join(labelled, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
