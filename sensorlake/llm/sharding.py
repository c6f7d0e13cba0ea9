"""Sharding by histogram sort: contiguous key ranges that hold equal numbers of bytes.

Every document has a sort key. The boundaries between shards are found by
counting, not by sampling: each pass sums the exact bytes in a grid of key
cells around each boundary still open, and the next pass divides only the
cell that the boundary falls into. When all boundaries are near enough to
their targets, each document's shard is known and rows move once.

The upper half of a key comes from the text and the lower half from the
doc_id. Copies of a text thus lie side by side. A boundary that falls among
them moves to the nearer end of the group, so they share a shard, unless that
would make shards uneven.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.storage import saved

KEY_BITS = 63
ID_BITS = 32
FIRST_CELL_BITS = 10
NEXT_CELL_BITS = 8


def inner_bits(bits: int) -> int:
    """Bits of keys in each part of a cell that is divided; no part begins within one text's keys unless the cell is one text."""
    finer = max(0, bits - (FIRST_CELL_BITS if bits == KEY_BITS else NEXT_CELL_BITS))
    return max(finer, ID_BITS) if bits > ID_BITS else finer


def sort_key(text: Column, doc_id: Column) -> Column:
    """A non-negative key: 31 bits from the text, then 32 bits from the doc_id."""
    from_text = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - (KEY_BITS - ID_BITS)), ID_BITS)
    return from_text.bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit((1 << ID_BITS) - 1)))


def byte_size(text: Column) -> Column:
    """Bytes of the text in UTF-8, plus one for the separator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def find_boundaries(sized: DataFrame, shards: int, tolerance: float = 0.002, copies_tolerance: float = 0.01) -> list[int]:
    """The first key of every shard but the first, from ``sized`` (key, size).

    A boundary stands when the bytes below it differ from its target by at
    most ``tolerance`` of a shard, or when no key is left to divide. It may
    be off by ``copies_tolerance`` if copies of one text stay together. Each
    pass returns at most one row per open boundary and cell.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    found: dict[int, int] = {}
    # Cells to divide: (first key, bits of keys in it) -> bytes below it.
    open_cells = {(0, KEY_BITS): 0}
    wanted = {i: (0, KEY_BITS) for i in range(1, shards)}
    while wanted:
        cell, inner = F.lit(None).cast("int"), F.lit(None).cast("long")
        order = sorted(open_cells)
        for n, (first, bits) in enumerate(order):
            step = inner_bits(bits)
            inside = (F.col("key") >= first) & (F.col("key") <= first + (1 << bits) - 1)
            cell = F.when(inside, n).otherwise(cell)
            inner = F.when(inside, F.shiftright(F.col("key") - F.lit(first), step)).otherwise(inner)
        counts = (
            sized.select(cell.alias("cell"), inner.alias("inner"), "size").where("cell is not null")
            .groupBy("cell", "inner").agg(F.sum("size").alias("size")).collect()
        )
        next_cells: dict[tuple[int, int], int] = {}
        for n, (first, bits) in enumerate(order):
            step = inner_bits(bits)
            below, edges = open_cells[(first, bits)], []
            for row in sorted((r for r in counts if r["cell"] == n), key=lambda r: r["inner"]):
                start = first + (row["inner"] << step)
                edges.append((below, start, below + row["size"]))
                below += row["size"]
            for i in [i for i, at in wanted.items() if at == (first, bits)]:
                target = total * i / shards
                at = next((e for e in edges if e[0] <= target < e[2]), None)
                if at is None:
                    found[i] = first + (1 << bits)
                    del wanted[i]
                    continue
                low, start, high = at
                near = start if target - low <= high - target else start + (1 << step)
                allowed = copies_tolerance if step == ID_BITS else tolerance
                if min(target - low, high - target) <= allowed * total / shards or step == 0:
                    found[i] = near
                    del wanted[i]
                else:
                    wanted[i] = (start, step)
                    next_cells[(start, step)] = low
        open_cells = next_cells
    return [found[i] for i in range(1, shards)]


def assign_shards(
    docs: DataFrame, shards: int = 16, tolerance: float = 0.002, copies_tolerance: float = 0.01, slot_rows: int = 1_000_000
) -> DataFrame:
    """``docs`` with size (bytes plus one), shard and slot added.

    Shards hold nearly equal bytes. Each boundary is off by ``tolerance`` of a
    shard, by up to ``copies_tolerance`` where that keeps copies of a text
    together, or by a document where documents are that large. ``slot`` numbers a shard's
    rows from 0 without gaps, in an order mixed by doc_id, so copies do not
    follow each other; it is counted in groups of about ``slot_rows`` rows,
    so no task sorts a whole shard.

    A NULL text has size 1. Rows repeated under one doc_id with one text
    share a shard and get slots of their own. Columns of ``docs`` already
    named size, shard or slot, in any case, are replaced. An empty table
    gives no rows.
    """
    key = sort_key(F.col("text"), F.col("doc_id"))
    sized = saved(docs.select(key.alias("key"), byte_size(F.col("text")).alias("size")), "shard-sizes")
    boundaries = find_boundaries(sized, shards, tolerance, copies_tolerance)
    groups = max(1, -(-sized.count() // (shards * slot_rows)))

    def shard_of(k: Column) -> Column:
        return sum((F.when(k >= F.lit(b), 1).otherwise(0) for b in boundaries if b < 1 << KEY_BITS), F.lit(0))

    def group_of(k: Column) -> Column:
        return F.shiftright(k.bitwiseAND(F.lit((1 << ID_BITS) - 1)) * groups, ID_BITS)

    earlier = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sized.select(shard_of(F.col("key")).alias("shard"), group_of(F.col("key")).alias("group"))
        .groupBy("shard", "group").agg(F.count(F.lit(1)).alias("rows"))
        .select("shard", "group", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    )
    # The document's own columns travel as one, so their names cannot clash with those added here.
    kept = F.struct(*[f"`{c}`" for c in docs.columns if c.lower() not in ("size", "shard", "slot")])
    within = Window.partitionBy("shard", "group").orderBy("mixed", "doc.doc_id", "key")
    return (
        docs.select(kept.alias("doc"), key.alias("key"), byte_size(F.col("text")).alias("size"))
        .withColumns({"shard": shard_of(F.col("key")), "group": group_of(F.col("key"))})
        .withColumn("mixed", F.col("key").bitwiseAND(F.lit((1 << ID_BITS) - 1)))
        .join(offsets, ["shard", "group"])
        .select("doc.*", "size", "shard", (F.col("offset") + F.row_number().over(within) - 1).cast("long").alias("slot"))
    )
