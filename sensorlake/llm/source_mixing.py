"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Among all ways to repeat or drop
its documents that meet the target, the rates closest to "every document
once" (in relative entropy, between 0 and ``max_copies``) have one form: an
exponential tilt by document size, with one multiplier per source. The
multiplier solves a convex dual problem, by Newton steps whose gradient and
curvature are sums over the documents. The rates are then rounded to whole
copies so that the words taken meet the target.

A document's rate depends only on its source and size. The sums therefore
run over one row per source and size, and a source that holds most
documents costs no more than another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.ordering import positions
from sensorlake.llm.storage import saved

MULTIPLIER_BOUND = 1000.0
RATE_DIGITS = 7


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """One row per source: source_key, source_size, target.

    ``sizes`` has source_key, size and docs. Sources in key order take
    ``weights`` in turn and share all words by weight. A target stops at
    ``max_copies`` times its source's size, and the others share the rest.
    """
    everything = Window.partitionBy(F.lit(0))
    by_key = everything.orderBy("source_key")
    # Sources reach their limit in this order as the common level rises.
    filling = everything.orderBy("fills_at", "source_key")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_key) - 1) % len(weights) + 1)
    total = F.sum("source_size").over(everything)
    return (
        sizes.groupBy("source_key").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("limit", (F.col("source_size") * max_copies).cast("double"))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("full_before", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (total - F.col("full_before")) / F.col("weight_left"))
        # The first source that does not fill shares the rest with all after it, at one level.
        .withColumn("level", F.first(F.when(F.col("level") <= F.col("fills_at"), F.col("level")), ignorenulls=True).over(
            filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("source_key", "source_size", F.least("limit", F.coalesce("level", "fills_at") * F.col("weight")).alias("target"))
    )


def _rate(multiplier: Column, size: Column, max_copies: int) -> Column:
    return F.lit(float(max_copies)) / (1 + (max_copies - 1) * F.exp(-multiplier * size))


def balanced_rates(sizes: DataFrame, targets: DataFrame, max_copies: int, accuracy: float = 1e-6, steps: int = 60) -> DataFrame:
    """``sizes`` with source_size, target and the rate of a document of each source and size."""
    scale = F.col("source_size") / F.col("source_docs")
    rows = saved(
        sizes.join(targets, "source_key")
        .withColumn("source_docs", F.sum("docs").over(Window.partitionBy("source_key")))
        .withColumn("scaled", F.when(F.col("source_size") > 0, F.col("size") / scale).otherwise(0.0))
        .withColumn("full", F.col("target") >= F.col("source_size") * max_copies * (1 - accuracy)),
        "mix-sizes",
    )
    state = saved(
        rows.where("not full").select(
            "source_key", F.lit(0.0).alias("multiplier"), F.lit(-MULTIPLIER_BOUND).alias("low"), F.lit(MULTIPLIER_BOUND).alias("high")
        ).distinct(),
        "mix-multipliers",
    )
    for _ in range(steps):
        rate = _rate(F.col("multiplier"), F.col("scaled"), max_copies)
        words = F.col("size") * F.col("docs")
        excess = F.sum(words * rate) - F.first("target")
        slope = F.sum(words * F.col("scaled") * rate * (max_copies - rate) / max_copies)
        sums = (
            rows.join(state, "source_key").groupBy("source_key", "multiplier", "low", "high")
            .agg(excess.alias("excess"), slope.alias("slope"), F.first("target").alias("target"))
            .withColumn("low", F.when(F.col("excess") <= 0, F.col("multiplier")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("excess") >= 0, F.col("multiplier")).otherwise(F.col("high")))
        )
        newton = F.try_divide(-F.col("excess"), F.col("slope")) + F.col("multiplier")
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        close = F.abs("excess") <= accuracy * F.greatest("target", F.lit(1.0))
        state = saved(
            sums.select(
                "source_key",
                F.when(close, F.col("multiplier")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2).alias("multiplier"),
                "low", "high", close.alias("close"),
            ),
            "mix-multipliers",
        )
        if state.where("not close").isEmpty():
            break
        state = state.drop("close")
    rate = F.when(F.col("full"), F.lit(float(max_copies))).otherwise(_rate(F.col("multiplier"), F.col("scaled"), max_copies))
    return rows.join(state.select("source_key", "multiplier"), "source_key", "left").select(
        "source_key", "size", "docs", "source_size", "target", F.round(rate, RATE_DIGITS).alias("rate")
    )


def whole_copies(rates: DataFrame, max_copies: int, passes: int = 8) -> DataFrame:
    """Add ``copies``, the copies that the documents of each source and size get together.

    Copies first follow the running sum of the rates. Each pass then adds
    or removes copies, from the largest documents that still fit down, and
    at least halves what separates the source from its target.
    """
    largest_first = Window.partitionBy("source_key").orderBy(F.desc("size"))
    so_far = largest_first.rowsBetween(Window.unboundedPreceding, 0)
    before = largest_first.rowsBetween(Window.unboundedPreceding, -1)
    whole = largest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rounded = F.floor(F.sum(F.round(F.col("docs") * F.col("rate"), RATE_DIGITS)).over(so_far) + 0.5)
    df = (
        rates.withColumn("copies_so_far", rounded)
        .withColumn("copies", F.col("copies_so_far") - F.coalesce(F.lag("copies_so_far").over(largest_first), F.lit(0)))
        .withColumn("copies", F.greatest(F.lit(0), F.least(F.col("copies"), F.col("docs") * max_copies)).cast("long"))
    )
    for _ in range(passes):
        missing, gap = F.col("missing"), F.abs("missing")
        room = F.when(missing > 0, F.col("docs") * max_copies - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (F.col("size") <= gap)
        left = gap - F.coalesce(F.sum(F.col("room") * F.col("size")).over(before), F.lit(0))
        moved = F.when(fits & (left > 0), F.least(F.col("room"), F.floor(left / F.col("size")))).otherwise(0)
        df = (
            df.withColumn("missing", F.round("target").cast("long") - F.sum(F.col("copies") * F.col("size")).over(whole))
            .withColumn("room", F.when(fits, room).otherwise(0).cast("long"))
            .withColumn("copies", (F.col("copies") + F.signum("missing") * moved).cast("long"))
        )
    return df.select("source_key", "size", "docs", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_copies: int = 3, part_rows: int = 1_000_000) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, copies, taken.

    Sources in code point order, a NULL source last, weigh ``weights`` in
    turn and share as many words as all documents have. ``copies`` is how
    often the mix repeats the document, at most ``max_copies`` times, and
    ``taken`` the words it contributes.

    A NULL text has no words; documents without words keep one copy. Which
    of several documents of one source and size get the odd copies is drawn
    by doc_id, so reruns agree. Repeated rows count as documents of their
    own. Other columns are ignored; an empty table gives no rows.
    """
    source_key = F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), F.col("source")))
    sized = saved(docs.select("doc_id", source_key.alias("source_key"), word_count(F.col("text")).alias("size")), "mix-documents")
    sizes = saved(sized.groupBy("source_key", "size").agg(F.count(F.lit(1)).alias("docs")), "mix-counts")
    targets = source_targets(sizes, weights, max_copies)
    copies = saved(whole_copies(balanced_rates(sizes, targets, max_copies), max_copies), "mix-copies")
    parts = max(1, -(-sized.count() // part_rows))
    drawn = sized.withColumn("draw", F.shiftrightunsigned(F.xxhash64(F.lit("copies"), "doc_id"), 32))
    placed = positions(
        drawn, ["draw", "doc_id"], F.shiftright(F.col("draw") * parts, 32), ["source_key", "size"], name="place"
    )
    odd = F.col("place") <= F.col("copies") % F.col("docs")
    each = F.when(F.col("size") == 0, 1).otherwise(F.floor(F.col("copies") / F.col("docs")) + odd.cast("int")).cast("long")
    return (
        placed.join(copies, ["source_key", "size"])
        .withColumn("each", each)
        .select(
            "doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target",
            F.col("each").alias("copies"), (F.col("each") * F.col("size")).alias("taken"),
        )
    )
