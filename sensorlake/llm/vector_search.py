"""Exact search for the highest inner products, with ball trees.

Vectors are compared as whole numbers, so scores are exact and ties are
real. Every task builds ball trees over shards of its rows: a ball holds
rows around a centre, and no row in it can score more with a query than the
centre does plus the query's length times the ball's radius. A search visits
the more promising ball of each pair first and skips balls whose bound lies
below the k-th best score found so far.

That k-th score is shared: it goes on from shard to shard inside a task, and
what a first sixteenth of the rows gives starts the search of all others, so
their tasks send little more than real results. Queries are sent to the
tasks in blocks of bounded size, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import saved
from sensorlake.llm.top_k import best_of, ranked_best
from sensorlake.session import work_path

QUERY_BLOCK = 1 << 15
QUERIES_AT_ONCE = 1 << 11
SHARD_ROWS = 1 << 15
LEAF_ROWS = 512
FIRST_SHARE = 16
EXACT_DOUBLE = 2.0**53
NO_ID = (1 << 63) - 1
FOUND = "query long, row long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id, row (a number of its own for every row) and vector: each component times ``scale``, rounded down.

    Vectors that are NULL or hold a NULL or a number that is not finite are
    left out. Shorter vectors are filled up with zeros.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")).where(finite)
    whole = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * F.lit(float(scale)))))
    # Vectors are few bytes but much work, so they are dealt to at least as many tasks as there are cores.
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-vectors.count() // (4 * SHARD_ROWS)))
    dealt = saved(whole.repartition(tasks, F.xxhash64("vec_id", "vector")).withColumn("row", F.monotonically_increasing_id()), "vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    most = dealt.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("size"), F.coalesce(F.max(length), F.lit(0.0)).alias("length")).first()
    if most["length"] >= EXACT_DOUBLE:
        raise ValueError("the vectors are too long for exact scores: choose a smaller scale")
    return dealt.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(most["size"]) - F.size("vector"))))


class BallTree:
    """Rows of ``vectors`` in nested balls; node i has the children in ``children[i]`` or the rows in ``leaves[i]``."""

    def __init__(self, vectors: np.ndarray):
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.children: dict[int, tuple[int, int]] = {}
        self.leaves: dict[int, np.ndarray] = {}
        self._grow(vectors, np.arange(len(vectors)))

    def _grow(self, vectors: np.ndarray, rows: np.ndarray) -> int:
        node, own = len(self.radii), vectors[rows]
        centre = own.mean(axis=0)
        away = ((own - centre) ** 2).sum(axis=1)
        self.centres.append(centre)
        self.radii.append(float(np.sqrt(away.max())))
        if len(rows) <= LEAF_ROWS:
            self.leaves[node] = rows
            return node
        # Halves along the line between two rows that lie far apart; equal rows are halved too.
        one = own[away.argmax()]
        other = own[((own - one) ** 2).sum(axis=1).argmax()]
        order = np.argsort(own @ (other - one), kind="stable")
        middle = len(rows) // 2
        self.children[node] = (self._grow(vectors, rows[order[:middle]]), self._grow(vectors, rows[order[middle:]]))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, a score that no row of the node exceeds (one is added for rounding)."""
        lengths = np.sqrt((queries**2).sum(axis=1))
        return queries @ np.array(self.centres).T + np.outer(lengths, self.radii) + 1


class Search:
    """The best ``k`` rows so far of each query of a block, over any number of shards."""

    def __init__(self, queries: np.ndarray, own_rows: np.ndarray, least: np.ndarray, k: int):
        self.queries, self.own_rows, self.least, self.k = queries, own_rows, least.copy(), k
        self.found = np.empty((4, 0), dtype=np.int64)  # query, row, vec_id and score, each query's best first

    def shard(self, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> None:
        """Search one more shard."""
        tree = BallTree(vectors)
        for first in range(0, len(self.queries), QUERIES_AT_ONCE):
            some = slice(first, first + QUERIES_AT_ONCE)
            bounds = tree.bounds(self.queries[some])

            def visit(node: int, who: np.ndarray) -> None:
                who = who[bounds[who, node] >= self.least[who + first]]
                if not len(who):
                    return
                if node in tree.leaves:
                    inside = tree.leaves[node]
                    self._take(who + first, vectors[inside], rows[inside], ids[inside])
                    return
                left, right = tree.children[node]
                left_first = bounds[who, left] >= bounds[who, right]
                visit(left, who[left_first])
                visit(right, who)
                visit(left, who[~left_first])

            visit(0, np.arange(len(bounds)))

    def _take(self, who: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> None:
        scores = self.queries[who] @ vectors.T
        at, inside = np.nonzero((scores >= self.least[who, None]) & (rows[None, :] != self.own_rows[who, None]))
        if not len(at):
            return
        new = np.array([who[at], rows[inside], ids[inside], scores[at, inside].astype(np.int64)])
        touched = np.isin(self.found[0], who)
        merged = np.concatenate([self.found[:, touched], new], axis=1)
        merged = merged[:, best_of(merged[0], merged[3], merged[2], self.k)]
        queries, starts, counts = np.unique(merged[0], return_index=True, return_counts=True)
        full = counts == self.k
        self.least[queries[full]] = np.maximum(self.least[queries[full]], merged[3, starts[full] + self.k - 1])
        self.found = np.concatenate([self.found[:, ~touched], merged], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _search(candidates: DataFrame, queries: np.ndarray, own_rows: np.ndarray, least: np.ndarray, k: int) -> DataFrame:
    """The best ``k`` rows that each task finds for every query, among those that reach the query's ``least`` score."""
    block = candidates.sparkSession.sparkContext.broadcast((queries, own_rows, least))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, waiting = Search(*block.value, k), []

        def search_waiting() -> None:
            parts = [np.concatenate(x) for x in zip(*waiting, strict=True)]
            search.shard(*parts)
            waiting.clear()

        for batch in batches:
            if batch.num_rows:
                waiting.append((_matrix(batch["vector"]), batch["row"].to_numpy(), batch["vec_id"].to_numpy()))
            if sum(len(x[1]) for x in waiting) >= SHARD_ROWS:
                search_waiting()
        if waiting:
            search_waiting()
        query, row, vec_id, score = search.found
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own_rows_of(query), row, vec_id, score)], ["query", "row", "vec_id", "score"])

    def own_rows_of(query: np.ndarray) -> np.ndarray:
        return block.value[1][query]

    return candidates.select("row", F.coalesce("vec_id", F.lit(NO_ID)).alias("vec_id"), "vector").mapInArrow(find, FOUND)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query`` picks by vec_id.

    ``vectors`` has vec_id and embedding. Returns query_id, rank, vec_id and
    score. A row is never found for itself, but copies of it are; equal
    scores rank by vec_id, rows without one last. Queries with fewer than
    ``k`` other rows get all of them. Repeated ids are rows, and queries, of
    their own. An empty table gives no rows.
    """
    spark, rows = vectors.sparkSession, whole_vectors(vectors)
    queries = rows.where(is_query)
    first = F.pmod(F.xxhash64("row"), F.lit(FIRST_SHARE)) == 0
    out = work_path(spark, "nearest-vectors")
    order = [F.desc("score"), F.asc("vec_id"), F.asc("row")]
    spark.createDataFrame([], f"{FOUND}, rank int").write.parquet(out)
    for block in batched(queries.select("row", "vector").toLocalIterator(), QUERY_BLOCK):
        own_rows = np.array([r["row"] for r in block])
        matrix = np.array([r["vector"] for r in block], dtype=np.float64).reshape(len(block), -1)
        started = saved(ranked_best(_search(rows.where(first), matrix, own_rows, np.full(len(block), -np.inf), k), ["query"], order, k), "nearest-first")
        # One number per query of this block: its k-th best score in the first share of the rows.
        reached = {r["query"]: r["score"] for r in started.where(F.col("rank") == k).select("query", "score").collect()}
        least = np.array([reached.get(row, -np.inf) for row in own_rows.tolist()])
        others = _search(rows.where(~first), matrix, own_rows, least, k)
        ranked_best(started.drop("rank").unionByName(others), ["query"], order, k).write.mode("append").parquet(out)
    found = spark.read.schema(f"{FOUND}, rank int").parquet(out)
    asked = queries.select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"))
    return found.join(asked, "query").select("query_id", "rank", F.nullif("vec_id", F.lit(NO_ID)).alias("vec_id"), "score")
