"""Ranked lexical search: the documents that match each of a set of texts best.

Texts are sets of terms. A term weighs more the fewer documents hold it, and
counts more the more often and the shorter the document. All of that is
integer arithmetic, so scores are exact and ties are real.

Scores of many documents and texts at once are products of dense matrices:
a tile of documents with their terms' impacts, times a tile of texts with
their terms' weights. A tile has columns only for the terms that its own
texts hold. Doubles multiply fast and are exact below 2^53, which a tile of
2,048 terms stays far below; the sums of further tiles are added as integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import saved
from sensorlake.llm.top_k import best_of, ranked_best
from sensorlake.session import work_path

# Lower-cases A-Z, keeps digits and all bytes of characters beyond ASCII, and turns the rest into blanks.
TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
ITEMS_AT_ONCE = 1 << 13
TILE_ITEMS = 32
TILE_TERMS = 1 << 11
TILE_DOCUMENTS = 1 << 9
# A weight is below 2^16 and an impact below 2^20, so this many products add up to less than 2^53.
assert TILE_TERMS <= 1 << 17
NO_ID = (1 << 63) - 1


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order and with repeats."""
    return (text or b"").translate(TERMS).split()


def item_terms(items: DataFrame) -> DataFrame:
    """Every item_id with its distinct terms. Rows that share an id are one item."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([sorted(set(terms_of(t.as_py()))) for t in batch["text"]], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch["item_id"], found], ["item_id", "terms"])

    texts = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").cast("binary").alias("text"))
    each = texts.mapInArrow(read, "item_id long, terms array<binary>")
    return each.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Every document with its number of terms and how often it holds those of ``vocabulary``: doc_id, n, terms, counts."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = known.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                words = terms_of(text.as_py())
                held = [(place[word], n) for word, n in Counter(words).items() if word in place]
                sizes.append(len(words))
                terms.append([term for term, _ in held])
                counts.append([n for _, n in held])
            columns = [pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n", "terms", "counts"])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(read, "doc_id long, n long, terms array<int>, counts array<long>")


def holding_documents(counted: DataFrame, terms: int) -> np.ndarray:
    """For each of ``terms`` terms, how many documents hold it."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "documents"])

    found = np.zeros(terms, dtype=np.int64)
    for term, documents in counted.select("terms").mapInArrow(add, "term long, documents long").groupBy("term").sum("documents").collect():
        found[term] = documents
    return found


class Tile:
    """Some items' weights by term, for a part of the terms they hold."""

    def __init__(self, items: range, terms: np.ndarray, held: list[np.ndarray], weights: np.ndarray, vocabulary: int):
        self.items = slice(items.start, items.stop)
        self.column = np.full(vocabulary, -1, dtype=np.int32)
        self.column[terms] = np.arange(len(terms))
        self.matrix = np.zeros((len(terms), len(items)))
        for i, own in enumerate(held):
            inside = own[self.column[own] >= 0]
            self.matrix[self.column[inside], i] = weights[inside]


def weight_tiles(held: list[np.ndarray], weights: np.ndarray) -> list[Tile]:
    """Tiles that cover every item, given as the terms it holds, and each of its terms once."""
    tiles = []
    for first in range(0, len(held), TILE_ITEMS):
        some = held[first : first + TILE_ITEMS]
        terms = np.unique(np.concatenate(some))
        tiles += [Tile(range(first, first + len(some)), terms[i : i + TILE_TERMS], some, weights, len(weights)) for i in range(0, len(terms), TILE_TERMS)]
    return tiles


def _scored(counted: DataFrame, item_ids: list[int | None], tiles: list[Tile], mean: tuple[int, int], k: int) -> DataFrame:
    """The ``k`` best documents that each task finds for every item. ``mean``: all documents with a term, and all terms."""
    shared = counted.sparkSession.sparkContext.broadcast((item_ids, tiles))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, weights = shared.value
        least = np.ones(len(ids), dtype=np.int64)
        best = np.empty((3, 0), dtype=np.int64)  # item, doc_id, score
        for batch in batches:
            for first in range(0, batch.num_rows, TILE_DOCUMENTS):
                part = batch.slice(first, TILE_DOCUMENTS)
                terms, counts = part["terms"].flatten().to_numpy(), part["counts"].flatten().to_numpy()
                document = np.repeat(np.arange(part.num_rows), part["terms"].value_lengths().to_numpy())
                norm = 100 - 50 + (50 * part["n"].to_numpy() * mean[0]) // max(mean[1], 1)
                impact = (1_000_000_000 * counts) // (1000 * counts + 20 * norm[document])
                scores = np.zeros((part.num_rows, len(ids)), dtype=np.int64)
                for tile in weights:
                    column = tile.column[terms]
                    inside = column >= 0
                    dense = np.zeros((part.num_rows, len(tile.matrix)))
                    dense[document[inside], column[inside]] = impact[inside]
                    scores[:, tile.items] += (dense @ tile.matrix).astype(np.int64)
                row, item = np.nonzero(scores >= least)
                best = np.concatenate([best, [item, part["doc_id"].to_numpy()[row], scores[row, item]]], axis=1)
                best = best[:, best_of(best[0], best[2], best[1], k)]
                items, starts, found = np.unique(best[0], return_index=True, return_counts=True)
                full = found == k
                least[items[full]] = best[2, starts[full] + k - 1]
        columns = [pa.array([ids[i] for i in best[0]], pa.int64()), pa.array(best[1]), pa.array(best[2])]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return counted.mapInArrow(rate, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that score highest with every item: item_id, rank, doc_id, score.

    Only documents that share a term of some weight with an item are found.
    Equal scores rank by doc_id, a missing one last. NULL and empty texts
    hold no term. Repeated documents are ranked, and counted, each; rows that
    share an item_id are one item. Other columns are ignored. Items go
    through in blocks of 8,192, each one pass over the documents.
    """
    spark, out = docs.sparkSession, work_path(docs.sparkSession, "ranked-documents")
    kinds = "item_id long, doc_id long, score long, rank int"
    spark.createDataFrame([], kinds).write.parquet(out)
    for block in batched(saved(item_terms(items), "item-terms").where(F.size("terms") > 0).toLocalIterator(), ITEMS_AT_ONCE):
        vocabulary: dict[bytes, int] = {}
        held = [np.array([vocabulary.setdefault(bytes(term), len(vocabulary)) for term in item["terms"]]) for item in block]
        counted = saved(count_terms(docs, vocabulary), "item-terms-in-documents")
        mean = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        documents = holding_documents(counted, len(vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * mean[0] + 2) / (2 * n + 1))) for n in documents.tolist()])
        scored = _scored(counted, [item["item_id"] for item in block], weight_tiles(held, weights), tuple(mean), k)
        ranked_best(scored, ["item_id"], [F.desc("score"), F.asc("doc_id")], k).write.mode("append").parquet(out)
    return spark.read.schema(kinds).parquet(out).select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
