"""Benchmark decontamination: BM25 search of test items for every passage of the corpus.

The test items form an inverted index whose weights are BM25 scores divided
by what the item needs to be retrieved, so 1 is the threshold for all. Every
passage of every document is a query, and counts each of its words once.

An item's rarest words lead to it: its other words together stay below half
of the threshold, so a passage that retrieves the item has the other half
from leading words. Only these have posting lists. As in block-max WAND, items
lie in blocks, and a list names blocks with the highest weight that its word
has in each. A passage is scored against a block's items only if those maxima
add up to that half. The bounds never fall below a score, so all items above
the threshold are retrieved, while passages that share only common words with
an item cost nothing. One index holds tens of megabytes of items, and one pass
over the documents searches all of it.

A retrieved item counts as a leak when both its question and its answer
stand in or around one of the passages that retrieve it, not only the
best-scoring one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.storage import saved

K1, B = 1.2, 0.75
SHINGLE_WORDS = 5
BLOCK_ITEMS = 16
# What leading words must add to a passage's score, in units of the threshold; the small slack is for rounding.
LEADING_SHARE, SLACK = 0.5, 1e-3
WORDS_AT_ONCE = 1 << 16
POSTINGS_AT_ONCE = 1 << 20
INDEXES_PER_BUCKET = 16
# Turns ASCII characters other than letters and digits into blanks.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
SENTENCE_END = re.compile(r"(?<=[.?!])\s+|\n+", re.ASCII)


def words_of(text: str | None) -> list[bytes]:
    """The lower-case words of a text, in UTF-8."""
    return (text or "").lower().encode().translate(WORD_BYTES).split()


def question_and_answer(text: str | None) -> tuple[list[bytes], list[bytes]]:
    """An item's words before its last sentence, and those of that sentence.

    An item of one sentence has its first half as question.
    """
    parts = [w for w in map(words_of, SENTENCE_END.split(text or "")) if w]
    if len(parts) > 1:
        return [w for part in parts[:-1] for w in part], parts[-1]
    words = parts[0] if parts else []
    return words[: -(-len(words) // 2)], words[-(-len(words) // 2) :]


def runs(words: Sequence, n: int) -> Iterator[tuple]:
    """All runs of n consecutive words."""
    return zip(*(words[i:] for i in range(n)))


def share_held(part: Sequence, runs_of_text: Callable[[int], set[tuple]], shingle_words: int = SHINGLE_WORDS) -> float:
    """Share of the part's shingles among a text's runs of that many words; a shorter part is one shingle."""
    if not len(part):
        return 1.0
    n = min(shingle_words, len(part))
    there = runs_of_text(n)
    return sum(run in there for run in runs(part, n)) / (len(part) - n + 1)


def overlap(part: Sequence, passage: Sequence) -> float:
    """Share of the part's shingles that the passage holds."""
    return share_held(part, lambda n: set(runs(passage, n)))


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each start, as many as its count, in one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


class ItemIndex:
    """Posting lists of items of similar length.

    An item is (its id and number of rows, question, answer), both as
    numbers of words from 1; ``rarity`` is the BM25 weight of each number.
    """

    def __init__(self, items: list[tuple[tuple, np.ndarray, np.ndarray]], rarity: np.ndarray, mean_words: float, share: float):
        self.ids = [key for key, _, _ in items]
        self.parts = [(question, answer) for _, question, answer in items]
        self.item_words = max(len(question) + len(answer) for question, answer in self.parts)
        self.n_blocks = -(-len(items) // BLOCK_ITEMS)
        terms, weights, leading = [], [], []
        for question, answer in self.parts:
            found, counts = np.unique(np.concatenate([question, answer]), return_counts=True)
            length = K1 * (1 - B + B * (len(question) + len(answer)) / mean_words)
            scores = rarity[found] * counts * (K1 + 1) / (counts + length)
            scores /= share * scores.sum()
            rarest = np.argsort(-rarity[found], kind="stable")
            left = np.cumsum(scores[rarest][::-1])[::-1]
            leads = np.zeros(len(found), dtype=bool)
            leads[rarest[left > 1 - LEADING_SHARE]] = True
            terms.append(found.astype(np.int32))
            weights.append(scores.astype(np.float32))
            leading.append(leads)
        self.item_starts = np.concatenate([[0], np.cumsum([len(t) for t in terms])])
        self.terms, self.weights = np.concatenate(terms), np.concatenate(weights)
        leading = np.concatenate(leading)
        block = np.repeat(np.arange(len(items)) // BLOCK_ITEMS, np.diff(self.item_starts))[leading]
        places, owner = np.unique(self.terms[leading] * np.int64(self.n_blocks) + block, return_inverse=True)
        self.most = np.zeros(len(places), dtype=np.float32)
        np.maximum.at(self.most, owner, self.weights[leading])
        self.blocks = (places % self.n_blocks).astype(np.int32)
        self.lists = np.searchsorted(places // self.n_blocks, np.arange(len(rarity) + 1))
        self.list_most = np.zeros(len(rarity))
        np.maximum.at(self.list_most, places // self.n_blocks, self.most)

    def passages(self, words: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, first word, end, block) of passages and the blocks whose items they may retrieve.

        ``edges`` are the places in ``words`` where texts begin and end. A
        passage is twice as long as the longest item and begins in the
        middle of the one before it, so an item lies wholly in one.
        """
        step = self.item_words
        lengths = np.diff(edges)
        counts = np.where(lengths > 0, np.maximum(1, -(-lengths // step) - 1), 0)
        text = np.repeat(np.arange(len(lengths)), counts)
        starts = np.repeat(edges[:-1], counts) + step * spread(np.zeros_like(counts), counts)
        ends = np.minimum(starts + 2 * step, edges[text + 1])
        postings = np.diff(self.lists)[words]
        reach, load = (np.concatenate([[0], np.cumsum(per_word)]) for per_word in (self.list_most[words], postings))
        hopeful = np.flatnonzero(reach[ends] - reach[starts] >= LEADING_SHARE - SLACK)
        groups = np.cumsum(load[ends[hopeful]] - load[starts[hopeful]]) // POSTINGS_AT_ONCE
        for some in np.split(hopeful, np.flatnonzero(np.diff(groups)) + 1):
            places = spread(starts[some], ends[some] - starts[some])
            owner = np.repeat(np.arange(len(some)), ends[some] - starts[some])
            listed = postings[places] > 0
            places, owner = places[listed], owner[listed]
            entries = spread(self.lists[words[places]], postings[places])
            pairs, pair = np.unique(np.repeat(owner, postings[places]) * self.n_blocks + self.blocks[entries], return_inverse=True)
            for found in pairs[np.bincount(pair, self.most[entries], len(pairs)) >= LEADING_SHARE - SLACK].tolist():
                at = some[found // self.n_blocks]
                yield int(text[at]), int(starts[at]), int(ends[at]), found % self.n_blocks

    def leaks(self, words: np.ndarray, edges: np.ndarray, overlap_share: float) -> Iterator[tuple[int, int, float, float, float, int]]:
        """(text, item_id, score, question overlap, answer overlap, first word) of each item row that a text holds."""
        best: dict[tuple[int, int], tuple[float, float, float, int]] = {}
        present = np.zeros(len(self.list_most), dtype=bool)
        for (text, start, end), found in groupby(self.passages(words, edges), key=lambda pair: pair[:3]):
            present[words[start:end]] = True
            around = words[max(edges[text], start - self.item_words) : min(edges[text + 1], end + self.item_words)].tolist()
            runs_around = cache(lambda n, around=around: set(runs(around, n)))
            for *_, block in found:
                first = block * BLOCK_ITEMS
                bounds = self.item_starts[first : first + BLOCK_ITEMS + 1]
                held = slice(bounds[0], bounds[-1])
                scores = np.add.reduceat(self.weights[held] * present[self.terms[held]], bounds[:-1] - bounds[0])
                for column in np.flatnonzero(scores >= 1 - SLACK).tolist():
                    item, score = first + column, float(scores[column])
                    if score <= best.get((text, item), (0.0,))[0]:
                        continue
                    shares = [share_held(part.tolist(), runs_around) for part in self.parts[item]]
                    if min(shares) >= overlap_share:
                        best[text, item] = (score, *shares, start - int(edges[text]))
            present[words[start:end]] = False
        for (text, item), found in best.items():
            item_id, n_rows = self.ids[item]
            yield from [(text, item_id, *found)] * n_rows


class BenchmarkIndex:
    """All items ((item_id, number of rows), text) in indexes of similar length, so that passages suit the items."""

    def __init__(self, items: list[tuple[tuple, str]], documents: dict[bytes, int], n_items: int, mean_words: float, share: float):
        self.numbers = {word: n for n, word in enumerate(sorted(documents), 1)}
        counts = np.array([n_items, *(documents[word] for word in self.numbers)], dtype=np.float64)
        rarity = np.log(1 + (n_items - counts + 0.5) / (counts + 0.5))
        by_length = defaultdict(list)
        for key, text in sorted(items, key=lambda item: item[1]):
            question, answer = (np.array([self.numbers[w] for w in part], dtype=np.int32) for part in question_and_answer(text))
            if len(question):
                by_length[(len(question) + len(answer)).bit_length()].append((key, question, answer))
        self.indexes = [ItemIndex(group, rarity, mean_words, share) for group in by_length.values()]

    def leaks(self, doc_ids: list, texts: Iterator[str | None], overlap_share: float) -> Iterator[tuple]:
        """(doc_id, item_id, score, question overlap, answer overlap, first word) of each item row that a text holds."""
        get = self.numbers.get
        ids, lists, held = [], [], 0
        for n, (doc_id, text) in enumerate(zip(doc_ids, texts), 1):
            words = words_of(text)
            ids.append(doc_id)
            lists.append(np.fromiter((get(w, 0) for w in words), dtype=np.int32, count=len(words)))
            held += len(words)
            if held >= WORDS_AT_ONCE or n == len(doc_ids):
                edges = np.concatenate([[0], np.cumsum([len(words) for words in lists])])
                together = np.concatenate(lists)
                for index in self.indexes:
                    yield from ((ids[at], *leak) for at, *leak in index.leaks(together, edges, overlap_share))
                ids, lists, held = [], [], 0


def numbered_items(benchmark: DataFrame, index_bytes: int) -> DataFrame:
    """The distinct items: item_id, text, n_rows, and the part and index that each belongs to.

    The items of one part and index hold ``index_bytes`` of text, and at
    most one item more.
    """
    size = F.octet_length("text").cast("long")
    total = benchmark.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    parts = max(1, -(-total // (INDEXES_PER_BUCKET * index_bytes)))
    before = Window.partitionBy("part").orderBy("text", "item_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        benchmark.where("text is not null").groupBy("item_id", "text").agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
        .withColumn("index", F.floor(F.coalesce(F.sum(size).over(before), F.lit(0)) / index_bytes))
    )


def item_words(items: DataFrame) -> DataFrame:
    """Each distinct word of each item: part, index, n_rows, word, and n_words, the item's length."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [words_of(text.as_py()) for text in batch["text"]]
            columns = [batch["part"], batch["index"], batch["n_rows"], pa.array([sorted(set(w)) for w in lists], pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(map(len, lists), pa.int64())], ["part", "index", "n_rows", "words", "n_words"])

    return items.select("part", "index", "n_rows", "text").mapInArrow(read, "part long, index long, n_rows long, words array<binary>, n_words long")


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, share: float = 0.5, overlap_share: float = 0.8, index_bytes: int = 1 << 24
) -> DataFrame:
    """One row per document and test item it holds: doc_id, item_id, score, question_overlap, answer_overlap, first_word.

    An item is retrieved when a passage reaches ``share`` (at most 1) of the
    BM25 score that the item gets for its own text. ``score`` is in units of that
    threshold. It is a leak when a retrieving passage and its surroundings hold
    ``overlap_share`` of the five-word shingles of question and of answer; the
    row describes the best-scoring such passage.

    The driver and the tasks hold the index of about ``index_bytes`` of item
    texts at a time; a larger benchmark is searched in further passes over the
    documents, with the same results. Word statistics cover all items. Items
    and texts that are NULL or hold no word match nothing; rows repeated in either table give repeated leaks. Other columns are
    ignored; without items or documents there are no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"
    items = saved(numbered_items(benchmark, index_bytes), "leak-items")
    words = saved(item_words(items), "leak-words")
    totals = words.agg(F.sum("n_rows").alias("items"), F.sum(F.col("n_rows") * F.col("n_words")).alias("words")).first()
    n_items, mean_words = totals["items"] or 1, max(1.0, (totals["words"] or 0) / (totals["items"] or 1))
    each = words.select("part", "index", "n_rows", F.explode("words").alias("word"))
    documents = saved(each.groupBy("word").agg(F.sum("n_rows").alias("documents")), "leak-statistics")
    found = spark.createDataFrame([], schema)
    for part, index in items.select("part", "index").distinct().orderBy("part", "index").collect():
        here = (F.col("part") == part) & (F.col("index") == index)
        known = documents.join(each.where(here), "word", "left_semi").toArrow()
        known = dict(zip(known["word"].to_pylist(), known["documents"].to_pylist()))
        chosen = [((r["item_id"], r["n_rows"]), r["text"]) for r in items.where(here).collect()]
        shared = spark.sparkContext.broadcast(BenchmarkIndex(chosen, known, n_items, mean_words, share))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = shared.value.leaks(batch["doc_id"].to_pylist(), (text.as_py() for text in batch["text"]), overlap_share)
                columns = list(zip(*rows)) or [()] * 6
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64()]
                names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        found = found.unionAll(texts.mapInArrow(search, schema))
    return found
