"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of single terms. A factorization machine
also gives every pair of terms a weight, the product of two short vectors,
so it learns that an insult beside the name of a group says more than
either alone, even where neither says anything by itself.

Terms are words and their beginnings, which catch inflected and garbled
forms, hashed into buckets. Every bucket that occurs twice among the labelled
texts takes part. One whose presence alone sets toxic texts apart enters with
more weight, so a few telling words are not lost among thousands of others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import saved

BUCKETS = 1 << 18
BEGINNINGS = range(3, 9)
CACHED_WORDS = 1 << 18
CACHED_LETTERS = 64
TEXT_LENGTH = 5.0
# Turns ASCII characters other than letters, digits and ' into blanks.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() or b == 39 else 32 for b in range(256))


def term_reader() -> Callable[[str | None], np.ndarray]:
    """A function from a text to the hashed buckets of its terms, in ascending order."""
    known: dict[bytes, tuple[int, ...]] = {}

    def buckets(word: bytes) -> tuple[int, ...]:
        start = word[: 4 * BEGINNINGS.stop].decode(errors="ignore")
        begun = (xxhash.xxh64_intdigest(start[:n].encode(), n) % BUCKETS for n in BEGINNINGS if n < len(start))
        found = (xxhash.xxh64_intdigest(word) % BUCKETS, *begun)
        if len(word) <= CACHED_LETTERS:
            if len(known) >= CACHED_WORDS:
                known.clear()
            known[word] = found
        return found

    def read(text: str | None) -> np.ndarray:
        found: set[int] = set()
        for word in set((text or "").lower().encode().translate(LETTERS).split()):
            found.update(known.get(word) or buckets(word))
        return np.array(sorted(found), dtype=np.int32)

    return read


def labelled_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled ids (doc_id, toxic), drawn by a hash of doc_id."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


class ToxicityModel:
    """A factorization machine; ``score`` rates texts between 0 and 1."""

    def __init__(self, bias: float, weight: np.ndarray, linear: np.ndarray, factors: np.ndarray):
        self.bias, self.weight, self.linear, self.factors = bias, weight, linear, factors

    def inputs(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The terms that take part, and their values: their weights, scaled to one length for all texts."""
        values = self.weight[terms]
        terms, values = terms[values > 0], values[values > 0]
        return terms, values * (TEXT_LENGTH / np.sqrt((values**2).sum())) if len(values) else values

    def rate(self, terms: np.ndarray) -> float:
        terms, values = self.inputs(terms)
        vectors = self.factors[terms] * values[:, None]
        pairs = 0.5 * ((vectors.sum(axis=0) ** 2).sum() - (vectors**2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.linear[terms] @ values + pairs, -500, 500))))

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id and score of every row; a NULL text counts as empty."""
        model = docs.sparkSession.sparkContext.broadcast(self)

        def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            read = term_reader()
            for batch in batches:
                scores = pa.array([model.value.rate(read(text.as_py())) for text in batch["text"]], pa.float64())
                yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        return texts.mapInArrow(rate, "doc_id long, score double")


def term_weights(terms: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """For each bucket, near 1 if its chi-square is far beyond chance, small if not, 0 if it occurs but once."""
    found, owner = np.concatenate(terms), np.repeat(toxic, [len(t) for t in terms])
    n, n_toxic, share = np.bincount(found, minlength=BUCKETS), np.bincount(found, owner, BUCKETS), toxic.mean()
    chi_square = (n_toxic - n * share) ** 2 / np.maximum(n * share * (1 - share), 1e-9)
    return np.where(n > 1, (chi_square**2 + 10) / (chi_square**2 + 600), 0.0)


def learn(terms: list[np.ndarray], toxic: np.ndarray, visits: int, factor_size: int, seed: int) -> ToxicityModel:
    """Fit the machine by AdaGrad in batches of 64 texts, until texts were visited ``visits`` times in all."""
    draw, toxic = np.random.default_rng(seed), toxic.astype(float)
    model = ToxicityModel(0.0, term_weights(terms, toxic), np.zeros(BUCKETS), draw.normal(0, 0.05, (BUCKETS, factor_size)))
    model.bias = float(np.log(toxic.mean() / (1 - toxic.mean())))
    inputs = [model.inputs(t) for t in terms]
    usable = np.flatnonzero([len(t) > 0 for t, _ in inputs])
    rate, decay, seen = 0.05, 1e-4, np.full((BUCKETS, factor_size + 1), 1e-6)
    for _ in range(-(-visits // len(terms)) if len(usable) else 0):
        for batch in np.array_split(draw.permutation(usable), -(-len(usable) // 64)):
            sizes = np.array([len(inputs[i][0]) for i in batch])
            term, value = (np.concatenate([inputs[i][part] for i in batch]) for part in (0, 1))
            starts, text = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(batch)), sizes)
            vectors = model.factors[term] * value[:, None]
            sums = np.add.reduceat(vectors, starts)
            pairs = 0.5 * ((sums**2).sum(axis=1) - np.add.reduceat((vectors**2).sum(axis=1), starts))
            logit = model.bias + np.add.reduceat(model.linear[term] * value, starts) + pairs
            error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic[batch]
            # Slopes of the linear weight and of the vector, side by side, added up per bucket.
            slopes = (error[text] * value)[:, None] * np.column_stack([np.ones(len(term)), sums[text] - vectors])
            own, place = np.unique(term, return_inverse=True)
            now = np.column_stack([model.linear[own], model.factors[own]])
            step = np.column_stack([np.bincount(place, slope, len(own)) for slope in slopes.T]) + decay * len(batch) * now
            seen[own] += step**2
            now -= rate * step / np.sqrt(seen[own])
            model.linear[own], model.factors[own] = now[:, 0], now[:, 1:]
            model.bias -= rate * error.mean()
    return model


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, visits: int = 40_000, factor_size: int = 4, seed: int = 7
) -> ToxicityModel:
    """Fit on ``docs`` that ``labels`` (doc_id, toxic) marks 0 or 1.

    The fit uses at most ``max_rows`` labelled documents, drawn by a hash of
    doc_id, so one task holds their terms. Documents without a label, and
    labels that are NULL, are not used. If all labels agree, or there are
    none, every text scores alike.
    """
    sample = labelled_sample(labels, max_rows)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = term_reader()
        for batch in batches:
            found = pa.array([read(t.as_py()) for t in batch["text"]], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], found], ["doc_id", "toxic", "terms"])

    # The sample is at most max_rows pairs of numbers, so it is sent to every task instead of moving texts.
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
    kinds = "doc_id long, toxic int, terms array<int>"
    examples = saved(texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(terms, kinds), "toxicity-terms")
    total = examples.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if total["toxic"] in (0, total["n"]):
        nothing = np.zeros(BUCKETS)
        return ToxicityModel(20.0 if total["toxic"] else -20.0, nothing, nothing, np.zeros((BUCKETS, factor_size)))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
        found = [t.values.to_numpy() for t in rows["terms"]]
        model = learn(found, rows["toxic"].to_numpy(), visits, factor_size, seed)
        arrays = [pa.array([x.astype(np.float32).tobytes()]) for x in (model.weight, model.linear, model.factors)]
        yield pa.RecordBatch.from_arrays([pa.array([model.bias]), *arrays], ["bias", "weight", "linear", "factors"])

    fitted = examples.coalesce(1).mapInArrow(train, "bias double, weight binary, linear binary, factors binary").first()
    weight, linear, factors = (np.frombuffer(bytes(fitted[name]), np.float32) for name in ("weight", "linear", "factors"))
    return ToxicityModel(fitted["bias"], weight, linear, factors.reshape(BUCKETS, factor_size))


def toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, **fit: int) -> DataFrame:
    """Score every document: doc_id, held_out, score, predicted.

    A third of the ids, those whose CRC-32 leaves 1 when divided by 3, is
    held out: their labels are never learned, so they measure the model.
    ``predicted`` is 1 from ``threshold`` on. Repeated rows score alike;
    other columns are ignored; an empty table gives no rows.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out), **fit)
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
