"""Token counts of a unigram tokenizer, without building the tokens.

A unigram tokenizer cuts a text into vocabulary pieces so that their scores
add up to the most. An Aho-Corasick automaton lists every piece that ends at
each character; a dynamic program keeps, for each position, the best score
so far and the number of pieces it took. Of equal scores the piece that
starts first wins, as in the tokenizers whose vocabulary this reads.

Pieces hold blanks only at their beginning, so the best cut of a text is
that of its words side by side, and each distinct word is cut once per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 1 << 20
WORD = re.compile(f"{BLANK}*[^{BLANK}\n]+|\n|{BLANK}+")


def read_vocabulary(path: str) -> dict[str, float]:
    """Pieces and scores of a sentencepiece model file, without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return {model.id_to_piece(i): model.get_score(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


class PieceCounter:
    """Counts pieces of texts. A character in no piece counts one piece for each of its bytes."""

    def __init__(self, vocabulary: dict[str, float]):
        if any(BLANK in piece.lstrip(BLANK) or "\n" in piece for piece in vocabulary):
            raise ValueError("a piece runs over the end of a word")
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(vocabulary.values()) - UNKNOWN_PENALTY
        self.known: dict[str, tuple[int, float]] = {}

    def count_word(self, word: str) -> tuple[int, float]:
        """Pieces and score of the best cut of one word."""
        best: list[float] = [0.0] + [float("-inf")] * len(word)
        pieces = [0] * (len(word) + 1)
        single = [False] * len(word)
        matches = self.automaton.iter(word)
        match = next(matches, None)
        for end in range(1, len(word) + 1):
            # Pieces that end here come longest first, so the earliest start wins a tie.
            while match and match[0] == end - 1:
                length, score = match[1]
                single[end - 1] |= length == 1
                if (total := best[end - length] + score) > best[end]:
                    best[end], pieces[end] = total, pieces[end - length] + 1
                match = next(matches, None)
            if not single[end - 1] and (total := best[end - 1] + self.unknown) > best[end]:
                best[end], pieces[end] = total, pieces[end - 1] + len(word[end - 1].encode())
        return pieces[-1], best[-1]

    def count(self, text: str | None) -> tuple[int, float]:
        """Pieces and score of a text, which is read with a blank before it; (0, 0.0) for an empty one."""
        if not text:
            return 0, 0.0
        total, score = 0, 0.0
        for word in WORD.findall(BLANK + text.replace(" ", BLANK)):
            found = self.known.get(word)
            if found is None:
                if len(self.known) >= CACHED_WORDS:
                    self.known.clear()
                found = self.known[word] = self.count_word(word)
            total += found[0]
            score += found[1]
        return total, score


def count_tokens(docs: DataFrame, vocabulary: dict[str, float]) -> DataFrame:
    """One row per document: doc_id, n_tokens and score, the best cut's sum of scores.

    A NULL text counts as empty and has no tokens. Repeated rows each give
    a row; other columns are ignored; an empty table gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        for batch in batches:
            found = [counter.count(text.as_py()) for text in batch["text"]]
            columns = [batch["doc_id"], pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_tokens long, score double")
