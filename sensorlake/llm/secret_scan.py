"""Secret scans: fixed patterns, and literals assigned to sensitive names.

Patterns find secrets that look like secrets. The lexer finds the others: it
reads ``name = expression`` and ``name: expression`` as source code and
configuration files write them, follows names to the literals they were
given earlier in the text, and scores each literal by the name it ends up
under and by its own shape. What stands without quotes is a literal unless
it reads as code: a call, an element, a path of attributes or a type.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")
ASSIGNED = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

OPERATOR = re.compile(r"(?<![=!<>:+*/%&|^~-])(?::=|=>|=|:)(?![=/:>~])")
TERM = re.compile(
    r"""[ \t]*(?:[bfruBFRU]{0,2}(?P<quote>["'])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*)(?P=quote)|(?P<bare>\$\w+(?=->)|(?:[^\s"',;+(){}\[\]<>&]|&(?![\w.-]*=))+))"""
)
REFERENCE = re.compile(r"[\w.-]+")
# Bare text that is code: a call or an element, a path of attributes, a name before a closing sign, a type.
CODE = re.compile(
    r"""[^\s"',;+(){}\[\]<>&]+[(\[]|[A-Za-z_]+(?:\.[A-Za-z_]+)+(?![^\s;,)])|[A-Za-z_]+[ \t]*[;,)]|(?:string|boolean|number|object|integer|varchar)\b"""
)
# Several words up to the end of a line, as a configuration file gives a passphrase.
WORDS = re.compile(r"""[^\s"'#;,:=.?!(){}\[\]<>]+(?:[ ][^\s"'#;,:=.?!(){}\[\]<>]+)+(?=[ \t\r]*(?:\n|\Z))""")
LINE_START = re.compile(r"(?:\A|\n)[ \t]*(?:export[ ]+)?\Z")
JOIN = re.compile(r"[ \t]*(?:\+|\.\.)[ \t]*")
WORD_BREAK = re.compile(r"[^A-Za-z0-9]+|(?<=[a-z0-9])(?=[A-Z])")
PLACEHOLDER = re.compile(r"(?i)example|changeme|placeholder|your|dummy|xxx|\*\*\*|none|null|true|false")
VARIABLE = re.compile(r"\$(?:\w+|\{\w+\})")

# How much a name's words say that its value is a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "bearer": 0.8, "auth": 0.6, "private": 0.5, "access": 0.4, "api": 0.4, "key": 0.5,
}
LITERAL_SCORE = 1.2
SHORTEST_LITERAL = 6


def name_score(name: str) -> float:
    """Between 0 and 1: how strongly the words of a name point to a secret."""
    words = [w.lower() for w in WORD_BREAK.split(name) if w]
    return min(1.0, sum(SENSITIVE.get(w, 0.0) for w in set(words)))


def literal_score(value: str) -> float:
    """Between 0 and 1: the bits per character of the value, out of 4; 0 for short values, placeholders and names of variables."""
    if len(value) < SHORTEST_LITERAL or PLACEHOLDER.search(value) or VARIABLE.fullmatch(value):
        return 0.0
    counts = Counter(value).values()
    return min(1.0, -sum(n / len(value) * log2(n / len(value)) for n in counts) / 4)


def tail_scores(value: str) -> list[float]:
    """The literal score of the value and of each of its tails, longest first, in time linear in its length."""
    scores, counts, weight, placeholder = [], Counter(), 0.0, False
    for start in range(len(value) - 1, -1, -1):
        n, length = counts[value[start]], len(value) - start
        counts[value[start]] = n + 1
        weight += (n + 1) * log2(n + 1) - (n * log2(n) if n else 0.0)
        placeholder = placeholder or bool(PLACEHOLDER.match(value, start))
        empty = placeholder or length < SHORTEST_LITERAL or VARIABLE.fullmatch(value, start)
        scores.append(0.0 if empty else min(1.0, (log2(length) - weight / length) / 4))
    return scores[::-1]


def name_before(text: str, end: int) -> tuple[str, int]:
    """The name that stands before position ``end``, past blanks, quotes and a closing bracket, and where it starts."""
    while end and text[end - 1] in " \t\"']":
        end -= 1
    start = end
    while start and (text[start - 1].isalnum() or text[start - 1] in "_-."):
        start -= 1
    return text[start:end], start


def words_of_line(text: str, name_start: int, value_start: int) -> tuple[int, int] | None:
    """The span of a value of several words, if its name opens the line and they end it."""
    before = max(0, name_start - 64)
    opens = LINE_START.search(text[before:name_start]) if before == 0 or "\n" in text[before:name_start] else None
    words = opens and WORDS.match(text, value_start)
    return words.span() if words else None


def assignments(text: str) -> Iterator[tuple[str, tuple, bool]]:
    """The name and the terms of each assignment, in order, and whether it stands inside another's value.

    A value may join terms with ``+`` or ``..``. A term is the span of a
    literal or, where it names an earlier assignment, that one's terms. Other
    code gives no term. An
    assignment inside an unquoted value (``a=b=c``) has the rest of that
    value as its own, so long chains are read once.
    """
    constants: dict[str, tuple] = {}
    value_end = 0
    for operator in OPERATOR.finditer(text):
        name, name_start = name_before(text, operator.start())
        if not name or not (name[0].isalpha() or name[0] == "_"):
            continue
        terms, at = [], operator.end()
        if inside := at < value_end:
            known = REFERENCE.fullmatch(text, at, value_end)
            terms.append((known and constants.get(known[0])) or (at, value_end))
        while not inside and (term := TERM.match(text, at)):
            if term["quote"]:
                terms.append(term.span("quoted"))
            elif terms and OPERATOR.search(text, *term.span("bare")):
                break  # the next assignment
            elif known := constants.get(term["bare"]):
                terms.append(known)
                value_end = term.end()
            elif not terms and name_score(name) == 1 and (words := words_of_line(text, name_start, term.start("bare"))):
                terms.append(words)
                break
            elif CODE.match(text, term.start("bare")):
                value_end = term.end()
                break
            else:
                terms.append(term.span("bare"))
                value_end = term.end()
            if not (join := JOIN.match(text, term.end())):
                break
            at = join.end()
        if terms:
            # A name for another name's value shares its terms, however often it is passed on.
            alone = len(terms) == 1 and not isinstance(terms[0][0], int)
            constants[name] = terms[0] if alone else tuple(terms)
            yield name, constants[name], inside
        else:
            constants.pop(name, None)


def literal_spans(terms: tuple) -> list[tuple[int, int]]:
    """The spans of all literals that the terms lead to, each once, in order of use.

    Terms of one assignment are followed once, so values that double with
    every assignment (``a = a + a``) cost no more than their literals.
    """
    found, followed, waiting = {}, set(), [terms]
    while waiting:
        term = waiting.pop()
        if isinstance(term[0], int):
            found[term] = None
        elif id(term) not in followed:
            followed.add(id(term))
            waiting.extend(reversed(term))
    return list(found)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """All secrets of a text as (start, kind, end), sorted; kind counts in KINDS, positions in code points."""
    found = {(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 20}
    found |= {(m.start(), 2, m.end()) for m in HEX.finditer(text)}
    if "=" in text or ":" in text:
        found |= {(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6}
        tails_from, tails_to, tails = 0, 0, []
        for name, terms, inside in assignments(text):
            if sensitive := name_score(name):
                spans = literal_spans(terms)
                start, end = spans[-1]
                if inside and len(spans) == 1:
                    # Assignments inside one value end where it ends, so all are scored in one pass over it.
                    if end != tails_to or start < tails_from:
                        tails_from, tails_to, tails = start, end, tail_scores(text[start:end])
                    score = tails[start - tails_from] if start < end else 0.0
                else:
                    score = literal_score("".join(text[a:b] for a, b in spans))
                if sensitive + score >= LITERAL_SCORE:
                    found |= {(start, 3, end) for start, end in spans if end > start}
    return sorted(found)


def scan_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and secrets, an array of (start, kind, end) in order of start.

    ``kind`` is assign, access, hex (the fixed patterns) or literal (found
    by the lexer). A NULL text counts as empty. Repeated rows each give a
    row; other columns are ignored; an empty table gives no rows.
    """
    secret = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"start": a, "kind": KINDS[kind], "end": b} for a, kind, b in find_secrets(text.as_py() or "")] for text in batch["text"]
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(secret))], ["doc_id", "secrets"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(scan, "doc_id long, secrets array<struct<start: long, kind: string, end: long>>")


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts by pattern, a digest of the pattern spans, and all spans as text, for each scanned document.

    Spans are written kind:start:end and joined by commas.
    """
    by_pattern = F.filter("secrets", lambda s: s.kind != "literal")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(written(by_pattern), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
        count("literal").alias("n_literal"),
    )
