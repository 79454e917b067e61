"""Finds credentials in texts: by fixed formats, and by formats learned from the credentials found.

For each kind of credential a probabilistic automaton is inferred: the found values form a prefix
tree over classes of characters, and states at the same place of the string whose outgoing and ending
frequencies are statistically compatible are merged. So an automaton keeps the lengths and the order
that it has seen. Other strings that mix letters and digits are then scored by how likely an automaton
is to write them, and names made of ordinary words are told apart by the letters that follow each other.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")  # runs are taken whole, so the least length can stand here
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
CLASSES = str.maketrans({c: k for k, chars in {
    "0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ"}.items()
    for c in chars})


#: a to z as 1 to 26, also from capitals; anything else is 0.
LETTERS = np.array([c - 96 if 97 <= c <= 122 else c - 64 if 65 <= c <= 90 else 0 for c in range(256)])


def letter_pairs(text: str) -> np.ndarray:
    """Every two neighbours of the text that are both letters, as one number each."""
    codes = LETTERS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    return (codes[:-1] * 27 + codes[1:])[(codes[:-1] > 0) & (codes[1:] > 0)]


def fixed(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of every credential in one of the fixed formats, in order."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


class Automaton:
    """A probabilistic automaton over character classes, inferred from sample strings."""

    def __init__(self, values: list[str], pairs: np.ndarray | None = None, alpha: float = 0.05) -> None:
        """`pairs` counts the letter pairs of ordinary text; without it every string is as unlike words."""
        self.next: list[dict[str, int]] = [{}]
        self.depth = [0]
        self.used: list[dict[str, int]] = [{}]  # "" counts the strings that end here
        for value in values:
            state = 0
            for c in value.translate(CLASSES):
                self.used[state][c] = self.used[state].get(c, 0) + 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.depth.append(self.depth[state] + 1)
                    self.used.append({})
                state = self.next[state][c]
            self.used[state][""] = self.used[state].get("", 0) + 1
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.merge()
        self.total = [sum(u.values()) for u in self.used]
        self.usual = np.zeros(27 * 27)
        if pairs is not None:
            table = pairs.reshape(27, 27) + 1.0
            self.usual = np.log(26 * table / table.sum(axis=1, keepdims=True)).ravel()
        scores, wordy = sorted(self.score(v) for v in values), sorted(self.wordiness(v) for v in values)
        self.least, self.most = (scores[len(scores) // 50], wordy[-1 - len(wordy) // 50]) if values else (math.inf, 0.0)

    def compatible(self, a: int, b: int) -> bool:
        """Whether two states and all that follows them could have one distribution."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self.used[a].values()), sum(self.used[b].values())
            slack = self.bound * (n**-0.5 + m**-0.5)
            for c in self.used[a].keys() | self.used[b].keys():
                if abs(self.used[a].get(c, 0) / n - self.used[b].get(c, 0) / m) > slack:
                    return False
            pairs += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return True

    def merge(self) -> None:
        kept, at = [0], 0
        while at < len(kept):
            for c, child in list(self.next[kept[at]].items()):
                if child in kept:
                    continue
                twin = next((k for k in kept if self.depth[k] == self.depth[child] and self.compatible(k, child)), None)
                if twin is None:
                    kept.append(child)
                    continue
                self.next[kept[at]][c] = twin
                pairs = [(twin, child)]
                while pairs:  # folds the subtree of the child into the kept state
                    a, b = pairs.pop()
                    for s, n in self.used[b].items():
                        self.used[a][s] = self.used[a].get(s, 0) + n
                    for s, below in self.next[b].items():
                        if s in self.next[a]:
                            pairs.append((self.next[a][s], below))
                        else:
                            self.next[a][s] = below
            at += 1
            if at == len(kept):  # folding may have given earlier states new children
                at = next((i for i, k in enumerate(kept) if any(x not in kept for x in self.next[k].values())), at)

    def score(self, value: str) -> float:
        """Mean log-likelihood per character, the end included. Unseen steps cost much, and a string that
        ends where none did is none of this format."""
        state, total = 0, 0.0
        for c in [*value.translate(CLASSES), ""]:
            ended = c in self.used[state]
            total += math.log(max(self.used[state].get(c, 0) / max(self.total[state], 1), 1e-4))
            state = self.next[state].get(c, 0)
        return total / (len(value) + 1) if ended else -math.inf

    def wordiness(self, value: str) -> float:
        """How much likelier the value's letters follow each other in ordinary words than by chance."""
        found = letter_pairs(value)
        return float(self.usual[found].mean()) if len(found) else 0.0

    def accepts(self, value: str) -> bool:
        """Whether the value is as likely, and as unlike words, as all but a few of the known ones."""
        return self.score(value) >= self.least and self.wordiness(value) <= self.most


def learn(documents: DataFrame, sample: int = 300) -> list[Automaton]:
    """An automaton per kind of credential in the documents.

    All texts are searched, and the pairs of letters in all of them are counted. Each automaton is
    inferred from at most `sample` distinct values of its kind, those with the smallest hashes. Kinds
    with fewer than 20 values teach nothing.
    """
    def values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = np.zeros(27 * 27, np.int64)
        for batch in batches:
            texts = [t for t in batch.text if t]
            for text in texts:
                pairs += np.bincount(letter_pairs(text), minlength=len(pairs))
            yield pd.DataFrame([(k, v, 1) for t in texts for _, k, _, v in fixed(t)], columns=["kind", "value", "n"])
        there = np.flatnonzero(pairs)
        yield pd.DataFrame({"kind": -1, "value": there.astype(str), "n": pairs[there]})

    found = documents.select("text").mapInPandas(values, "kind int, value string, n long").groupBy("kind", "value").agg(
        F.sum("n").alias("n"), F.xxhash64("value").alias("h")).persist()
    try:
        pairs = np.zeros(27 * 27, np.int64)
        for row in found.where("kind = -1").collect():
            pairs[int(row.value)] = row.n
        samples = [[r.value for r in found.where(F.col("kind") == k).orderBy("h").limit(sample).collect()] for k in range(3)]
    finally:
        found.unpersist()
    return [Automaton(s, pairs) for s in samples if len(s) >= 20]


def candidates(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """(start, end) of the strings that may be credentials, outside the spans taken, which are in order.

    What a span leaves of a longer string counts on its own, without the character that joins the two.
    """
    i = 0
    for m in CANDIDATE.finditer(text):
        at, end = m.span()
        while i < len(taken) and taken[i][1] <= at:
            i += 1
        if i == len(taken) or taken[i][0] >= end:
            yield at, end
            continue
        parts, k = [], i
        while k < len(taken) and taken[k][0] < end:
            parts.append((at, taken[k][0]))
            at = max(at, taken[k][1])
            k += 1
        for lo, hi in [*parts, (at, end)]:
            lo += m.start() < lo < hi and text[lo] in "+/_=-"
            hi -= lo < hi < end and text[hi - 1] in "+/_=-"
            if lo < hi and CANDIDATE.fullmatch(text[lo:hi]):
                yield lo, hi


def spans(text: str | None, formats: list[Automaton]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all credentials in the text, in order; those learned overlap no others."""
    text = text or ""
    found = [s[:3] for s in fixed(text)]
    learned = [(lo, 3, hi) for lo, hi in candidates(text, [(s, e) for s, _, e in found])
               if any(f.accepts(text[lo:hi]) for f in formats)]
    return sorted(found + learned)


def scan(documents: DataFrame, formats: list[Automaton]) -> DataFrame:
    """Per document: doc_id and `found`, an array of (start, kind, end); offsets are in code points,
    ends exclusive. Null and empty texts have none. Every row is a document of its own, also where its
    doc_id is null or repeated."""
    @F.pandas_udf("array<struct<start: int, kind: string, end: int>>")
    def find(text: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in spans(t, formats)] for t in text], dtype=object)

    return documents.select("doc_id", find("text").alias("found"))


def redact(documents: DataFrame, formats: list[Automaton], mark: str = "[SECRET]") -> DataFrame:
    """The documents with every credential replaced by `mark`; other columns pass untouched, but for
    `n_chars`, which follows the text."""
    def clean(text: str | None) -> str | None:
        if not text:
            return text
        out, at = [], 0
        for start, _, end in spans(text, formats):
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            i = batch.schema.get_field_index("text")
            yield batch.set_column(i, batch.schema.field(i), pa.array(
                [clean(t) for t in batch.column(i).to_pylist()], batch.schema.field(i).type))

    out = documents.mapInArrow(replace, documents.schema)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in out.columns else out
