"""Ranks all documents for each item of a list by the items' words, reading texts and no index.

The words of the items form one Aho-Corasick automaton, in which each word is guarded by a blank on
either side. Texts are brought to the same form and run through it, which finds every occurrence of
every item word in one pass; the automaton's outputs lead to the items. The first scan of the texts
counts in how many of them each word occurs. The second scores every text against all items at once
and keeps the best ones of each task.

Both scans send counts or best rows only, so nothing that grows with a text is stored or shuffled,
and a lost executor costs a new scan of its files. Tasks receive the items' words in blocks of
bounded size, with one pair of scans for each block.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP = re.compile(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TEXTS, ENTRIES = 256, 1 << 21


def guarded(text: str | None) -> str:
    """The words of a text (runs of ASCII letters, digits and characters beyond ASCII) with one blank
    before, between and after them. Only A to Z are lower-cased."""
    words = GAP.sub(" ", (text or "").encode("utf-8", "replace").lower().decode()).strip(" ")
    return f" {words} " if words else " "


class Terms:
    """The words of some items, as an automaton whose outputs map to the items."""

    def __init__(self, items: list[list[str]]) -> None:
        holders: dict[str, list[int]] = {}
        for item, words in enumerate(items):
            for word in words:
                holders.setdefault(word, []).append(item)
        self.words = sorted(holders)
        held = [holders[w] for w in self.words]
        self.n_items = np.array([len(h) for h in held])
        self.first = np.cumsum(self.n_items) - self.n_items
        self.items = np.array([i for h in held for i in h], np.int64)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, word in enumerate(self.words):
            found.add_word(f" {word} ", term)
        found.make_automaton()
        return found


def counted(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, dict[int, int]]:
    """Number of words of a text, and how often each term of the automaton is among them."""
    form = guarded(text)
    return form.count(" ") - 1, Counter(map(itemgetter(1), automaton.iter(form)))


def text_counts(documents: DataFrame, terms: Terms) -> tuple[int, int, list[int]]:
    """Documents with words, their words, and for each term the number of documents that hold it."""
    size = len(terms.words)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, sums = terms.automaton(), np.zeros(size + 2, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                n, tf = counted(automaton, text.as_py())
                sums[list(tf)] += 1
                sums[size:] += (n > 0, n)
        there = np.flatnonzero(sums)
        yield pa.record_batch({"term": there, "n": sums[there]})

    out = [0] * (size + 2)
    for term, n in documents.select("text").mapInArrow(scan, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n  # as many rows as the items have words, whatever the number of documents
    return out[size], out[size + 1], out[:size]


class Best:
    """The `top` best-scoring documents of each item among those offered so far."""

    def __init__(self, n_items: int, top: int) -> None:
        self.top, self.least = top, np.ones(n_items, np.int64)
        self.rows = [np.empty(0, np.int64)] * 4  # item, score, whether the id is missing, id

    def offer(self, scores: np.ndarray, missing: np.ndarray, ids: np.ndarray) -> None:
        """scores: documents by items."""
        doc, item = np.nonzero(scores >= self.least)
        rows = [np.concatenate(x) for x in zip(self.rows, (item, scores[doc, item], missing[doc], ids[doc]), strict=True)]
        order = np.lexsort((rows[3], rows[2], -rows[1], rows[0]))
        item = rows[0][order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        self.rows = [x[order[place < self.top]] for x in rows]
        last = order[place == self.top - 1]
        self.least[rows[0][last]] = rows[1][last]


def weights(n_documents: int, holding: list[int]) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in holding], np.int64)


def best_of_tasks(documents: DataFrame, terms: Terms, n_items: int, top: int) -> DataFrame:
    """item, score, doc_id and task of the best documents that each task has read."""
    n_documents, n_words, holding = text_counts(documents, terms)
    weight = weights(n_documents, holding)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, best = terms.automaton(), Best(n_items, top)
        docs: list[tuple[bool, int]] = []
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        entries = 0

        def score() -> None:
            # Sums stay far below 2**53, so adding them up as floating-point numbers is exact.
            item, value = (np.concatenate(x) for x in zip(*parts, strict=True))
            sums = np.bincount(item, value, len(docs) * n_items).astype(np.int64).reshape(len(docs), n_items)
            best.offer(sums, *np.array(docs, np.int64).T)
            docs.clear()
            parts.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                n, tf = counted(automaton, text.as_py())
                if not tf:
                    continue
                term, times = np.array(list(tf.items()), np.int64).T
                gain = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * (10 + 90 * n * n_documents // n_words)))
                size = terms.n_items[term]
                at = np.arange(size.sum()) + np.repeat(terms.first[term] - np.cumsum(size) + size, size)
                parts.append((terms.items[at] + len(docs) * n_items, np.repeat(gain, size)))
                docs.append((doc_id is None, doc_id or 0))
                entries += len(at)
                if len(docs) == TEXTS or entries > ENTRIES:
                    score()
                    entries = 0
        if docs:
            score()
        item, value, missing, ids = best.rows
        yield pa.record_batch({"item": item, "score": value, "doc_id": pa.array(ids, mask=missing.astype(bool))})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "item long, score long, doc_id long").withColumn("task", F.spark_partition_id())


def item_words(items: DataFrame, most_chars: int) -> Iterator[list[tuple[int | None, list[str]]]]:
    """The ids and distinct words of all items, in blocks of about `most_chars` characters of text."""
    texts = items.select(F.col("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // most_chars
    for block in range(blocks):
        words: dict[int | None, set[str]] = {}
        for item_id, text in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            words.setdefault(item_id, set()).update(guarded(text).split(" ")[1:-1])
        yield [(i, sorted(w)) for i, w in words.items() if w]


def ranked(rows: DataFrame, top: int, *keys: str | Column) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(documents: DataFrame, items: DataFrame, top: int = 10, most_chars: int = 32 << 20) -> DataFrame:
    """The `top` best documents of each item: item_id, rank (from 1), doc_id and score.

    Rare words count more, repeated ones ever less, and long texts need more of them. Equal scores
    rank by doc_id, with documents without one last. Reads `doc_id` (an integer) and `text` of the
    documents, `item_id` and `text` of the items. Every row is a document of its own. Items that share
    an id, also null, are one item with the words of all of them. Null and wordless texts match
    nothing, and an item that nothing matches has no rows.
    """
    spark, kind = documents.sparkSession, items.schema["item_id"].dataType.simpleString()
    found = [spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")]
    for block in item_words(items, most_chars):
        if block:
            names = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(block)], f"item long, item_id {kind}")
            best = best_of_tasks(documents, Terms([w for _, w in block]), len(block), top)
            # The best of many tasks meet in two steps, so no task reads those of all.
            best = ranked(best, top, "item", F.col("task") % 64).drop("rank")
            found.append(ranked(best, top, "item").join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found)
