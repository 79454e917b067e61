"""Finds passages of benchmark items in documents, in built-in functions only.

A document is contaminated where ten consecutive words of an item (all words of a shorter item)
occur in it. This is a set join with containment 1, so each window needs just one prefix token: its
rarest word, counted over the whole corpus. Words of documents meet windows on that token alone;
bounds on length and position drop alignments that would stick out of the document, and the rest
are compared word by word, where the document is read. Only hits are shuffled, under a hash of the
text, so copies of a text are one and need no key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.native import let, settled

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def tokens(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII; none for null."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(parts, lambda w: w != "")


def text_key() -> list[Column]:
    """Two independent hashes that stand for a text; null is as empty."""
    text = F.coalesce("text", F.lit(""))
    return [F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b")]


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Each distinct window of item words, with the ids of its items."""
    def cut(words: Column) -> Column:
        last = F.greatest(F.size(words) - size, F.lit(0))
        return F.when(F.size(words) == 0, F.array().cast("array<array<string>>")).otherwise(
            F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(words, i + 1, size)))

    return (benchmark.select("item_id", F.explode(let(tokens(F.col("text")), cut)).alias("win"))
            .groupBy("win").agg(F.collect_set("item_id").alias("items")))


def prefix_tokens(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window that may occur (win, items) with its rarest word and the offset of that."""
    # The outer forms keep Spark from splitting each text once more to see whether it has any word.
    seen = documents.select(F.explode_outer(tokens(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    # A window with a word that no document has can't occur: the inner join on its words drops it.
    ranked = windows.select("win", "items", F.posexplode("win").alias("offset", "word")).join(seen, "word")
    return (ranked.groupBy("win").agg(
                F.min(F.struct("n", "word", "offset")).alias("rarest"), F.count("*").alias("present"),
                F.first("items").alias("items"))
            .where(F.col("present") == F.size("win"))
            .select("rarest.word", "rarest.offset", "win", "items"))


def covered(spans: Column) -> Column:
    """Number of positions inside at least one of the spans (start, end exclusive)."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(F.sort_array(spans), start, lambda a, s: F.struct(
        (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["reach"]), F.lit(0))).alias("n"),
        F.greatest(a["reach"], s["end"]).alias("reach")))["n"]


def hits(documents: DataFrame, benchmark: DataFrame, size: int, most_chars: int = 32 << 20) -> DataFrame:
    """text_a, text_b, spans and items of the distinct texts that hold a window of an item.

    Every task gets the windows, in blocks of about `most_chars` characters; the texts are read once
    for each block.
    """
    windows = settled(item_windows(benchmark, size), "windows")
    anchors = settled(prefix_tokens(documents, windows), "anchors")
    chars = anchors.agg(F.sum(F.length(F.array_join("win", " ")))).first()[0] or 0
    blocks, start, end = 1 + chars // most_chars, F.col("at") - F.col("offset"), F.col("at") - F.col("offset") + F.size("win")
    words = documents.select(*text_key(), tokens(F.col("text")).alias("words")).select(
        "*", F.posexplode_outer("words").alias("at", "word"))
    found = None
    for block in range(blocks):
        part = F.broadcast(anchors.where(F.pmod(F.xxhash64("win"), F.lit(blocks)) == block).withColumnRenamed("word", "anchor"))
        met = words.join(part, (F.col("word") == F.col("anchor")) & (start >= 0) & (end <= F.size("words"))
                         & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("win")) == F.col("win"))).select(
            "text_a", "text_b", F.struct(start.alias("start"), end.alias("end")).alias("span"), F.xxhash64("win").alias("win"), "items")
        found = met if found is None else found.unionByName(met)
    # The items of a window are kept once for each text, however often the window is in it.
    return found.groupBy("text_a", "text_b", "win").agg(F.collect_set("span").alias("spans"), F.first("items").alias("items")).groupBy(
        "text_a", "text_b").agg(F.flatten(F.collect_list("spans")).alias("spans"),
                                F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document: n_words, n_hit (words inside an item's window), n_items, items_sha256 (of the
    comma-joined item ids, sorted as text) and contaminated.

    Null and empty texts have no words and are clean. Repeated items count once per id; items
    without words match nothing. Reads `doc_id`, which may be null or repeat, and `text`, `item_id`
    and `text` only.
    """
    found = hits(documents, benchmark, size).select(
        "text_a", "text_b", covered(F.col("spans")).alias("n_hit"),
        F.array_sort(F.transform("items", lambda i: i.cast("string"))).alias("items"))
    found = settled(found.select("text_a", "text_b", "n_hit", F.size("items").alias("n_items"),
                                 F.sha2(F.array_join("items", ","), 256).alias("items_sha256")), "hits")
    texts = documents.select("doc_id", F.size(tokens(F.col("text"))).cast("long").alias("n_words"), *text_key())
    return texts.join(found, ["text_a", "text_b"], "left").select(
        "doc_id", "n_words", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_hit", "n_items")],
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The documents that hold no window of an item; columns as they were."""
    found = settled(hits(documents, benchmark, size).select("text_a", "text_b"), "hits")
    return documents.select(F.struct("*").alias("row"), *text_key()).join(found, ["text_a", "text_b"], "left_anti").select("row.*")
