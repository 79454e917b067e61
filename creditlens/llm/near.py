"""Joins documents whose sets of word shingles are similar, losing no link between different texts.

Texts with the same words form one class, so copies are never paired. Each class gets a signature of
minimum hashes, cut into trees of an LSH forest: classes that share a prefix of a tree are
candidates. Prefixes start at full depth and are shortened until the forest's expected recall at the
threshold reaches the target. Within a prefix every class is tied to the smallest one only; the
connected candidates are then brought together and compared exactly.

Pages of one template may chain into a crowded group, though few of them are similar enough. Such a
group is first taken apart by the rarest shingles of its texts: two sets that reach the threshold have
one of these in common, so no link is lost. What then still hangs together is compared in blocks.

Candidates grow with the corpus, so joins with them ask for a merge join: one plan at every size, and
no broadcast without a bound.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.counts import bucket_counts
from creditlens.llm.native import keyed, settled
from creditlens.llm.words import BASE, mix, shingles, word_hashes

BLOCK_TEXTS, BLOCK_CHARS = 1024, 8 << 20
COUNTER_BITS, SALTS = 18, 32


def prefix_depth(threshold: float, trees: int, recall: float, deepest: int = 16) -> int:
    """The longest prefix at which a pair at the threshold meets in some tree with that chance."""
    depth = deepest
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def forest_prefixes(sets: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """A hash of each tree's prefix of `depth` minimum hashes."""
    rng = np.random.default_rng(7)
    a = rng.integers(0, 1 << 32, trees * depth, np.uint32) | np.uint32(1)
    b = rng.integers(0, 1 << 32, trees * depth, np.uint32)
    low, least = (sets >> np.uint64(32)).astype(np.uint32), np.full(trees * depth, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 512):
        np.minimum(least, (low[i : i + 512, None] * a ^ b).min(axis=0), out=least)
    out = np.arange(trees, dtype=np.uint64)
    for level in least.reshape(trees, depth).T.astype(np.uint64):
        out = mix(out * np.uint64(BASE) + level)
    return out


def signatures(rows: DataFrame, size: int, trees: int, depth: int) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, unnamed, doc, text, words in zip(batch.key, batch.unnamed, batch.doc_id, batch.text,
                                                      word_hashes(list(batch.text)), strict=True):
                if len(words):
                    same = hashlib.blake2b(words.tobytes(), digest_size=16).digest()
                    prefixes = forest_prefixes(shingles(words, size), trees, depth).view(np.int64)
                    out.append((key, unnamed, doc, same, len(text), prefixes))
            yield pd.DataFrame(out, columns=["key", "unnamed", "doc_id", "words", "chars", "prefixes"])

    # A null id would turn the others of its batch into inexact numbers.
    return rows.select("key", F.col("row.doc_id").isNull().alias("unnamed"), F.coalesce("row.doc_id", F.lit(0)).alias("doc_id"),
                       "row.text").mapInPandas(
        sign, "key long, unnamed boolean, doc_id long, words binary, chars long, prefixes array<long>")


def ties(members: DataFrame) -> DataFrame:
    """Edges (a, b) from every id of a prefix to the smallest one."""
    leaders = members.groupBy("prefix").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    return members.join(leaders.hint("merge"), "prefix").where("id > leader").select(
        F.col("id").alias("a"), F.col("leader").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """(id, root) for every id in the edges (a, b), root being the smallest id connected to it.

    Alternates two steps until nothing changes: each vertex ties its larger neighbours, then its
    smaller ones, to the smallest vertex it knows. All state is in tables.
    """
    def tie(pairs: DataFrame) -> DataFrame:
        # (a, b): b becomes tied to the least neighbour of a
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        return pairs.join(least, "a")

    edges, before = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = tie(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = tie(large)
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").unionByName(
            small.select("a", F.col("m").alias("b")))
        edges = settled(small.distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
        before = now


def in_blocks(groups: DataFrame) -> DataFrame:
    """Adds the number of blocks in which the texts of each one's group are compared."""
    return groups.join(groups.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("chars") / BLOCK_CHARS)).cast("int").alias("blocks")), "root")


def rarest(found: np.ndarray, counts: np.ndarray, threshold: Fraction) -> np.ndarray:
    """So many of a set's rarest shingles that every set that is similar enough has one of its own among them.

    `counts` only has to be the same for all sets: it counts shingles by the first bits of their hashes.
    """
    least_common = -(-threshold.numerator * len(found) // threshold.denominator)
    order = np.lexsort((found, counts[found >> np.uint64(64 - COUNTER_BITS)]))
    return found[order[: len(found) - least_common + 1]]


def taken_apart(crowded: DataFrame, size: int, threshold: float) -> DataFrame:
    """(id, root) of the texts (id, root, text) that may still be similar to others of their group."""
    def buckets(texts: list[str]) -> Iterator[np.ndarray]:
        for words in word_hashes(texts):
            yield (shingles(words, size) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)

    counts = bucket_counts(crowded.select(F.lit("").alias("label"), "text"), buckets, 1 << COUNTER_BITS)[""]
    t = Fraction(threshold).limit_denominator(1000)

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rare = [rarest(shingles(words, size), counts, t).view(np.int64) for words in word_hashes(list(batch.text))]
            yield pd.DataFrame({"id": batch.id, "root": batch.root, "rare": rare})

    members = settled(crowded.select("id", "root", "text").mapInPandas(pick, "id long, root long, rare array<long>").select(
        "id", "root", F.explode("rare").alias("rare")).select("id", F.xxhash64("root", "rare").alias("prefix")), "rare-shingles")
    # Texts of a common shingle meet in several parts first, and only the smallest of each part after that.
    part = F.pmod(F.xxhash64("id"), F.lit(SALTS))
    return components(ties(members.select("id", F.xxhash64("prefix", part).alias("prefix"))).unionByName(
        ties(members.groupBy("prefix", part).agg(F.min("id").alias("id")).select("id", "prefix"))))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common members of each two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    member, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(n > 1) - 1
    keep = n[column] > 1  # a member of one set alone adds to no overlap
    owner, column = owner[keep], shared[column[keep]]
    out, order = np.zeros((len(sets), len(sets)), np.float32), np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, (lo, lo + 2048))
        part = np.zeros((len(sets), 2048), np.float32)
        part[owner[a:b], column[a:b] - lo] = 1
        out += part @ part.T
    return out


def compare(group: pd.DataFrame, size: int, threshold: float) -> pd.DataFrame:
    """Exact links within one block of texts, or between the two blocks in it.

    Returns per text the number of documents it links to and the smallest text connected to it here.
    """
    group = group.drop_duplicates("id").sort_values("id", ignore_index=True)
    sets = [shingles(w, size) for w in word_hashes(list(group.text))]
    sizes, t = np.array([len(s) for s in sets]), Fraction(threshold).limit_denominator(1000)
    common = overlaps(sets).astype(np.int64)
    linked = common * (t.numerator + t.denominator) >= t.numerator * (sizes[:, None] + sizes)
    block = group.block.to_numpy()
    if group.i[0] != group.j[0]:
        linked &= block[:, None] != block
    np.fill_diagonal(linked, False)
    root, before = np.arange(len(group)), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
    return pd.DataFrame({"id": group.id, "links": linked @ group.copies.to_numpy(), "root": group.id.to_numpy()[root]})


def similar_rows(rows: DataFrame, threshold: float = 0.8, size: int = 5, trees: int = 48,
                 recall: float = 0.9995) -> DataFrame:
    """key, first, n_links and n_copies of the rows (key, row) that are similar to others.

    `first` is (unnamed, doc_id, key) of the row with the smallest doc_id among those connected; rows
    without a doc_id come last.
    """
    signed = settled(signatures(rows, size, trees, prefix_depth(threshold, trees, recall)), "signatures")
    classes = settled(signed.groupBy("words").agg(
        F.min(F.struct("unnamed", "doc_id", "key", "chars", "prefixes")).alias("least"), F.count("*").alias("copies")).select(
            "words", F.col("least.key").alias("id"), F.struct("least.unnamed", "least.doc_id", "least.key").alias("first"),
            F.col("least.chars").alias("chars"), F.col("least.prefixes").alias("prefixes"), "copies"), "classes")

    tied = components(ties(classes.select("id", F.explode("prefixes").alias("prefix"))))
    groups = settled(in_blocks(tied.join(classes.select("id", "chars", "copies"), "id")), "groups")
    near = settled(groups.hint("merge").join(rows.select(F.col("key").alias("id"), "row.text"), "id"), "candidates")
    crowded = near.where("blocks > 1")
    if not crowded.isEmpty():
        apart = in_blocks(taken_apart(crowded, size, threshold).join(crowded.select("id", "chars", "copies"), "id"))
        near = near.where("blocks = 1").unionByName(apart.hint("merge").join(crowded.select("id", "text"), "id"))
    placed = (near.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "copies", "root", "text", "block", F.least("block", "other").alias("i"),
                      F.greatest("block", "other").alias("j")))
    links = settled(placed.groupBy("root", "i", "j").applyInPandas(
        lambda g: compare(g, size, threshold), "id long, links long, root long"), "links")
    groups = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    firsts = settled(groups.join(classes.select("id", "first").hint("merge"), "id").groupBy("root").agg(
        F.min("first").alias("least")), "firsts")
    of_class = (classes.select("words", "id", "first", "copies")
                .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                .join(groups.join(firsts.hint("merge"), "root").select("id", "least"), "id", "left")
                .where("copies > 1 or links > 0"))
    return signed.select("key", "words").join(of_class, "words").select(
        "key", F.coalesce("least", "first").alias("first"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("copies").alias("n_copies"))


def similar_documents(documents: DataFrame, **how) -> DataFrame:
    """One row per document: doc_id, class_id, n_links, n_copies.

    `class_id` is the smallest doc_id among the documents connected by links, `n_links` the number of
    other documents whose shingle sets have a Jaccard similarity of at least the threshold, copies
    included, and `n_copies` how many documents have exactly its words. Null texts and texts without
    words link to nothing. Every row is a document of its own, also where its `doc_id` is null or
    repeated; other columns are ignored.
    """
    rows = keyed(documents.select("doc_id", "text"))
    first = F.col("first")
    return rows.select("key", "row.doc_id").join(similar_rows(rows, **how), "key", "left").select(
        "doc_id", F.when(first.isNull(), F.col("doc_id")).when(~first["unnamed"], first["doc_id"]).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def keep_one_of_each(documents: DataFrame, **how) -> DataFrame:
    """The documents without near duplicates of smaller doc_id; columns as they were. Of rows that
    share that doc_id, one stays."""
    rows = keyed(documents)
    repeated = similar_rows(rows, **how).where("first.key != key").select("key")
    return rows.join(repeated.hint("merge"), "key", "left_anti").select("row.*")
