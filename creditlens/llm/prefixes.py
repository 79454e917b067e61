"""Merges conversations into a tree of shared beginnings, and measures every node of it.

Equal beginnings get equal hashes, so counting them gives the nodes. Nodes in a row with the same
members form a chain, and a conversation is a short path of chains. These paths, sorted, are cut into
shards. A shard encodes its part of the tree as balanced parentheses and keeps the range of the excess
of each block: the parenthesis that closes a node delimits its subtree, the rank of leaf pairs in
between counts its leaves, and cumulative arrays add up what it saves. Chains on the border of shards
are in several of them; what these say of a chain is added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.native import settled
from creditlens.operators.scans import running_sums, sorted_ranges

BLOCK, AT_ONCE, FAR = 256, 1 << 14, np.iinfo(np.int64).max


class Parentheses:
    """A balanced sequence that finds closing parentheses from the least excess of its blocks.

    The excess is the number of open parentheses so far. It falls by one at a time, so going forwards
    the first block whose least excess is low enough holds the position sought, and the greatest one
    need not be kept. The blocks' values form a tree of minima, which is searched for many at once.
    """

    def __init__(self, opening: np.ndarray) -> None:
        self.excess = np.cumsum(np.where(opening, 1, -1))
        self.blocks = np.full((-(-len(opening) // BLOCK), BLOCK), FAR)
        self.blocks.flat[: len(opening)] = self.excess
        self.least = [self.blocks.min(axis=1)]
        while len(self.least[-1]) > 1:
            below = self.least[-1] if len(self.least[-1]) % 2 == 0 else np.append(self.least[-1], FAR)
            self.least[-1] = below
            self.least.append(below.reshape(-1, 2).min(axis=1))

    def closing(self, at: np.ndarray) -> np.ndarray:
        """The position that closes each of the opening positions."""
        return np.concatenate([self._closing(at[i : i + AT_ONCE]) for i in range(0, len(at), AT_ONCE)] or [at])

    def _closing(self, at: np.ndarray) -> np.ndarray:
        goal, node = self.excess[at] - 1, at // BLOCK
        fits = (self.blocks[node] <= goal[:, None]) & (np.arange(BLOCK) > (at % BLOCK)[:, None])
        out, away = node * BLOCK + fits.argmax(axis=1), np.flatnonzero(~fits.any(axis=1))
        node, goal = node[away], goal[away]
        height = np.full(len(away), -1)
        for level, least in enumerate(self.least[:-1]):  # up, until the next node to the right reaches the goal
            up = height < 0
            right = up & (node % 2 == 0) & (least[np.minimum(node | 1, len(least) - 1)] <= goal)
            height[right] = level
            node = np.where(right, node + 1, np.where(up, node // 2, node))
        for level in range(len(self.least) - 1, 0, -1):  # down, to the first block that does
            down = height == level
            left = self.least[level - 1][np.where(down, 2 * node, 0)] <= goal
            node, height = np.where(down, 2 * node + ~left, node), height - down
        out[away] = node * BLOCK + (self.blocks[node] <= goal[:, None]).argmax(axis=1)
        return out


def measure(rows: Iterator[tuple[int, list[dict]]]) -> dict[str, list]:
    """The chains of a shard (sorted rows of a conversation and its path), and what lies below each."""
    opening: list[bool] = []
    chains: list[dict] = []
    above: list[int] = []
    own: list[tuple[int, int]] = []  # chain and its parent, where the conversation it is named after lies here
    stack: list[int] = []
    for conv, path in rows:
        same = 0
        while same < min(len(stack), len(path)) and all(chains[stack[same]][k] == path[same][k] for k in ("n", "first")):
            same += 1
        opening += [False] * (len(stack) - same) + [True] * (len(path) - same)
        del stack[same:]
        for chain in path[same:]:
            above.append(stack[-1] if stack else -1)
            stack.append(len(chains))
            chains.append(chain)
        own += [(i, above[i]) for i in stack if chains[i]["first"] == conv]
    opening += [False] * len(stack)
    if not chains:
        return {}

    shape, (mine, parents) = np.array(opening), np.array(own, np.int64).reshape(-1, 2).T
    starts = np.flatnonzero(shape)
    ends = Parentheses(shape).closing(starts)
    pairs = np.append(shape[:-1] & ~shape[1:], False)
    # The last chain looks like a leaf where its continuations lie in the next shard.
    pairs[starts[-1]] = chains[-1]["leaf"]
    leaves = np.concatenate(([0], np.cumsum(pairs)))
    gain, n_words = np.zeros(len(chains), np.int64), np.array([c["words"] for c in chains])
    gain[mine] = (np.array([-c["n"] for c in chains])[mine] - 1) * n_words[mine]
    gains, size = np.concatenate(([0], np.cumsum(gain))), (ends - starts + 1) // 2
    order = np.arange(len(chains))
    return {**{k: [c[k] for c in chains] for k in ("n", "first", "top", "bottom", "before")},
            "parent": [chains[i]["first"] if i >= 0 else None for i in above],
            "children": np.bincount(parents[parents >= 0], minlength=len(chains)),
            "leaves": leaves[ends] - leaves[starts], "saved": gains[order + size] - gains[order]}


def ending(paths: DataFrame) -> DataFrame:
    """For each node (a, b) where conversations end, their number and the SHA-256 of their sorted ids.

    Ids are joined in runs of at most 8192, and one task feeds the runs of a node to the hash in order,
    holding one at a time.
    """
    ends = paths.groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "depth").alias("end"))
    runs = ends.groupBy("end", F.shiftright("conv_id", 13).alias("run")).agg(
        F.count("*").alias("n"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def feed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, n, digest = None, 0, hashlib.sha256()
        for batch in batches:
            done = []
            for a, b, more, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if node != (a, b):
                    done += [(*node, n, digest.hexdigest())] if node else []
                    node, n, digest = (a, b), 0, hashlib.sha256()
                digest.update(f",{ids}".encode() if n else ids.encode())
                n += more
            if done:
                yield pa.record_batch(dict(zip(names, zip(*done, strict=True), strict=True)))
        if node:
            yield pa.record_batch(dict(zip(names, zip((*node, n, digest.hexdigest())), strict=True)))

    names = ("a", "b", "n_ends", "ends_sha256")
    return runs.repartition("end").sortWithinPartitions("end", "run").select("end.a", "end.b", "n", "ids").mapInArrow(
        feed, "a long, b long, n_ends long, ends_sha256 string")


def beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning of every conversation: conv_id, depth, a and b (its hashes), words of its last
    turn, and before (words of the turns ahead of it)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("h"), F.xxhash64(text, role, F.lit(1)).alias("i"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    placed = running_sums(sorted_ranges(rows, "conv_id", "turn", "h", "i"), ["conv_id"], ["turn", "h", "i"], depth=F.lit(1))
    # A sum of hashes that take in the place of each turn stands for the whole sequence.
    summed = running_sums(placed, ["conv_id"], ["depth"], so_far=F.col("words"), **{
        c: F.xxhash64("depth", *order).cast("decimal(20,0)") for c, order in (("x", ("h", "i")), ("y", ("i", "h")))})
    roots = turns.select("conv_id").unionByName(conversations.select("conv_id")).where("conv_id is not null").distinct()
    return summed.select("conv_id", "depth", F.xxhash64("x", "y").alias("a"), F.xxhash64("y", "x").alias("b"), "words",
                         (F.col("so_far") - F.col("words")).alias("before")).unionByName(
        roots.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "words", "before")]))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree, a distinct beginning of one or more conversations, its members.

    conv_id (the smallest member), depth (turns), parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens (words not stored again, summed over the subtree: those of each node's last turn, for
    each member but one) and ends_sha256 (of the comma-joined ids of the members that end here). The
    root has depth 0 and all conversations as members.

    Reads conv_id (an integer), turn, role and text; null roles and texts are empty. Turns go by `turn`,
    null first, and those that share it in an order that depends on role and text only. `conversations`
    adds ids that may have no turns. Rows without conv_id are left out. Without any conversation there
    is no node.
    """
    paths = settled(beginnings(turns, turns.limit(0) if conversations is None else conversations), "beginnings")
    counted = paths.groupBy("a", "b").agg(
        F.min("conv_id").alias("first"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"),
        F.first("words").alias("words"), F.first("before").alias("before"))
    nodes = counted.join(ending(paths), ["a", "b"], "left").fillna(
        {"n_ends": 0, "ends_sha256": hashlib.sha256().hexdigest()}).select(
        "*", (-F.col("n_convs")).alias("n"), (F.col("n_ends") == F.col("n_convs")).alias("leaf"))
    nodes = settled(nodes, "nodes")

    # All conversations meet in the root: it is one row, and its values are added without a join.
    root = nodes.where("depth = 0").select("n", "first", "leaf").first() or (None, None, None)
    placed = paths.where("depth > 0").join(nodes.select("a", "b", "n", "first", "leaf"), ["a", "b"]).unionByName(
        paths.where("depth = 0").select("*", F.lit(root[0]).cast("long").alias("n"), F.lit(root[1]).cast("long").alias("first"),
                                        F.lit(root[2]).cast("boolean").alias("leaf")))
    chains = placed.groupBy("conv_id", "n", "first").agg(
        F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.min("before").alias("before"),
        F.sum("words").alias("words"), F.max("leaf").alias("leaf"))
    # Of equal conversations only the first adds anything.
    routes = chains.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("n", "first", "top", "bottom", "before", "words", "leaf"))).alias("path")).where(
        F.element_at("path", -1)["first"] == F.col("conv_id"))

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := measure((r["conv_id"], r["path"]) for batch in batches for r in batch.to_pylist()):
            yield pa.record_batch(found)

    parts = routes.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(
        shard, "n long, first long, top long, bottom long, before long, parent long, children long, leaves long, saved long")
    merged = parts.groupBy("n", "first").agg(
        *[F.first(c).alias(c) for c in ("top", "bottom", "parent")], F.first("before").alias("ahead"),
        *[F.sum(c).alias(c) for c in ("children", "leaves", "saved")])
    return nodes.join(merged, ["n", "first"]).select(
        F.col("first").alias("conv_id"), "depth",
        F.when(F.col("depth") > F.col("top"), F.col("first")).otherwise(F.col("parent")).alias("parent_conv_id"), "n_convs",
        F.when(F.col("depth") < F.col("bottom"), 1).otherwise(F.col("children")).alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("saved") - (F.col("n_convs") - 1) * (F.col("before") - F.col("ahead"))).alias("saved_tokens"), "ends_sha256")
