"""The tree of conversations, the two-pass shuffle and the ranked search against brute-force versions.

All conversations and texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.llm import prefixes, queries, search, shuffling
from creditlens.llm.native import shared_folder

TURNS = "conv_id long, turn long, role string, text string"
DOCS = "doc_id long, text string"
NODE = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, below = defaultdict(list), defaultdict(list), {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below[node] = (sum(below[x][0] for x in children[node]) or 1, saved + sum(below[x][1] for x in children[node]))
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), *below[node], hashlib.sha256(
        ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest()) for node, m in members.items())


@pytest.mark.parametrize("partitions", ["1", "12"])
def test_prefix_tree_matches_brute_force(spark, partitions):
    rng = random.Random(4)
    conversations = {c: [("user", rng.choice(["a b", "a  b", "", "é ß"])) for _ in range(rng.randint(0, 5))] for c in range(-20, 200)}
    conversations |= {1000 + c: [("user", "the same")] * 3 for c in range(80)}  # copies
    conversations |= {c: [("user", "long")] * 300 + [("user", str(c))] for c in (5000, 5001)}
    conversations[2**60 + 1] = [("user", "x" * 100_000)]
    rows = [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]
    rng.shuffle(rows)
    rows = [(c, i or None, r, t or None) for c, i, r, t in rows] + [(None, 1, "user", "no conversation")]
    turns = spark.createDataFrame(rows, TURNS).withColumns({c: F.lit("own") for c in ("depth", "a", "part", "first")})
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = prefixes.prefix_tree(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
        assert tuple(got.columns) == NODE
        assert sorted(tuple(r) for r in got.fillna({"parent_conv_id": -1}).collect()) == tree(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_prefix_tree_of_nothing(spark):
    assert prefixes.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0


def test_repeated_and_unordered_turns_have_one_result(spark):
    rows = [(1, None, "user", "b"), (1, None, "user", "a"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, None, None)]
    one, other = (prefixes.prefix_tree(spark.createDataFrame(r, TURNS)).drop("ends_sha256").collect() for r in (rows, rows[::-1]))
    assert Counter(one) == Counter(other)
    assert max(r.depth for r in one) == 4


def test_parentheses_close_where_a_stack_says():
    rng = random.Random(1)
    for size in (1, 5, 300, 4000):
        opening, depth, left = [], 0, size
        while left or depth:
            up = left and (not depth or rng.random() < 0.6)
            opening.append(bool(up))
            depth, left = (depth + 1, left - 1) if up else (depth - 1, left)
        stack, want = [], {}
        for i, up in enumerate(opening):
            if up:
                stack.append(i)
            else:
                want[stack.pop()] = i
        starts = np.flatnonzero(opening)
        assert prefixes.Parentheses(np.array(opening)).closing(starts).tolist() == [want[i] for i in starts.tolist()]


def shuffled(spark, rows, seed=0, shards=8, **how):
    folder = f"{shared_folder(rows)}/shuffled-{uuid.uuid4().hex}"
    shuffling.write_shuffled(rows, folder, seed=seed, **how)
    return shuffling.read_shards(spark, folder, shards)


def test_shuffle_keeps_all_rows_in_even_shards(spark):
    texts = [None, "", "same", "same", "x" * 300_000, *(f"text {i}" for i in range(200))]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id")] * 3 + [(7, "repeated")] * 401
    docs = spark.createDataFrame(rows, DOCS).withColumns({c: F.lit("own") for c in ("bucket", "place", "row", "shard", "total")})
    got = shuffled(spark, docs, bucket_bytes=20_000)
    assert got.columns == [*(c for c in docs.columns if c != "shard"), "shard", "slot"]
    got = got.collect()
    assert Counter((r.doc_id, r.text, r.total) for r in got) == Counter((*r, "own") for r in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {len(rows) // 8, len(rows) // 8 + 1}


def test_shuffle_follows_its_seed(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(500)], DOCS)

    def order(seed):
        return [r.doc_id for r in shuffled(spark, docs, seed, bucket_bytes=1000).orderBy("shard", "slot").collect()]

    first = order(1)
    assert first == order(1) != order(2)
    # Neighbours in the table are no neighbours in the shuffled order.
    assert sum(abs(a - b) == 1 for a, b in zip(first, first[1:], strict=False)) < 10
    assert shuffled(spark, docs.limit(0)).count() == 0
    assert sorted(r.shard for r in shuffled(spark, docs.limit(3)).collect()) == [0, 2, 5]


def ranked(docs: list[tuple], items: list[tuple], top: int) -> set[tuple]:
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [(i, Counter(words(t))) for i, t in docs]
    n_docs, n_words = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df, terms, out = Counter(w for _, c in counts for w in c), defaultdict(set), set()
    for i, t in items:
        terms[i].update(words(t))
    for item, its in terms.items():
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(n_words, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m))
                        for w in its if w in c)
            if score:
                scores.append((-score, i is None, i or 0, i))
        out |= {(item, n, s[3], -s[0]) for n, s in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.mark.parametrize("most_chars", [32 << 20, 20])
def test_search_matches_brute_force(spark, most_chars):
    rng = random.Random(3)
    some = ["The", "the", "cat", "CAT9", "ÉTÉ", "été", "x_y", "日本", "a b", "over-fed", "dog", "mat", "rare"]
    docs = [(i, " ".join(rng.choices(some[:-1], k=rng.randint(0, 30)))) for i in range(300)]
    docs += [(300, None), (301, "..."), (302, ""), (None, "rare cat"), (7, "rare cat"), (7, "rare cat"), (2**60 + 1, "rare " * 50_000), (303, "cat")]
    items = [(1, "The cat, the mat."), (2, "rare"), (2, "dog"), (None, "été"), (4, None), (5, "?!"), (6, "unheard"), (7, "日本 a b x")]
    frame = spark.createDataFrame(docs, DOCS).repartition(7).withColumns({c: F.lit("own") for c in ("score", "item", "task", "rank")})
    got = search.search(frame, spark.createDataFrame(items, "item_id long, text string"), top=12, most_chars=most_chars).collect()
    assert {tuple(r) for r in got} == ranked(docs, items, 12)
    assert len(got) == len({(r.item_id, r["rank"]) for r in got})


def test_search_of_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a cat")], DOCS), spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0


def test_registered_columns(spark, sf0001):
    shards = queries.shuffled_shards(spark, sf0001)
    assert shards.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    docs = {r.doc_id: r.text or "" for r in queries.table(spark, sf0001, "documents").collect()}
    assert {r.doc_id: r.size for r in shards.collect()} == {i: len(t.encode()) + 1 for i, t in docs.items()}
    assert queries.benchmark_search(spark, sf0001).columns == ["item_id", "rank", "doc_id", "score"]
