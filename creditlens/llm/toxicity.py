"""Toxicity scores by weak supervision.

Many voters, each a lexicon or a pattern, look at every training text. A generative model of the
votes estimates how often each voter fires on toxic and on clean texts and how strongly voters
repeat one another, and so gives every text a probability of being toxic. A linear classifier over
the words then learns those probabilities and scores all texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.counts import bucket_counts
from creditlens.llm.words import word_hashes

BITS = 18
#: Common insults, one voter per line.
LEXICONS = (
    "idiot idiots idiotic moron morons moronic imbecile dimwit halfwit",
    "stupid dumb dumbass fool foolish brainless clueless",
    "trash garbage scum filth vermin parasite",
    "worthless useless pathetic loser losers failure",
    "disgusting vile repulsive filthy nasty gross",
    "clown joke laughable ridiculous coward",
    "bastard bitch asshole shit fuck fucking crap",
    "hate kill shut",
    "dummkopf arschloch idioten scheisse connard salaud abruti pendejo estupido imbecil",
)
LEARNED_VOTERS = 10


def buckets_of(words: np.ndarray) -> np.ndarray:
    return np.unique(words >> np.uint64(64 - BITS)).astype(np.int64)


def word_buckets(texts: list[str]) -> Iterator[np.ndarray]:
    """The buckets of each text's distinct words and of their first 4 and 6 bytes, which catch the
    forms and compounds of a word."""
    return (buckets_of(w) for w in word_hashes(texts, (4, 6)))


def whole_words(texts: list[str]) -> Iterator[np.ndarray]:
    return (buckets_of(w) for w in word_hashes(texts))


def labelled(training: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """The training texts with a label (doc_id, text, toxic), at most `sample`, chosen by a hash of the ids."""
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id")).limit(sample)
    return training.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def voters(known: DataFrame, lexicons: Sequence[str], least: int = 5) -> np.ndarray:
    """A row of bits per bucket: which voters fire on it.

    Besides the given lexicons, ten are learned: the words that labelled toxic texts hold far more
    often than clean ones, dealt out in turn.
    """
    counts = bucket_counts(known.select(F.col("toxic").cast("string").alias("label"), "text"), word_buckets, 1 << BITS)
    size = {r[0]: r[1] for r in known.groupBy(F.col("toxic").cast("string")).count().collect()}
    fires = np.zeros(1 << BITS, np.int64)
    for v, words in enumerate(whole_words(list(lexicons))):
        fires[words] |= 1 << v
    if "1" in counts and "0" in counts:
        toxic, clean = counts["1"] / size["1"], counts["0"] / size["0"]
        odds = np.log((toxic + 1e-3) / (clean + 1e-3))
        fires[(counts["0"] >= least) & (odds < 1)] = 0  # e.g. an insult that is a common word elsewhere
        odds[counts["1"] < least] = 0
        best = np.argsort(-odds * np.sqrt(toxic), kind="stable")[: 20 * LEARNED_VOTERS]
        for i, word in enumerate(best[odds[best] > 2]):
            fires[word] |= 1 << (len(lexicons) + i % LEARNED_VOTERS)
    return fires


def label_model(votes: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of being toxic for each distinct pattern of votes, which `n` texts share.

    Expectation-maximisation over two classes finds how often each voter fires in either. Voters that
    repeat one another within a class then share their evidence, by how strongly they are correlated.
    """
    posterior = np.where(votes.any(axis=1), 0.9, 0.02)
    weight = np.ones(votes.shape[1])
    for last in [False] * rounds + [True]:
        means, shares = [], (posterior * n, (1 - posterior) * n)
        for share in shares:
            means.append((share @ votes + 0.05) / (share.sum() + 1))
        if last:
            weight = 1 / (1 + sum(repeats(votes, share) * share.sum() for share in shares) / n.sum())
        prior = np.clip(shares[0].sum() / n.sum(), 0.005, 0.5)
        on, off = np.log(means[0] / means[1]), np.log((1 - means[0]) / (1 - means[1]))
        total = np.log(prior / (1 - prior)) + (votes * on + (1 - votes) * off) @ weight
        posterior = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return posterior


def repeats(votes: np.ndarray, share: np.ndarray) -> np.ndarray:
    """For each voter, the sum of its squared correlations with the others under these weights."""
    centred = (votes - np.average(votes, axis=0, weights=share + 1e-12)) * np.sqrt(share)[:, None]
    cov = centred.T @ centred
    scale = np.sqrt(np.maximum(np.diag(cov), 1e-6))
    return ((cov / scale[:, None] / scale) ** 2).sum(axis=1) - np.diag(cov) / scale**2


def fit(training: DataFrame, labels: DataFrame, lexicons: Sequence[str] = LEXICONS,
        sample: int = 20_000) -> tuple[np.ndarray, float]:
    """Weights per word bucket and the intercept, set so that a score of a half separates best.

    Voters vote on every training text, and the classifier's words are chosen by counts over all of
    them. Only these see a bounded sample, chosen by a hash of the ids: the voters' words and the
    intercept are learned from at most `sample` labels, and the classifier's weights from about as
    many texts.
    """
    known = labelled(training, labels, sample)
    fires = voters(known, lexicons)
    names = len(lexicons) + LEARNED_VOTERS

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"votes": [int(np.bitwise_or.reduce(fires[b], initial=0)) for b in word_buckets(list(batch.text))]})

    patterns = training.select("doc_id", "text").mapInPandas(vote, "votes long").groupBy("votes").count().toPandas()
    if not len(patterns):
        return np.zeros(1 << BITS, np.float32), -2.0
    bits = (patterns.votes.to_numpy()[:, None] >> np.arange(names)) & 1
    chance = dict(zip(patterns.votes, label_model(bits.astype(float), patterns["count"].to_numpy(float)), strict=True))

    def judged(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, float]]:
        for b in word_buckets(list(batch.text)):
            yield b, chance.get(int(np.bitwise_or.reduce(fires[b], initial=0)), 0.0)

    words = telling_words(training, judged, float(np.average(patterns.votes.map(chance), weights=patterns["count"])))
    place = np.full(1 << BITS, -1, np.int32)
    place[words] = np.arange(len(words))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(at[at >= 0], p) for at, p in ((place[b], p) for b, p in judged(batch))], columns=["words", "toxic"])

    share = min(1.0, sample / float(patterns["count"].sum()))
    chosen = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = chosen.select("doc_id", "text").mapInPandas(examples, "words array<int>, toxic double").toPandas()
    weights = np.zeros(1 << BITS, np.float32)
    weights[words], bias = regress([np.asarray(w, np.int32) for w in rows.words], rows.toxic.to_numpy(), len(words))
    scored = known.select(chance_of((weights, bias))("text").alias("score"), "toxic").toPandas()
    return weights, bias - best_cut(scored.score.to_numpy(float), scored.toxic.to_numpy(int))


def best_cut(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The log-odds that part labelled texts with the fewest errors; 0 without labels of both kinds."""
    if len(np.unique(toxic)) < 2:
        return 0.0
    order = np.argsort(scores, kind="stable")
    odds = np.log(scores[order] / (1 - scores[order]))
    # Cutting below text i misses the toxic ones before it and alarms at the clean ones from it on.
    toxic = toxic[order]
    errors = np.cumsum(np.append(0, toxic)) + np.cumsum(np.append(0, 1 - toxic[::-1]))[::-1]
    errors = np.where(np.append(True, np.append(np.diff(odds) > 1e-9, True)), errors, len(odds) + 1)[1:-1]
    cut = int(np.argmin(errors)) + 1
    return float((odds[cut - 1] + odds[cut]) / 2)


def telling_words(training: DataFrame, judged: Callable[[pd.DataFrame], Iterator[tuple[np.ndarray, float]]], mean: float,
                  features: int = 2000) -> np.ndarray:
    """The word buckets that tell most about a text's probability of being toxic, `mean` on average.

    Every training text counts. Tasks add up their texts first, so the driver receives one row per
    bucket at most; probabilities are added as whole numbers, whose sum does not depend on the order.
    """
    unit = 1 << 20

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, toxic = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for b, p in judged(batch):
                seen[b] += 1
                toxic[b] += round(p * unit)
        there = np.flatnonzero(seen)
        yield pd.DataFrame({"word": there, "seen": seen[there], "toxic": toxic[there]})

    sums = (training.select("doc_id", "text").mapInPandas(add_up, "word long, seen long, toxic long")
            .groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")).where("seen >= 5")
            .toPandas().sort_values("word"))
    tells = np.abs(sums.toxic / unit - sums.seen * mean) / np.sqrt(sums.seen + 1)
    return np.sort(sums.word.to_numpy()[np.argsort(-tells.to_numpy(), kind="stable")[:features]])


def regress(texts: list[np.ndarray], target: np.ndarray, features: int, rounds: int = 300,
            decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression of the target on the features, numbered from 0, by gradient descent."""
    if not len(texts):
        return np.zeros(features), -2.0
    row, word = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts]), np.concatenate(texts)
    mean = target.mean()
    w, bias, step = np.zeros(features), np.log((mean + 1e-3) / (1 - mean + 1e-3)), np.full(features + 1, 1e-6)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, w[word], len(texts)), -30, 30))) - target
        slope = np.append(np.bincount(word, error[row], features) / len(texts) + decay * w, error.mean())
        step += slope**2
        change = 0.5 * slope / np.sqrt(step)
        w, bias = w - change[:-1], bias - change[-1]
    return w, float(bias)


def chance_of(model: tuple[np.ndarray, float]) -> Callable[[str], Column]:
    """A function of a text column: the probability that each text is toxic."""
    weights, bias = model

    @F.pandas_udf("double")
    def chance(text: pd.Series) -> pd.Series:
        total = np.array([bias + float(weights[b].sum()) for b in word_buckets(list(text))])
        return pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return chance


def score(documents: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Per document: doc_id, score (0 to 1) and predicted (1 from a half on). Reads the text alone;
    null and empty texts get the score of a text without telling words. Every row is a document of its
    own, also where its doc_id is null or repeated."""
    return documents.select("doc_id", chance_of(model)("text").alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted"))
