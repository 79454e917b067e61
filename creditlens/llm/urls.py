"""Judges URLs by rules on host and path, and the rest by character language models of the whole URL.

Two models of variable order, one of accepted and one of rejected URLs, give each URL a difference
in log-likelihood per character; a threshold calibrated on the labelled URLs turns it into a verdict.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.counts import bucket_counts

ORDER, BITS = 5, 18
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that mark a URL as a rejected example for training, where no better examples are given.
REJECTED = ("casino", "pills", "bets", "adult", "spam", "porn", "xxx", "viagra", "poker", "warez", "escort")


def parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty for null or where there is no ://."""
    split = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, split, 1), UPPER, LOWER), F.regexp_extract(url, split, 2)


def after_scheme(url: Column) -> Column:
    """The URL from its host to its end, query and fragment included, in lower case; empty for null or where there is no ://."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1))


def by_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]], value: int) -> Column:
    """Part `value` of the longest rule (domain and path, verdict) that fits, or null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[0])):
        domain, _, start = rule[0].partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        chosen = F.when(fits, rule[value]).otherwise(chosen)
    return chosen


def grams(texts: list[str]) -> Iterator[np.ndarray]:
    """Per text an array (length, position): the bucket of the 1 to 5 bytes that end at each byte.

    Position 0 is a mark before the text, so that every byte has a context.
    """
    for text in texts:
        b = np.frombuffer(b"\0" * ORDER + text.encode("utf-8", "replace"), np.uint8).astype(np.uint64)
        n, key, out = len(b) - ORDER + 1, np.uint64(0), []
        for k in range(ORDER):
            key = key + (b[ORDER - 1 - k : ORDER - 1 - k + n] + np.uint64(1)) * np.uint64(pow(257, k))
            out.append((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS))
        yield np.array(out)


def likelihood(found: np.ndarray, counts: np.ndarray, weight: float = 2.0) -> float:
    """Log-likelihood of a text: each context's distribution is smoothed towards the next shorter's."""
    chance = np.full(found.shape[1] - 1, 1 / 256)
    for k in range(ORDER):
        context = counts[found[k - 1][:-1]] if k else counts.sum() / ORDER
        chance = (counts[found[k][1:]] + weight * chance) / (context + weight)
    return float(np.log(chance).sum())


def word_examples(pages: DataFrame, rejected: Sequence[str] = REJECTED) -> DataFrame:
    """(url, verdict) of all URLs: block those that hold one of the words, also in the plural, allow the others."""
    words = F.split(after_scheme(F.col("url")), "[^a-z]+")
    bad = F.arrays_overlap(words, F.array(*[F.lit(w + end) for w in rejected for end in ("", "s")]))
    return pages.select("url", F.when(bad, "block").otherwise("allow").alias("verdict"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], examples: DataFrame | None = None) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict, ratio.

    The models learn from `examples` (url, verdict `allow` or `block`), by default the pages' own URLs
    with labels from `word_examples`. One URL in four is kept out of training and calibrates the threshold.

    `ratio` is the difference in log-likelihood per character (above 0: more like accepted URLs), null
    for a URL with nothing after its scheme. Where no rule fits, a ratio below 0 blocks; without a ratio, or
    without examples of both kinds, the page is allowed. `page_id` and `url` may be null or repeat.
    """
    labelled = (word_examples(pages) if examples is None else examples).select(
        F.col("verdict").alias("label"), after_scheme(F.col("url")).alias("text")).where("text != ''")
    kept_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    counts = bucket_counts(labelled.where(~kept_out), lambda texts: (g.ravel() for g in grams(texts)), 1 << BITS)
    accepted, refused = counts.get("allow"), counts.get("block")

    @F.pandas_udf("double")
    def ratio(text: pd.Series) -> pd.Series:
        return pd.Series([difference(t) for t in text], dtype=float)

    def difference(text: str) -> float | None:
        if accepted is None or refused is None or not text:
            return None
        found = next(grams([text]))
        return (likelihood(found, accepted) - likelihood(found, refused)) / (found.shape[1] - 1)

    # The threshold lies midway between the low end of accepted and the high end of rejected examples.
    ends = {r.label: r.ends for r in labelled.where(kept_out).select("label", ratio("text").alias("ratio")).groupBy("label").agg(
        F.percentile_approx("ratio", [0.05, 0.95]).alias("ends")).where("ends is not null").collect()}
    threshold = (ends["allow"][0] + ends["block"][1]) / 2 if len(ends) == 2 else 0.0
    host, path = parts(F.col("url"))
    return pages.select("page_id", host.alias("host"), path.alias("path"),
                        (ratio(after_scheme(F.col("url"))) - threshold).alias("ratio")).select(
        "page_id", "host", "path", by_rule(F.col("host"), F.col("path"), rules, 0).alias("rule"),
        F.coalesce(by_rule(F.col("host"), F.col("path"), rules, 1),
                   F.when(F.col("ratio") < 0, "block").otherwise("allow")).alias("verdict"), "ratio")
