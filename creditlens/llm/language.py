"""Language identification with error-correcting output codes.

Each language has a codeword. For every bit a linear classifier over hashed three-byte sequences
tells the languages with a one from those with a zero; a text gets the language whose codeword has
the least total loss under the classifiers' margins.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.counts import bucket_counts

BUCKETS = 1 << 15
# Bytes of letters stay, anything else counts as a space.
FOLD = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def trigrams(texts: list[str]) -> Iterator[np.ndarray]:
    """Buckets of all sequences of three bytes of each lower-cased text, a space put at either end."""
    for text in texts:
        b = FOLD[np.frombuffer(f" {text} ".lower().encode("utf-8", "replace"), np.uint8)]
        grams = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
        spaces = np.uint32(0x202020)  # runs of other characters say nothing
        yield (grams[grams != spaces] * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15)


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language: all ways to split up to five languages in two, else the
    best separated of several random codes."""
    if languages <= 5:
        splits = [s for s in itertools.product((1, -1), repeat=languages) if s[0] == 1 and -1 in s]
        return np.array(splits, float).reshape(-1, languages).T
    rng, bits = np.random.default_rng(3), 8 * int(np.ceil(np.log2(languages)))
    draws = [np.where(rng.random((languages, bits)) < 0.5, 1.0, -1.0) for _ in range(200)]
    return max(draws, key=lambda c: -np.max(c @ c.T - 2 * bits * np.eye(languages)))


def fit(documents: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, their codewords and the weights (bucket, bit), from all rows with text and lang."""
    known = documents.where("text is not null and lang is not null")
    counts = bucket_counts(known.select(F.col("lang").alias("label"), "text"), trigrams, BUCKETS)
    languages = sorted(counts)
    if not languages:
        return [], np.zeros((0, 0)), np.zeros((BUCKETS, 0), np.float32)
    share = np.array([(counts[x] + 0.1) / (counts[x].sum() + 0.1 * BUCKETS) for x in languages])
    codes = codewords(len(languages))
    sides = [np.log((share * (codes == s).T[:, :, None]).sum(1) / (codes == s).sum(0)[:, None]) for s in (1, -1)]
    return languages, codes, (sides[0] - sides[1]).T.astype(np.float32)


def identify(documents: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], evidence: int = 40,
             margin: float = 0.2) -> DataFrame:
    """Per document: doc_id, lang_pred, score (0 to 1) and ambiguous (the runner-up is that close).

    Reads the text alone. Null texts, texts without a letter, and all texts under a model without
    languages get `und` with score 0. `evidence` caps how many sequences' worth of margin a long
    text may claim, which keeps scores comparable. Every row is a document of its own, also where its
    doc_id is null or repeated.
    """
    languages, codes, weights = model

    def decode(text: str) -> tuple[str, float, bool]:
        found = next(trigrams([text]))
        if not len(found):
            return "und", 0.0, True
        margins = weights[found].mean(axis=0) * min(len(found), evidence)
        loss = np.logaddexp(0, -codes * margins).sum(axis=1)
        chance = np.exp(loss.min() - loss)
        chance /= chance.sum()
        order = np.argsort(-chance, kind="stable")
        close = len(order) > 1 and chance[order[0]] - chance[order[1]] < margin
        return languages[order[0]], float(chance[order[0]]), bool(close)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(text: pd.Series) -> pd.DataFrame:
        found = [decode(t) if languages and any(map(str.isalpha, t or "")) else ("und", 0.0, True) for t in text]
        return pd.DataFrame(found, columns=["lang_pred", "score", "ambiguous"])

    return documents.select("doc_id", predict("text").alias("found")).select("doc_id", "found.*")
