"""Counts of hashed text features per label, over whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_counts(labelled: DataFrame, features: Callable[[list[str]], Iterator[np.ndarray]],
                  buckets: int) -> dict[str, np.ndarray]:
    """For each label, how often each feature bucket occurs in the rows (label, text).

    Every task adds up its rows first, and Spark adds up the tasks; the driver receives at most
    `buckets` numbers per label, whatever the size of the table.
    """
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, found in zip(batch.label, features(list(batch.text)), strict=True):
                if label not in sums:
                    sums[label] = np.zeros(buckets, np.int64)
                np.add.at(sums[label], found, 1)
        for label, n in sums.items():
            there = np.flatnonzero(n)
            yield pd.DataFrame({"label": label, "bucket": there, "n": n[there]})

    rows = (labelled.select("label", "text").mapInPandas(add_up, "label string, bucket long, n long")
            .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    out = {}
    for label, part in rows.groupby("label"):
        out[label] = np.zeros(buckets, np.int64)
        out[label][part.bucket] = part.n
    return out
