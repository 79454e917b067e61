"""The operators applied to the tables of a folder: one function (spark, folder) per job."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import (contamination, credentials, html, language, near, pieces, quality, search, shuffling,
                            toxicity, urls, warc)
from creditlens.llm.native import shared_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


#: Domains and paths to block or allow; the longest that fits a URL decides.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    return quality.quality_report(table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return contamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document among similar ones."""
    return near.similar_documents(table(spark, folder, "documents"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four folds; the last is held out."""
    documents = table(spark, folder, "documents")
    found = language.identify(documents, language.fit(documents.where(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or else by the language models."""
    return urls.judge(table(spark, folder, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds; the last is held out."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.fit(documents.where(fold(5) != 0), labels.where(fold(5) != 0))
    return toxicity.score(documents, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, and where they stand."""
    documents = table(spark, folder, "documents")
    found = credentials.scan(documents, credentials.learn(documents))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "learned")
    return found.select(
        "doc_id", *[number(k) for k in ("assign", "access", "hex")],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A tokenizer model's file, from the folder or else from the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text again."""
    back = pieces.encode(table(spark, folder, "documents").select("doc_id", "text"), read_model(), decoded="decoded")
    return back.select("doc_id", "ids", F.size("ids").alias("n_ids"), F.col("text").eqNullSafe(F.col("decoded")).alias("round_trip"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to archives and reports on every record as read back from them."""
    pages = table(spark, folder, "pages")
    archives = warc.archive_folder(pages)
    return warc.fetch(warc.write(pages, archives), archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, and its length in code points."""
    return html.extract(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffles all documents into eight shards, and tells the place of each."""
    documents = table(spark, folder, "documents")
    out = f"{shared_folder(documents)}/shuffled-{uuid.uuid4().hex}"
    shuffling.write_shuffled(documents, out)
    return shuffling.read_shards(spark, out, 8).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by their words."""
    return search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
