"""The whole cleaning of a corpus, on made-up documents with one fault each, and on odd and missing rows."""

from __future__ import annotations

import random
import uuid

import pytest
import sentencepiece

import corpus_pipeline
from creditlens.llm import queries
from creditlens.sources.store import shared_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
rng = random.Random(11)
WORDS = ["".join(rng.choices("bdfklmnprstvz", k=1) + rng.choices("aeiou", k=1) + rng.choices("lmnrst", k=1) + rng.choices("aeiou", k=1))
         for _ in range(900)]


def text_of(words: int) -> str:
    return "\n".join(" ".join(rng.choices(WORDS, k=12)).capitalize() + "." for _ in range(words // 12))


def write_tables(spark, documents, benchmark) -> str:
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    rows = [(i, t, "xx", "hot", None if t is None else len(t)) for i, t in documents]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect_and_clean_documents_stay(spark):
    clean = {i: text_of(120) for i in range(40)}
    base, item = text_of(240), " ".join(rng.choices(WORDS, k=30))
    near = base.replace(base.split()[100], "changed", 1)
    key = "AKIA" + "Q7Z" * 6  # a made-up credential
    documents = [
        *clean.items(),
        (100, base), (101, near), *[(i, base) for i in range(102, 130)],
        (200, f"{text_of(60)}\n{item.capitalize()}.\n{text_of(60)}"),
        (300, f"{text_of(120)}\nThe key is {key}, as agreed with all of them."),
        (400, f"{text_of(120)}\nHome | News | Sport | Weather | Contact"),
        (500, "Too short."), (501, "again and again and so on it goes now " * 40), (502, ""), (503, None), (None, None), (500, "Too short."),
    ]
    folder = write_tables(spark, documents, [("b1", item), ("b2", None), (None, "")])
    out = corpus_pipeline.run(spark, folder).collect()
    got = {r.doc_id: r for r in out}
    assert len(got) == len(out)
    assert set(got) == {*clean, 100, 300, 400}
    assert all(got[i].text == t for i, t in clean.items())
    assert key not in got[300].text and "The key is [SECRET], as agreed" in got[300].text
    assert "Weather" not in got[400].text
    pieces = sentencepiece.SentencePieceProcessor(model_proto=queries.read_model())
    assert all(r.ids == pieces.encode(r.text) and r.n_chars == len(r.text) for r in out)


@pytest.mark.parametrize("documents", [[], [(None, None), (1, "")], [(None, text_of(60)), (None, text_of(60)), (1 << 60, text_of(60))]])
def test_odd_tables_pass_through(spark, documents):
    out = corpus_pipeline.run(spark, write_tables(spark, documents, [])).collect()
    assert sorted((r.doc_id is None, r.text) for r in out) == sorted((i is None, t) for i, t in documents if t)


def test_all_stages_but_the_last_keep_the_columns(spark):
    folder = write_tables(spark, [(i, text_of(60)) for i in range(5)], [("b", text_of(24))])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).dtypes == docs.dtypes
