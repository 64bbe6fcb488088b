"""The corpus pipeline and its filtering stages on a small made-up corpus with clashing columns and odd rows."""

import os
import random

import pytest

import corpus_pipeline
from ledgerline.llm.decontamination import without_leaks
from ledgerline.llm.mixing import cyclic_weights, mixed_documents
from ledgerline.llm.near_duplicates import without_near_duplicates

DOCS = "doc_id long, text string, lang string, source string, n_chars long, copies_taken int, row_key string"


def prose(rng, n):
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(n)) + "."


def rows(texts):
    return [(i, text, "en", f"s{(i or 0) % 3}", len(text or ""), 7, "own") for i, text in texts]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(9)
    texts = [(i, prose(rng, 120)) for i in range(60)]
    question = "How many apples does Anna keep if she buys 12 apples at the market and gives 5 apples to her neighbour today?"
    copy = texts[3][1]
    return texts + [(60, copy), (61, copy + " end"), (62, prose(rng, 30) + " " + question), (63, None), (64, ""), (5, texts[5][1]), (None, copy)], question


def test_stages_keep_columns_and_clean_rows(spark, corpus):
    texts, question = corpus
    docs = spark.createDataFrame(rows(texts), DOCS)
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    single = without_near_duplicates(docs)
    assert single.schema == docs.schema
    assert sorted(repr(r.doc_id) for r in single.collect()) == sorted(map(repr, [*range(60), 62, 63, 64, None]))
    # An id with two texts loses only the one that holds a question.
    twice = docs.unionByName(spark.createDataFrame(rows([(1, question), (None, question)]), DOCS))
    clean = without_leaks(twice, items)
    assert clean.schema == docs.schema and clean.count() == docs.count() - 1 and clean.where("doc_id = 62").isEmpty()
    assert mixed_documents(docs, cyclic_weights(3, 1, 2)).schema == docs.schema


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_whole_pipeline_writes_the_kept_documents(spark, corpus, tmp_out):
    texts, question = corpus
    docs = spark.createDataFrame(rows(texts), DOCS)
    docs.write.parquet(os.path.join(tmp_out, "documents.parquet"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(tmp_out, "labels.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(os.path.join(tmp_out, "benchmark.parquet"))
    index = corpus_pipeline.run(spark, tmp_out)
    slots = [r.slot for r in index.select("slot").collect()]
    assert slots and sorted(slots) == list(range(len(slots)))
