"""The corpus pipeline over a small folder with odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from starloom.llm import queries


def test_stages_keep_columns_and_take_effect(spark, odd):
    docs = queries.table(spark, odd, "documents")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).checkpoint()
        assert docs.columns == columns, name
        left = docs.count()
        least = 0.3 if name == "language" else 0.5  # more than half of the documents are in other languages
        assert left == before if name == "secrets" else least * before < left < before, name
        before = left
    assert docs.filter("text rlike 'AKIA[A-Z0-9]{14}'").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_unwanted_languages_go(spark, sf01):
    documents = queries.table(spark, sf01, "documents")
    # Made-up texts in languages that no label names.
    others = spark.createDataFrame([(-1, "Город стоит у моря, и люди в нём много лет ловят рыбу. " * 5), (-2, "这座小镇坐落在海边，镇上的人们多年来一直靠捕鱼为生。" * 5), (-3, "12 34")],
                                   "doc_id long, text string")
    kept = corpus_pipeline.keep_languages(spark, documents.unionByName(others, allowMissingColumns=True), sf01).select("doc_id", "lang", "text").collect()
    english = {r.doc_id for r in documents.filter("lang = 'en'").select("doc_id").collect()}
    assert len(english & {r.doc_id for r in kept}) >= 0.99 * len(english)
    assert sum(r.lang not in ("en", None) for r in kept) <= 0.01 * documents.count()
    assert not any(r.doc_id < 0 for r in kept)


def test_the_whole_pipeline(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    rows = packed.select("doc_id", "length", "sequence_id", "offset").collect()
    docs = {r.doc_id: r.lang for r in queries.table(spark, odd, "documents").collect()}
    assert rows and {r.doc_id for r in rows} <= set(docs)
    assert sum(docs[r.doc_id] not in ("en", None) for r in rows) <= 0.02 * len(rows)


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, odd, stage):
    assert stage(spark, queries.table(spark, odd, "documents").limit(0), odd).count() == 0
