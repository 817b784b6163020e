"""Language and toxicity models on documents that they haven't learned from, and on odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import documents
from starloom.llm import language, queries, toxicity


def test_languages_of_held_out_documents(spark, sf01):
    found = queries.document_languages(spark, sf01)
    known = queries.table(spark, sf01, "documents").select("doc_id", "lang", "text")
    rows = found.filter("held_out").join(known, "doc_id").filter("lang is not null and lang_pred <> 'und'").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    assert found.count() == known.count()


def test_language_of_odd_texts(spark):
    learned = documents(spark, ["the cat sat on the mat with the hat"] * 3)
    model = language.train(learned, learned.select("doc_id", F.when(F.col("doc_id") < 2, "en").alias("label")))
    rows = documents(spark, [None, "", "123 !?", "the hat", "the " * 100_000])
    assert [r.lang_pred for r in language.identify(rows, model).orderBy("doc_id").collect()] == ["und", "und", "und", "en", "en"]
    nothing = language.train(learned.limit(0), learned.limit(0).select("doc_id", F.col("lang").alias("label")))
    assert {r.lang_pred for r in language.identify(rows, nothing).collect()} == {"und"}
    assert language.identify(rows.limit(0), model).count() == 0
    kept = language.with_language(rows, model, "found")
    assert kept.columns == [*rows.columns, "found"]


def test_toxicity_of_held_out_documents(spark, sf1):
    found = queries.document_toxicity(spark, sf1).filter("held_out")
    rows = found.join(queries.table(spark, sf1, "labels").filter("toxic is not null").select("doc_id", "toxic"), "doc_id").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == kind] for kind in (1, 0))
    above = sum(sum(t > c for c in clean) + 0.5 * sum(t == c for c in clean) for t in toxic) / (len(toxic) * len(clean))
    assert above >= 0.97
    assert sum(s >= queries.TOXIC for s in clean) <= 0.02 * len(clean)


def test_offending_sentences_are_located(spark):
    """Made-up documents in which one word offends."""
    texts = [f"Plain words number{i} here. {'You zorgblatt there!' if i % 3 == 0 else 'You friend there!'} More plain words." for i in range(90)]
    rows = documents(spark, texts)
    model = toxicity.train(rows, rows.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("label")))
    asked = ["All fine here. What a zorgblatt. Fine again.", "All fine here.", None, "", "... !!"]
    found = toxicity.score(documents(spark, asked), model).orderBy("doc_id").collect()
    assert found[0].score > 0.5 and [s.start for s in found[0].sentences] == [14]
    assert all(r.score < 0.3 and not r.sentences for r in found[1:])
    nothing = toxicity.train(rows.limit(0), rows.limit(0).select("doc_id", F.lit(1).alias("label")))
    assert toxicity.score(rows, nothing).filter("score > 0.01").count() == 0
