"""Small made-up tables for tests of the corpus operators."""

from __future__ import annotations

# Columns whose names also occur in results, so that operators must not trip over them.
CLASHING = ", score double, ids string, kept int, language string, toxicity string, component_id long, family long, secrets string"


def documents(spark, texts, lang="en"):
    """One row for each text with ids from 0; a pair (id, text) sets the id itself."""
    rows = [(*(t if isinstance(t, tuple) else (i, t)), lang, "made-up", None) + (None,) * 8 for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long" + CLASHING)
