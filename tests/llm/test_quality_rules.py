"""Document statistics against brute force, and learned rules on held-out documents."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from builders import documents
from starloom.llm import quality_rules, queries

ODD = [None, "", " \n\t ", "one", "a b c d", "a b c d e", "a b c d e " * 3, "\n".join(["same line here"] * 4 + [" ", " ", "other", "same line here "]),
       "x#y $5 <b> 100% a|b & c*d > e", "É È À ß", "tab\tand\x0bvertical\x1cno split here", "a " * 12, "one two three four five six seven eight nine ten " * 40,
       "word " * 20_000, " ".join(map(str, range(30_000)))]


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines, twice = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            twice += line in lines
            lines.add(line)
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), twice, len(repeated), failed


def test_counts_equal_brute_force(spark, sf01):
    rows = documents(spark, ODD + [(3, "one")])
    found = quality_rules.judge(rows, [])
    assert sorted((r[0], *r[1:7]) for r in found.collect()) == sorted([(i, *_counts(t)) for i, t in enumerate(ODD)] + [(3, *_counts("one"))])
    assert all(r.kept != r.base_failed for r in found.collect())
    given = queries.table(spark, sf01, "documents")
    texts = {r.doc_id: r.text for r in given.collect()}
    assert all(tuple(r)[1:7] == _counts(texts[r.doc_id]) for r in quality_rules.judge(given, []).collect())
    assert quality_rules.judge(rows.limit(0), []).count() == 0


def test_rules_hold_on_documents_that_were_not_learned_from(spark, sf1):
    judged = queries.document_quality(spark, sf1)
    both = judged.join(queries.table(spark, sf1, "labels"), "doc_id").filter(queries.held_out()).filter("not base_failed").collect()
    good, bad = ([r.kept for r in both if r.quality == label] for label in (1, 0))
    assert len(good) > 500 and np.mean(good) > 0.99
    assert len(bad) > 50 and np.mean(bad) < 0.1


def test_covering_finds_planted_conjunctions():
    rng = np.random.default_rng(5)
    rows = rng.random((3000, len(quality_rules.RULE_STATISTICS)))
    is_bad = (rows[:, 1] > 0.7) & (rows[:, 4] < 0.4) | (rows[:, 6] > 0.9)
    rules = quality_rules.cover(rows[is_bad], rows[~is_bad])
    assert {c.statistic for c in rules[0]} <= {"word_length", "capital_share", "repeated_lines"}
    fresh = rng.random((3000, rows.shape[1]))
    covered = np.logical_or.reduce([np.logical_and.reduce([c.holds(fresh) for c in rule]) for rule in rules])
    assert (covered == ((fresh[:, 1] > 0.7) & (fresh[:, 4] < 0.4) | (fresh[:, 6] > 0.9))).mean() > 0.97


def test_no_rules_without_both_labels(spark):
    rows = documents(spark, ODD)
    labels = spark.createDataFrame([(i, 1) for i in range(len(ODD))] + [(1, None), (6, 1)], "doc_id long, label int")
    assert quality_rules.learn(rows, labels) == [] == quality_rules.learn(rows, labels.limit(0))
