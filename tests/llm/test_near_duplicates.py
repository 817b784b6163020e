"""Near-duplicate groups against comparisons of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from builders import documents
from starloom.llm import near_duplicates, queries


def brute_force(texts: dict, width: int, percent: int):
    """(set size, smallest reachable id) of each document."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if 100 * small >= percent * large:
                common = len(sets[a] & sets[b])
                if 100 * common >= percent * (small + large - common):
                    x, y = sorted((top(a), top(b)))
                    root[y] = x
    return {i: (len(sets[i]), top(i)) for i in sets}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_groups_equal_all_pairs(spark, folder, request):
    path = request.getfixturevalue(folder)
    expected = brute_force({r.doc_id: r.text for r in queries.table(spark, path, "documents").collect()}, 4, 80)
    found = queries.near_duplicate_groups(spark, path).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_large_group_around_an_original(spark, monkeypatch):
    """Variants that are close to the original only, some close to one another, over several blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 16)
    rng = random.Random(5)
    original = [f"word{rng.randrange(10_000)}" for _ in range(200)]

    def variant(changes):
        words = list(original)
        for _ in range(changes):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10_000)}"
        return " ".join(words)

    texts = [variant(rng.choice([1, 3, 5, 6, 8, 12, 20])) for _ in range(120)] + [" ".join(original)] * 30
    texts += [None, "", "  ", "one", "ONE", "two words", "Two\twords", "a b c d e", "x" * 200_000]
    found = near_duplicates.find(documents(spark, texts), 5, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(dict(enumerate(texts)), 5, 80)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = documents(spark, [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (None, "a b c d e f"), (3, None)])
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates.find(rows).collect() if r.doc_id) == [
        (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
    left = near_duplicates.without_duplicates(rows)
    assert left.columns == rows.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 3]
    assert near_duplicates.find(rows.limit(0)).count() == 0


def test_chain_of_revisions(spark):
    """Each revision is close to the next one only, so one group needs links between many."""
    rng = random.Random(3)
    words, texts = [f"word{i}" for i in range(200)], []
    for start in range(0, 200, 8):
        texts.append(" ".join(words))
        words[start:start + 8] = [f"new{rng.randrange(10 ** 9)}" for _ in range(8)]
    found = near_duplicates.find(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(dict(enumerate(texts)), 5, 80)
    assert {r.component_id for r in found} == {0}
