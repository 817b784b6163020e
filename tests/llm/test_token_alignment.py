"""Aligned tokens against a comparison of all byte offsets."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
import sentencepiece
from tokenizers import Tokenizer

from builders import documents
from starloom.llm import queries, token_alignment

TEXTS = ["", None, "hello  world", "a▁b", "<s> und <|endoftext|> </s>", " x\n\ty ", "naïve café", "日本語🙂 ok", "x" * 3000 + " y", " " * 60_000, "hello  world",
         "The tokenization of unbelievable counterexamples, isn't it?"] + [f"made-up word{i} stands here {i * 7}" for i in range(300)]


def _byte_of():
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


def _expected(rows):
    """All columns of the query by brute force, from (doc_id, text) rows."""
    a_side = Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_TOKENIZER))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_path(queries.PIECE_TOKENIZER))
    byte_of, links, seen = _byte_of(), [], []
    for doc, text in rows:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        raw_a = [bytes(map(byte_of.get, a_side.id_to_token(i))) for i in a]
        pieces = [b_side.id_to_piece(i) for i in b]
        raw_b = [bytes.fromhex(p[3:5]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or b"".join(raw_a) != (" " + text).encode() or b"".join(raw_b) != (" " + text).encode():
            seen.append((doc, 0, 0, 0, [], ""))
            continue
        ends_a, ends_b = ([*accumulate(map(len, raw))] for raw in (raw_a, raw_b))
        borders = sorted(set(ends_a) & set(ends_b))
        groups = defaultdict(lambda: ([], []))
        for side, (ids, ends) in enumerate(((a, ends_a), (b, ends_b))):
            group = 0
            for i, end in zip(ids, ends):
                while borders[group] < end:
                    group += 1
                groups[group][side].append(str(i))
        shown = ";".join(",".join(x) + "|" + ",".join(y) for _, (x, y) in sorted(groups.items()))
        over, first = [], 0
        for i, (start, end) in zip(a, zip([0, *ends_a], ends_a)):
            while ends_b[first] <= start:
                first += 1
            at = first
            while at < len(b) and (ends_b[at - 1] if at else 0) < end:
                over.append((i, b[at]))
                at += 1
        links += over
        seen.append((doc, len(a), len(b), len(borders), over, hashlib.sha256(shown.encode()).hexdigest()))
    counts = Counter(links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return sorted((doc, a, b, g, len(over), sum(counts[p] == best[p[1]] for p in over), sum(counts[p] for p in over), digest)
                  for doc, a, b, g, over, digest in seen)


def _folder(rows, tmp_path):
    rows.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    return str(tmp_path)


def test_every_column_equals_brute_force(spark, tmp_path):
    rows = documents(spark, TEXTS + [(5, TEXTS[5]), (None, "no id")]).repartition(3)
    found = queries.token_alignment_counts(spark, _folder(rows, tmp_path))
    expected = _expected([(r.doc_id, r.text) for r in rows.collect() if r.doc_id is not None])
    got = found.collect()
    assert len(got) == len(expected) + 1
    assert [r[:4] + r[7:] for r in sorted(tuple(r) for r in got if r.doc_id is not None)] == [r[:4] + r[7:] for r in expected]


def test_counts_of_frequent_and_rare_pairs(spark):
    rows = documents(spark, TEXTS).repartition(3)
    expected = [r[:7] for r in _expected(list(enumerate(TEXTS)))]
    aligned = token_alignment.align(rows, *(queries.tokenizer_path(n) for n in (queries.BYTE_TOKENIZER, queries.PIECE_TOKENIZER)))
    for frequent in (0, 50, 500_000):
        found = token_alignment.with_link_counts(aligned, frequent)
        assert sorted(map(tuple, found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum").collect())) == expected
    assert token_alignment.with_link_counts(aligned.limit(0)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(61, 400))
def test_irregular_tokens(a, b, last):
    # Beyond 60 both sides have the same ends, a long one-to-one stretch.
    a, b = sorted(a | set(range(61, last + 1))), sorted(b | set(range(61, last + 1)))
    inner_a, over_a, inner_b, over_b = token_alignment.irregular_tokens(a, b)
    assert [a[i] for i in inner_a] == sorted(set(a) - set(b)) and [b[i] for i in inner_b] == sorted(set(b) - set(a))
    assert over_a == [next(j for j, end in enumerate(b) if end > a[i]) for i in inner_a]
    assert over_b == [next(j for j, end in enumerate(a) if end > b[i]) for i in inner_b]
