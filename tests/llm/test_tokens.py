"""Token ids and packed sequences against the tokenizers library."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from builders import documents
from starloom.llm import bpe, packing, queries

ODD = [None, "", "   ", "ΑΣ ΌΣΟΣ straße ǅ İstanbul ﬁne ½ ٣٤ 日本語 👩‍👩‍👧 x\u0085y\x1cz", "<|endoftext|>Hi <|startoftext|>there's I'LL",
       "a" * 5000, "!!!??..--- 's 'sx </w>", "aaab" * 900 + "​﻿ d'", "The 12345 it's\r\n\tok"]


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_round_trip_equals_the_library(spark, folder, request):
    path = request.getfixturevalue(folder)
    library = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for r in queries.table(spark, path, "documents").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        expected.append((r.doc_id, len(ids), _digest(" ".join(map(str, ids))), _digest(library.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, queries.token_round_trip(spark, path).collect())) == sorted(expected)


def test_odd_texts_encode_as_in_the_library(spark):
    library = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))
    found = bpe.encode(documents(spark, ODD), queries.tokenizer_path(queries.WORD_TOKENIZER), decoded=True).orderBy("doc_id").collect()
    for text, row in zip(ODD, found, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def _check_packing(rows, texts):
    library = Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_TOKENIZER))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(pieces) == sorted(texts)
    for doc, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        at = 0
        for piece in sorted(pieces[doc], key=lambda r: r.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(np.array(ids[piece.start:at], dtype="<u4").tobytes())
        assert at == len(ids)
    padding = total = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= 1024
        total += at
        padding += 0 if at & (at - 1) == 0 else 1024 - at
    assert padding <= 0.001 * total


def test_every_token_is_packed_once(spark, odd):
    texts = {r.doc_id: r.text for r in queries.table(spark, odd, "documents").collect()}
    _check_packing(queries.packed_sequences(spark, odd).collect(), texts)


def test_odd_texts_are_packed(spark):
    found = queries.checksummed(packing.pack(documents(spark, ODD), queries.tokenizer_path(queries.BYTE_TOKENIZER))).collect()
    _check_packing(found, dict(enumerate(ODD)))
    assert packing.pack(documents(spark, ODD).limit(0), queries.tokenizer_path(queries.BYTE_TOKENIZER)).count() == 0


def test_very_long_white_space_and_words_are_packed(spark):
    texts = [" " * 1_000_000 + "end", "x" + "\n" * 1_000_000, "a" * 1_000_000, "\t " * 600 + "b", " " * 999, " " * 1000, "a <|endoftext|>" + " " * 2000]
    found = queries.checksummed(packing.pack(documents(spark, texts), queries.tokenizer_path(queries.BYTE_TOKENIZER))).collect()
    _check_packing(found, dict(enumerate(texts)))
