"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of a bounded sample of labelled documents per language, one
language a task. The matrix of log-probabilities (languages x buckets) is broadcast, and
each batch of texts is scored in numpy: a text's score for a language is the sum of the
matrix entries that its n-grams select.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import sampled_texts, texts_of, with_text_results

UNDETERMINED = "und"
BUCKET_BITS = 16
GRAM_SIZES = (1, 2, 3)
# Documents of each language that the model learns from, at most.
SAMPLE_PER_LANGUAGE = 1500
_CHUNK_CHARS = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: (languages, buckets) of natural logarithms, one block of buckets after another for each gram size.
    log_probability: np.ndarray
    log_prior: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def gram_buckets(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket numbers of all n-grams of the texts, in chunks of texts.

    Yields the positions of the chunk's texts that have a letter, the buckets, and the offset
    of each such text's first bucket. Letters are lower-cased and everything else counts as a
    space; n-grams begin with a letter, or with the space before one.
    """
    held: list[int] = []
    size = 0
    for i, text in enumerate([*texts, None]):
        if held and (i == len(texts) or size >= _CHUNK_CHARS):
            points = np.frombuffer("".join(f" {texts[k].lower()}  " for k in held).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
            lengths = np.array([len(texts[k].lower()) + 3 for k in held])
            yield from _chunk_buckets(np.array(held), points, lengths)
            held, size = [], 0
        if text:
            held.append(i)
            size += len(text)


def _chunk_buckets(which: np.ndarray, points: np.ndarray, lengths: np.ndarray):
    letter = _letters()[points]
    chars = np.where(letter, points, 32).astype(np.uint32)
    begins = letter.copy()
    begins[:-1] |= letter[1:]
    at = np.flatnonzero(begins[:-2])
    text_of = np.searchsorted(np.cumsum(lengths), at, side="right")
    mixed = np.zeros(len(at), dtype=np.uint32)
    buckets = np.empty((len(at), len(GRAM_SIZES)), dtype=np.int64)
    for n in range(max(GRAM_SIZES)):
        mixed = (mixed ^ chars[at + n]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        if n + 1 in GRAM_SIZES:
            block = GRAM_SIZES.index(n + 1)
            buckets[:, block] = (mixed >> np.uint32(32 - BUCKET_BITS)) + (block << BUCKET_BITS)
    present, first = np.unique(text_of, return_index=True)
    if len(present):
        yield which[present], buckets.reshape(-1), first * len(GRAM_SIZES)


def train(documents: DataFrame, labelled: DataFrame,
          sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, label) rows; null labels are left out.

    The driver gets one row of counts for each language. Without labelled texts the model
    knows no language and finds every text undetermined.
    """
    size = len(GRAM_SIZES) << BUCKET_BITS

    def count(table: pa.Table) -> pa.Table:
        counts = np.zeros(size, dtype=np.int64)
        for _, buckets, _ in gram_buckets(table.column("text").to_pylist()):
            counts += np.bincount(buckets, minlength=size)
        return pa.table({"label": table.column("label")[:1], "documents": [table.num_rows], "counts": [counts.tobytes()]})

    known = labelled.filter(F.col("label").isNotNull())
    rows = (sampled_texts(documents, known, sample_per_language)
            .groupBy("label").applyInArrow(count, "label string, documents long, counts binary")
            .orderBy("label").collect())
    if not rows:
        return LanguageModel([], np.zeros((0, size), dtype=np.float32), np.zeros(0))
    counts = np.stack([np.frombuffer(r["counts"], dtype=np.int64) for r in rows]).astype(float) + 0.5
    blocks = counts.reshape(len(rows), len(GRAM_SIZES), -1)
    logs = np.log(blocks / blocks.sum(axis=2, keepdims=True)).reshape(len(rows), -1)
    documents_of = np.array([r["documents"] for r in rows], dtype=float)
    return LanguageModel([r["label"] for r in rows], logs.astype(np.float32), np.log(documents_of / documents_of.sum()))


def with_language(rows: DataFrame, model: LanguageModel, column: str, keep: Sequence[str] | None = None) -> DataFrame:
    """``rows`` with the language of their ``text`` as a struct (lang_pred, score) named ``column``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[str | None]) -> pa.Array:
        known = shared.value
        names = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        for which, buckets, first in gram_buckets(texts) if known.languages else ():
            sums = np.stack([np.add.reduceat(row[buckets], first, dtype=np.float64) for row in known.log_probability])
            sums += known.log_prior[:, None]
            names[which] = np.array(known.languages, dtype=object)[sums.argmax(axis=0)]
            scores[which] = 1 / np.exp(sums - sums.max(axis=0)).sum(axis=0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return with_text_results(rows, score, column, "struct<lang_pred:string,score:double>", keep)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text, as (doc_id, lang_pred, score).

    ``score`` is the posterior probability of the predicted language. Null and empty texts,
    and texts without any letter, are ``und`` with score 0. Equal scores go to the language
    that comes first by name. Repeated rows give repeated results.
    """
    return with_language(texts_of(documents), model, "language", ["doc_id"]).select("doc_id", "language.*")
