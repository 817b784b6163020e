"""Toxicity by multiple-instance learning: sentences are scored, documents carry the labels.

A sentence's probability is a logistic function of the words in it and of how they begin. A
document is toxic if any sentence is, so its probability is the noisy-or of its sentences:
1 - product(1 - p). The weights are fitted to document labels through that product, on a
bounded sample. The same sentence scores then show where a document offends.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import sampled_texts, texts_of, with_text_results
from starloom.llm.shingles import Words, chunks

FEATURE_BITS = 20
# A word counts as a whole and by its first 4 to 8 bytes.
PREFIXES = (4, 5, 6, 7, 8)
# Labelled documents of each class that the model learns from, at most.
SAMPLE_PER_CLASS = 2500
# Share of a feature's log-ratio between toxic and clean texts that its weight starts with.
START = 0.5
# Sentences from this probability on are reported as offending.
OFFENDING = 0.5
_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[list(b".!?\n")] = True
_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float


def sentence_features(texts: Sequence[bytes]):
    """Hashed features of lower-cased texts, with the sentence of each and the text of each sentence.

    Returns (features, sentence of each feature, text of each sentence, byte offset of each
    sentence within its text). Marks around a word don't count; a sentence runs to the next
    full stop, exclamation or question mark or line break.
    """
    marked = [bytes(t).translate(_ONLY_WORDS) for t in texts]
    words = Words(marked)
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    ends = np.flatnonzero(_SENTENCE_END[data])
    of_word = np.searchsorted(ends, words.starts)
    used, sentence = np.unique(of_word, return_inverse=True)
    text_of = np.searchsorted(words.text_ends, np.append(0, ends + 1)[used], side="right")
    offset = np.append(0, ends + 1)[used] - np.append(0, words.text_ends)[text_of]
    features, owners = [words.hashes(words.starts, words.ends)], [sentence]
    for n in PREFIXES:
        long = np.flatnonzero(words.ends - words.starts > n)
        features.append(words.hashes(words.starts[long], words.starts[long] + n) + np.uint64(n))
        owners.append(sentence[long])
    return (np.concatenate(features) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owners), text_of, offset


_ONLY_WORDS = bytes(b if _WORD_BYTE[b] else 0x20 for b in range(256))


def _document_logs(logits: np.ndarray, text_of: np.ndarray, n_texts: int) -> np.ndarray:
    """For each text the logarithm of the probability that no sentence of it is toxic."""
    return -np.bincount(text_of, weights=np.logaddexp(0, logits), minlength=n_texts)


def fit(texts: Sequence[str], toxic: np.ndarray, class_weights: np.ndarray | None = None,
        steps: int = 100, rate: float = 0.1, penalty: float = 2e-5) -> ToxicityModel:
    """Fit the sentence weights to document labels by Adam on the noisy-or likelihood."""
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    if not len(texts) or toxic.min() == toxic.max():
        return ToxicityModel(weights, -30.0 if not len(texts) or not toxic.max() else 30.0)
    size = 1 << FEATURE_BITS
    having = np.zeros((2, size))  # clean and toxic texts that have a feature
    for first, chunk in chunks(texts):
        features, owner, text_of, _ = sentence_features(chunk)
        pairs = np.unique(text_of[owner] << FEATURE_BITS | features)
        for kind in (0, 1):
            having[kind] += np.bincount(pairs[toxic[first + (pairs >> FEATURE_BITS)] == kind] & (size - 1), minlength=size)
    # Weights are never negative, so only features that toxic texts have more often can get one;
    # those in fewer than three toxic texts would teach nothing about other texts.
    ratio = np.log((having[1] + 0.5) / (having[0] + 0.5) * ((toxic == 0).sum() / (toxic == 1).sum()))
    useful = (ratio > 0) & (having[1] >= 3)
    vocabulary = np.flatnonzero(useful)
    number = np.cumsum(useful) - 1
    columns, sentences, texts_of_sentences, n_sentences = [], [], [], 0
    for first, chunk in chunks(texts):  # a second pass, so that the many other features are never held together
        features, owner, of_text, _ = sentence_features(chunk)
        kept = useful[features]
        columns.append(number[features[kept]])
        sentences.append(owner[kept] + n_sentences)
        texts_of_sentences.append(of_text + first)
        n_sentences += len(of_text)
    column, sentence, text_of = map(np.concatenate, (columns, sentences, texts_of_sentences))
    w = START * ratio[vocabulary] * having[1][vocabulary] / (having[1][vocabulary] + 10)
    b = -6.0
    m, v, each = np.zeros(len(w) + 1), np.zeros(len(w) + 1), class_weights if class_weights is not None else np.ones(len(texts))
    for step in range(1, steps + 1):
        logits = b + np.bincount(sentence, weights=w[column], minlength=n_sentences)
        clean = np.minimum(_document_logs(logits, text_of, len(texts)), -1e-9)
        # d likelihood / d logit of a sentence: p * (1 - P) / P for toxic documents, -p for others
        pull = np.where(toxic == 1, np.exp(clean) / -np.expm1(clean), -1.0) * each
        slope = pull[text_of] / (1 + np.exp(-np.clip(logits, -60, 60)))
        gradient = np.append(np.bincount(column, weights=slope[sentence], minlength=len(w)), slope.sum()) / each.sum()
        gradient[:-1] -= penalty * w
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        change = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, b = np.maximum(w + change[:-1], 0), b + change[-1]  # harmless words excuse nothing
    weights[vocabulary] = w
    return ToxicityModel(weights, float(b))


def score_texts(model: ToxicityModel, texts: Sequence[str | None]) -> tuple[np.ndarray, list[list[tuple[int, float]]]]:
    """The probability of each text, and its offending sentences as (byte offset, probability)."""
    scores, found = np.zeros(len(texts)), [[] for _ in texts]
    for first, chunk in chunks(texts):
        features, owner, text_of, offset = sentence_features(chunk)
        logits = model.bias + np.bincount(owner, weights=model.weights[features], minlength=len(text_of))
        scores[first:first + len(chunk)] = -np.expm1(_document_logs(logits, text_of, len(chunk)))
        for k in np.flatnonzero(logits >= np.log(OFFENDING / (1 - OFFENDING))):
            found[first + text_of[k]].append((int(offset[k]), float(1 / (1 + np.exp(-logits[k])))))
    return scores, found


def train(documents: DataFrame, labelled: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from ``labelled`` (doc_id, label) rows with labels 0 and 1; others are left out.

    A document labelled both ways counts as toxic. At most ``sample_per_class`` texts of each
    class come to the driver; weights restore the classes' true shares.
    """
    known = labelled.filter(F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.max("label").alias("label"))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    rows = sampled_texts(documents, known, sample_per_class).orderBy("doc_id").collect()
    toxic = np.array([r["label"] for r in rows], dtype=np.int64)
    share = np.array([totals.get(k, 0) / max((toxic == k).sum(), 1) for k in (0, 1)])
    return fit([r["text"] for r in rows], toxic, share[toxic])


def with_toxicity(rows: DataFrame, model: ToxicityModel, column: str, keep: Sequence[str] | None = None) -> DataFrame:
    """``rows`` with the toxicity of their ``text`` as a struct (score, sentences) named ``column``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    sentences = pa.list_(pa.struct([("start", pa.int64()), ("probability", pa.float64())]))

    def scored(texts: list[str | None]) -> pa.Array:
        scores, found = score_texts(shared.value, texts)
        spans = pa.array([[{"start": a, "probability": p} for a, p in x] for x in found], sentences)
        return pa.StructArray.from_arrays([pa.array(scores), spans], ["score", "sentences"])

    return with_text_results(rows, scored, column, "struct<score:double,sentences:array<struct<start:long,probability:double>>>", keep)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The toxicity of every whole text: (doc_id, score, sentences).

    ``sentences`` lists offending sentences as (start, probability), with the byte offset of
    the sentence in the UTF-8 text. Null and empty texts, and texts without words, score 0.
    Repeated rows give repeated results.
    """
    return with_toxicity(texts_of(documents), model, "toxicity", ["doc_id"]).select("doc_id", "toxicity.*")
