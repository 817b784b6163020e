"""The corpus operators over the tables of a folder, with production settings.

Each function takes (spark, folder) and covers the whole table; results that are texts, spans or
token ids are returned as counts and digests, so that they can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    bpe, hard_negatives, html_text, language, license_scan, near_duplicates, packing, pivot_search, polytope_search, quality_rules, secrets,
    token_alignment, toxicity,
)
from starloom.llm.common import held_out

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# Scores from here on count as toxic.
TOXIC = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: numbers by kind, and digests of their places."""
    found = secrets.scan(table(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def greatest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five greatest inner products of every fiftieth embedding with all others."""
    return pivot_search.top_inner_products(table(spark, folder, "embeddings"), "vec_id", "embedding", every=50, k=5)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and the text that they decode to, as digests."""
    coded = bpe.encode(table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER), decoded=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates, by four-word shingles."""
    return near_duplicates.find(table(spark, folder, "documents"), shingle_words=4, percent=80)


def language_model(spark: SparkSession, folder: str) -> language.LanguageModel:
    """A language model from the labelled documents outside the held-out quarter."""
    documents = table(spark, folder, "documents")
    return language.train(documents, documents.filter(~held_out()).select("doc_id", F.col("lang").alias("label")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    found = language.identify(table(spark, folder, "documents"), language_model(spark, folder))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum for each piece."""
    return checksummed(packing.pack(table(spark, folder, "documents"), tokenizer_path(BYTE_TOKENIZER)))


def checksummed(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """About the ten nearest neighbours of every hundredth embedding."""
    return polytope_search.nearest_neighbours(table(spark, folder, "embeddings"), "vec_id", "embedding", every=100, k=10)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(table(spark, folder, "pages"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan(table(spark, folder, "documents"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A toxicity model from the labels outside the held-out quarter."""
    labels = table(spark, folder, "labels").filter(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.train(table(spark, folder, "documents"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic."""
    scored = toxicity.score(table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def token_alignment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document."""
    aligned = token_alignment.align(table(spark, folder, "documents"), tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER))
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    return (token_alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics and whether it stays, by rules learned outside the held-out quarter."""
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").filter(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality_rules.judge(documents, quality_rules.learn(documents, labels))


def whole_numbers(vector: str) -> Column:
    """256 times each component, rounded down, as doubles."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("double"))


def hard_negative_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh one's label is shifted first."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (table(spark, folder, "embeddings").filter(finite)
            .select(F.col("vec_id").alias("id"), label.alias("label"), whole_numbers("embedding").alias("vector")))
    return hard_negatives.mine(rows, every=50, positives=5, negatives=3, least=50, most=95)
