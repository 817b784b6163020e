"""A training corpus from raw documents: language, toxicity, near-duplicates, secrets, packing.

Each stage takes (spark, docs, folder), works on every row that the one before it kept, and
returns a DataFrame, which ``run`` writes as Parquet and reads again for the next stage. All but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import language, near_duplicates, packing, queries, secrets, toxicity
from starloom.llm.common import unused_name
from starloom.session import shared_work_dir


# Languages that the corpus is for, and how sure their recognition must be at least.
LANGUAGES = ("en",)
LEAST_SCORE = 0.5


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents recognised as one of LANGUAGES, whatever their ``lang`` says; those without a letter go."""
    name = unused_name(docs, "language")
    found = language.with_language(docs, queries.language_model(spark, folder), name)
    return found.filter(F.col(name)["lang_pred"].isin(*LANGUAGES) & (F.col(name)["score"] >= LEAST_SCORE)).drop(name)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the limit for toxic ones; null and empty texts are scored like any other."""
    name = unused_name(docs, "toxicity")
    found = toxicity.with_toxicity(docs, queries.toxicity_model(spark, folder), name)
    return found.filter(F.col(name)["score"] < queries.TOXIC).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates; null and empty texts all stay."""
    return near_duplicates.without_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced; null and empty texts stay as they are."""
    cleaned = secrets.redact(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences for training: every piece with its ids and place. A null or empty text is its end token alone."""
    return packing.pack(docs, queries.tokenizer_path(queries.BYTE_TOKENIZER))


STAGES = [
    ("language", keep_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; their results stay in the shared work folder."""
    docs = queries.table(spark, folder, "documents")
    target = shared_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
