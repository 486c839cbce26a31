"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes (spark, docs, sf_dir): the session, the documents that the stage
before it kept, and the folder of tables. All stages but the last return documents
with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukkan.llm.mixture import training_order
from dukkan.llm.near_duplicates import drop_near_duplicates
from dukkan.llm.packing import pack_documents
from dukkan.llm.personal_data import find_personal_data, redact
from dukkan.llm.queries import TOXIC_FROM, tokenizer_definition, training_labels
from dukkan.llm.toxic_passages import fit_toxicity, score_toxicity
from dukkan.sources.sinks import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    model = fit_toxicity(training_labels(spark, sf_dir, "toxic"))
    return score_toxicity(docs, model).where(F.col("toxicity") < TOXIC_FROM).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with personal data replaced by its kind."""
    found = find_personal_data(docs)
    text = redact(F.col("text"), F.concat("identifiers", "discovered"))
    return found.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated and cut to the sources' target weights, in training order."""
    return training_order(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their place in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_definition())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
