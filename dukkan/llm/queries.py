"""Data-preparation jobs over a folder of tables, each returning one compact row per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukkan.llm.credentials import find_secrets
from dukkan.llm.line_frequency import judge_lines
from dukkan.llm.main_text import extract_main_text
from dukkan.llm.mixture import mixed_shares
from dukkan.llm.near_duplicates import near_duplicate_groups
from dukkan.llm.packing import pack_documents
from dukkan.llm.passage_quality import fit_quality, score_quality
from dukkan.llm.personal_data import KINDS, find_personal_data
from dukkan.llm.repeated_text import remove_repeats
from dukkan.llm.text import count_kind, span_list
from dukkan.llm.toxic_passages import fit_toxicity, score_toxicity
from dukkan.llm.vector_search import nearest_vectors

TOXIC_FROM = 0.3
GOOD_FROM = 0.7


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out(doc_id):
    """Whether a document's label is kept for testing: a quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, sf_dir: str, column: str) -> DataFrame:
    """Texts with the labels that a classifier may learn from."""
    labels = _table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max(column).alias("label"))
    return _table(spark, sf_dir, "documents").select("doc_id", "text").join(labels, "doc_id").select("text", "label")


def tokenizer_definition(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the word-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where personal data stands in every document, with counts by kind."""
    found = find_personal_data(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[count_kind(F.col("identifiers"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(span_list(F.col("identifiers")), 256).alias("base_sha256"),
        span_list(F.concat("identifiers", "discovered")).alias("spans"),
    )


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality rules of every document and whether it survives the removal of its source's frequent lines."""
    return judge_lines(_table(spark, sf_dir, "documents").select("doc_id", "text", "source")).drop("text", "source", "clean_text")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where secrets stand in every document, with counts by kind and how many look live."""
    found = find_secrets(_table(spark, sf_dir, "documents").select("doc_id", "text", "source")).drop("text")
    base = F.filter("secrets", lambda s: s["rank"] < 3)
    return found.select(
        "doc_id",
        *[count_kind(F.col("secrets"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that are not held out."""
    model = fit_toxicity(training_labels(spark, sf_dir, "toxic"))
    scored = score_toxicity(_table(spark, sf_dir, "documents"), model)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels that are not held out."""
    model = fit_quality(training_labels(spark, sf_dir, "quality"))
    return score_quality(_table(spark, sf_dir, "documents"), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of all documents by source weights holds of each one, and where it first appears in training order."""
    return mixed_shares(_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece, with a checksum of its ids."""
    pieces = pack_documents(_table(spark, sf_dir, "documents"), tokenizer_definition())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return nearest_vectors(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return near_duplicate_groups(_table(spark, sf_dir, "documents").select("doc_id", "text"))[["doc_id", "group_id"]]


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    cut = remove_repeats(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("repeats", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_main_text(_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
