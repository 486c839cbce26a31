"""A bounded, repeatable sample of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BINS = 1 << 20


def training_sample(labelled: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` different texts at most of a table (text, label), chosen by hash.

    Rows without a text or label are left out, and a text counts once, with its
    highest label. Returns text, label and ``part`` (0 or 1), which halves the sample.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("label").isNotNull()).select(
        "text", F.col("label").cast("int").alias("label"), F.xxhash64("text").alias("_key")
    )
    share = min(1.0, limit / max(1, rows.count()))
    return (
        rows.where(F.pmod(F.col("_key"), F.lit(_BINS)) < F.lit(int(share * _BINS)))
        .groupBy("_key")
        .agg(F.first("text").alias("text"), F.max("label").alias("label"))
        .select("text", "label", F.pmod(F.shiftright("_key", 20), F.lit(2)).cast("int").alias("part"))
    )
