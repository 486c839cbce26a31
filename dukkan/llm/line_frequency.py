"""Quality rules per document, and lines that too many documents of a host repeat.

Lines are normalised and hashed, and each host's different documents that hold a
line are counted. Lines above the host's limit are removed as boilerplate; a
document that loses most of its words that way is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dukkan.llm.text import WHITE, bind, word_count

LEAST_DOCUMENTS = 20  # a line in fewer documents of a host is never boilerplate
LARGEST_SHARE = 0.02  # of a host's documents that may hold a line
LEAST_LEFT = 0.5  # share of its words that a document must keep


def repeated_window_words(words: Column) -> Column:
    """Words inside three-word windows that occur more than once in the array."""

    def covered(order: Column) -> Column:
        same = lambda x, i: F.get(order, i)["h"].eqNullSafe(x["h"])
        starts = F.filter(order, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    def windows(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), bind(order, covered)).otherwise(0)

    def hashes(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.size(w) - 2), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    return bind(words, lambda w: F.when(F.size(w) > 3, bind(hashes(w), windows)).otherwise(0)).cast("long")


def rule_metrics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed; null texts have no words."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, f"[{WHITE}]+", -1), "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.regexp_like(line, F.lit(f"[^{WHITE}]")))
    counted = bind(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).alias("n_repeat_words"),
        ),
    )
    return (
        docs.withColumn("_counted", counted)
        .withColumns(
            {
                "n_words": F.col("_counted.n_words"),
                "word_chars": F.col("_counted.word_chars"),
                "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
                "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "n_repeat_words": F.col("_counted.n_repeat_words"),
                "base_failed": (F.col("_counted.n_words") < 50) | (100 * F.col("_counted.n_repeat_words") > 50 * F.col("_counted.n_words")),
            }
        )
        .drop("_counted")
    )


def _line_hash(line: Column) -> Column:
    """Hash of a line's letters; case, digits, marks and spacing don't matter. Lines without letters count as they stand."""
    return F.xxhash64(F.when(F.regexp_like(line, F.lit(r"\p{L}")), F.regexp_replace(F.lower(line), r"[^\p{L}]+", " ")).otherwise(line))


def _normal_lines(text: Column) -> Column:
    """Hash and word count of each line that has words."""
    return F.filter(
        F.transform(
            F.split(text, "\n", -1),
            lambda line: F.struct(_line_hash(line).alias("hash"), word_count(line).alias("words")),
        ),
        lambda x: x["words"] > 0,
    )


def frequent_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """For each host the hashes of lines that too many of its different texts hold.

    A line counts once per text and equal texts count once. A host has few such
    lines, because each is in a fixed share of its documents.
    """
    texts = docs.where(F.col("text").isNotNull()).select(F.col(host).alias("host"), F.xxhash64("text").alias("text_hash"), "text")
    totals = texts.select("host", "text_hash").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    hashes = F.array_distinct(F.transform(_normal_lines(F.col("text")), lambda x: x["hash"]))
    lines = (
        texts.select("host", "text_hash", F.explode(hashes).alias("line"))
        .distinct()
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("holders"))
        .where(F.col("holders") > LEAST_DOCUMENTS)
    )
    return (
        lines.withColumnRenamed("host", "_host")
        .join(totals, F.col("_host").eqNullSafe(F.col("host")))
        .where(F.col("holders") > LARGEST_SHARE * F.col("documents"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("frequent"))
    )


def judge_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """Add the rule metrics, ``n_boilerplate_words``, ``kept`` and ``clean_text`` to each document.

    ``kept`` is false where the rules fail, or where fewer than half of the words are
    left without the host's frequent lines. ``clean_text`` is the text without these
    lines. Null texts have no words and fail; their clean text is null. Other columns stay; columns of the added names are replaced.
    """
    frequent = frequent_lines(docs, host).withColumnsRenamed({"host": "_host", "frequent": "_frequent"})
    boilerplate = F.aggregate(
        F.filter(F.col("_lines"), lambda x: F.array_contains(F.col("_frequent"), x["hash"])),
        F.lit(0).cast("long"),
        lambda total, x: total + x["words"],
    )
    others = F.filter(F.split("text", "\n", -1), lambda line: ~F.array_contains(F.col("_frequent"), _line_hash(line)))
    measured = rule_metrics(docs).withColumn("_lines", _normal_lines(F.coalesce("text", F.lit(""))))
    return (
        measured.join(frequent, F.col(host).eqNullSafe(F.col("_host")), "left")
        .withColumn("n_boilerplate_words", F.coalesce(boilerplate, F.lit(0)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_words") - F.col("n_boilerplate_words") >= LEAST_LEFT * F.col("n_words")))
        .withColumn("clean_text", F.when(F.col("_frequent").isNull(), F.col("text")).otherwise(F.array_join(others, "\n")))
        .drop("_lines", "_host", "_frequent")
    )
