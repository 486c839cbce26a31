"""Mix sources to target weights along a curriculum that changes over training time.

Every source has a target number of words. A weight schedule says how its share
moves while training runs; its integral is the source's cumulative demand. A
document occupies a stretch of its source's demand, and inverting the integral at
that point gives its time on the schedule. The share of all words that every source
together has given by then is the document's position in training, so the sources'
shares add up to one at every position. The mix itself is the documents' texts,
repeated and cut as planned, in the order of their positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dukkan.llm.text import WHITE, word_count
from dukkan.sources.sinks import materialize

# Documents of one source that are numbered together; larger sources are split by hash.
DOCS_PER_BUCKET = 2_000

_ADDED = ("size", "source_size", "target", "taken", "passes")


def source_targets(sizes: DataFrame, weights=(1, 2, 3), slopes=(-0.5, 0.0, 0.5), max_repeats: int = 3) -> DataFrame:
    """Targets of a table with one row per source (source, source_size).

    Sources in code-point order, null last, take ``weights`` and ``slopes`` in
    turn. They share the words of all sources by weight; a target stops at
    ``max_repeats`` times its source's size and the rest is shared anew. The level
    at which that ends is found in one pass over the sources ordered by how soon
    they reach their limit. ``common_slope`` is the slope of all sources taken together.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.col("_turn") + 1)
    limited = (
        sizes.withColumn("_turn", turn.cast("int"))
        .withColumn("weight", pick(weights))
        .withColumn("slope", pick(slopes))
        .withColumn("_most", F.col("source_size").cast("double") * max_repeats)
    )
    whole = Window.partitionBy()
    order = Window.orderBy(F.col("_most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum(F.col("source_size").cast("double")).over(whole) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        limited.withColumn("_level", left / weight_left)
        .withColumn("target", F.least(F.col("_most"), F.max("_level").over(whole) * F.col("weight")))
        .withColumn("common_slope", F.sum(F.col("target") * F.col("slope")).over(whole) / F.greatest(F.sum("target").over(whole), F.lit(1.0)))
        .select("source", "source_size", "weight", "slope", "common_slope", "target")
    )


def mixture_plan(docs: DataFrame, weights=(1, 2, 3), slopes=(-0.5, 0.0, 0.5), max_repeats: int = 3) -> DataFrame:
    """Add to each document its size in words, its source's size and target, and what the mix takes.

    ``taken`` counts words, repeats included; ``passes`` lists for each use of the
    document its training ``position`` (0 to 1) and its ``words``. A source is used
    whole as often as its target allows, then once more in hash order up to the
    target, where one document is cut. Documents without words have no passes.
    Columns of these names in the input are replaced. Repeated rows count as
    separate documents; the order depends on doc_id and text only.
    """
    docs = docs.drop(*_ADDED)
    return _planned(docs, weights, slopes, max_repeats).select(*docs.columns, *_ADDED)


def _planned(docs: DataFrame, weights=(1, 2, 3), slopes=(-0.5, 0.0, 0.5), max_repeats: int = 3) -> DataFrame:
    """The plan with its working columns; source, bucket and number together tell one row from all others."""
    sized = docs.withColumn("size", word_count(F.col("text"))).withColumn("_key", F.xxhash64("doc_id", "text"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    plan = source_targets(sizes.select("source", "source_size"), weights, slopes, max_repeats)
    counts = sizes.select(
        F.col("source").alias("_s"),
        F.ceil(F.col("_docs") / DOCS_PER_BUCKET).alias("_buckets"),
        F.sum("_docs").over(Window.partitionBy()).alias("_all_docs"),
    )
    plan = plan.join(counts, F.col("source").eqNullSafe(F.col("_s"))).drop("_s", "weight")
    plan = plan.withColumnsRenamed({"source": "_source", "slope": "_slope", "common_slope": "_common_slope"})

    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_bucket", F.pmod(F.col("_key"), F.col("_buckets"))
    )
    totals = placed.groupBy("_source", "_bucket").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_source").alias("_s"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_source", "_bucket").orderBy("_key", "doc_id")
    at = F.col("_offset") + F.coalesce(F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    goal, whole = F.round("target").cast("long"), F.greatest(F.col("source_size"), F.lit(1))
    return (
        placed.join(offsets, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b")))
        .withColumns({"_at": at, "_number": F.row_number().over(within)})
        .withColumn("_full", F.floor(goal / whole).cast("int"))
        .withColumn("_rest", F.greatest(F.lit(0), F.least(F.col("size"), goal - F.col("_full") * whole - F.col("_at"))))
        .withColumn("taken", F.col("_full") * F.col("size") + F.col("_rest"))
        .withColumn("passes", _passes())
    )


def _passes():
    """Each use of a document: the inverse of its source's schedule gives the time, that of all sources the position."""

    def use(turn):
        share = (turn * F.col("source_size") + F.col("_at")) / F.greatest(F.col("target"), F.lit(1.0))
        flat = 1 - F.col("_slope")
        # The schedule 1 + slope * (2t - 1) integrates to flat * t + slope * t * t; this is its inverse.
        root = flat + F.sqrt(F.greatest(flat * flat + 4 * F.col("_slope") * share, F.lit(0.0)))
        time = F.when(root > 0, F.least(F.lit(1.0), 2 * share / root)).otherwise(F.lit(0.0))
        position = time * (1 - F.col("_common_slope") * (1 - time))
        return F.struct(
            position.alias("position"), F.when(turn < F.col("_full"), F.col("size")).otherwise(F.col("_rest")).alias("words")
        )

    return F.filter(F.transform(F.sequence(F.lit(0), F.col("_full")), use), lambda p: p["words"] > 0)


def _uses(planned: DataFrame) -> DataFrame:
    """A row for each use of a document, with its ``_text`` cut as planned; unused documents keep one without a pass."""
    used = planned.withColumn("_pass", F.explode_outer("passes"))
    first_words = F.regexp_substr(
        F.col("text"),
        F.concat(F.lit(f"^(?:[{WHITE}]*+[^{WHITE}]++){{"), F.col("_pass.words").cast("string"), F.lit("}+")),
    )
    kept = F.when(F.col("_pass.words") < F.col("size"), first_words).when(F.col("_pass").isNotNull(), F.col("text"))
    return used.withColumn("_text", kept).withColumn("_position", F.col("_pass.position"))


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves, repeated and cut as planned, range-sorted by training position.

    Returns the input's columns, also those that are named like columns of the plan. A
    cut document keeps its first words with the white space between them.
    """
    columns = {c: f"_own_{c}" if c.lower() in _ADDED else c for c in docs.columns}
    texts = _uses(_planned(docs.withColumnsRenamed(columns), **options)).where(F.col("_pass").isNotNull())
    return (
        texts.select(*[F.col("_text" if c == "text" else own).alias(c) for c, own in columns.items()], "_position")
        .repartitionByRange(F.col("_position"), F.col("doc_id"))
        .sortWithinPartitions("_position", "doc_id")
        .drop("_position")
    )


def mixed_shares(docs: DataFrame, **options) -> DataFrame:
    """What the finished mix holds of every document, counted in its texts in training order.

    Returns doc_id, size, source_size, target, ``taken`` (words of its texts in the
    mix), ``first_position`` (0 to 1) and ``first_word`` (words of the mix in front of
    its first text); the last two are null for documents that the mix leaves out.
    """
    row = ["_source", "_bucket", "_number"]
    facts = ["doc_id", "size", "source_size", "target"]
    # Positions are shares of all words, so equal ranges of them hold about equally many.
    ranges = F.greatest(F.lit(1), F.ceil(F.col("_all_docs") / DOCS_PER_BUCKET))
    part = F.coalesce(F.floor(F.col("_position") * ranges), -1 - F.pmod(F.col("_key"), ranges))
    uses = materialize(
        _uses(_planned(docs.select("doc_id", "text", "source"), **options)).select(
            *row, *facts, "_position", part.alias("_part"), word_count(F.col("_text")).alias("_words")
        ),
        "mixed_uses",
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = uses.groupBy("_part").agg(F.sum("_words").alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy("_part").orderBy("_position", "doc_id", *row).rowsBetween(Window.unboundedPreceding, -1)
    ordered = uses.withColumn("_local", F.coalesce(F.sum("_words").over(within), F.lit(0))).join(offsets, "_part")
    first_word = F.when(F.col("_position").isNotNull(), F.col("_before") + F.col("_local"))
    return (
        ordered.groupBy(*row, *facts)
        .agg(F.sum("_words").alias("taken"), F.min("_position").alias("first_position"), F.min(first_word).alias("first_word"))
        .drop(*row)
    )
