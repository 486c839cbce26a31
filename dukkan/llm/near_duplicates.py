"""Group near-duplicate documents with ProbMinHash signatures, banding and verification.

A document is a set of five-word shingles with weights. Each shingle sends a Poisson
process of arrivals to the registers of a signature; the earliest arrival owns a
register, and a shingle stops as soon as it can no longer be first anywhere. Two
signatures agree in a register with the probability Jaccard similarity of the
documents. Documents that agree in a whole band are candidates, and their shingle
sets decide.

Within a band's bucket one member meets all others first, which joins most groups. In
buckets that still hold several groups all members are compared with all others. This is
done in blocks, as products of matrices that say who has which shingle, so no pair is left
out and no pair needs a row of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukkan.functions.components import connected_components
from dukkan.llm.bitmap import Bitmap
from dukkan.llm.rolling import StretchHash, mix
from dukkan.llm.text import WORD
from dukkan.sources.sinks import materialize, release

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the threshold misses all bands with probability (1 - 0.8^4)^20 = 0.00003 if no shingle is repeated.
# Repeats add up to REPEAT_WEIGHT to a shingle's weight of 1. That divides the similarity of signatures by 1.05
# at most, so with any repeats the probability stays below (1 - (0.8 / 1.05)^4)^20 = 0.0003.
BANDS, BAND_ROWS = 20, 4
REPEAT_WEIGHT = 0.05

# A block of a bucket has about so many members and shingles at most; two blocks are compared at a time.
BLOCK_MEMBERS, BLOCK_SHINGLES = 1024, 2_000_000
_COLUMNS = 1024  # shingles that are multiplied at a time
_TEXTS = 128  # texts whose signatures are made together

_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_ODD = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """Hashes of all five-word shingles in order; of all words together where there are fewer."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    words = StretchHash(data).stretch(edges[::2], edges[1::2])
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return words
    n = len(words) - width + 1
    return mix(sum(words[i : i + n] * _ODD[i] for i in range(width)))


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """Signatures of ``n`` weighted sets at once: for each register the element that arrives there first.

    ``owner`` says which set an element belongs to. All sets take their steps together.
    """
    first, kept = np.full(n * size, np.inf), np.zeros(n * size, np.uint64)
    at, step = np.zeros(len(elements)), np.zeros(1, np.uint64)
    while len(elements):
        step = step + _ODD[40]
        draw = mix(elements + step)
        at = at - np.log((draw >> np.uint64(11)) * 2.0**-53 + 2.0**-54) / weights
        register = owner * size + (mix(draw ^ _ODD[41]) % np.uint64(size)).astype(np.intp)
        np.minimum.at(first, register, at)
        won = at == first[register]
        kept[register[won]] = elements[won]
        alive = np.flatnonzero(at < first.reshape(n, size).max(1)[owner])
        elements, weights, owner, at = elements[alive], weights[alive], owner[alive], at[alive]
    return kept.reshape(n, size)


def sketch(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each text the number of its shingles and one key per band.

    Repeated shingles weigh slightly more, because similarity is decided by plain sets.
    """
    sets = [np.unique(shingles(t), return_counts=True) for t in texts]
    sizes = np.array([len(e) for e, _ in sets])
    weights = 1 + REPEAT_WEIGHT * (1 - 1 / np.concatenate([c for _, c in sets]))
    rows = signatures(np.concatenate([e for e, _ in sets]), weights, np.repeat(np.arange(len(sets)), sizes), len(sets))
    keys = (rows.reshape(-1, BANDS, BAND_ROWS) * _ODD[:BAND_ROWS]).sum(2, dtype=np.uint64)
    return sizes, mix(keys + _ODD[42] * np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for i in range(0, whole.num_rows, _TEXTS):
            batch = whole.slice(i, _TEXTS)
            sizes, keys = sketch(batch["text"].to_pylist())
            flat = pa.array(keys.ravel(), pa.int64())
            lists = pa.FixedSizeListArray.from_arrays(flat, BANDS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({"node": batch["node"], "size": pa.array(sizes, pa.int64()), "keys": lists})


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # 32 bits per shingle do for a comparison of two documents.
        sets = [np.unique((shingles(t) >> np.uint64(32)).astype(np.uint32)).tobytes() for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_pydict({"node": batch["node"], "shingles": pa.array(sets, pa.binary())})


def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
    """Jaccard similarity of two sorted sets of 32-bit numbers."""

    def compare(a, b):
        a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
        if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
            return 0.0
        both = np.concatenate([a, b])
        both.sort()
        common = int((both[1:] == both[:-1]).sum())
        return common / max(1, len(both) - common)

    return pd.Series([compare(a, b) for a, b in zip(left, right, strict=True)], dtype=float)


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    similarity = F.pandas_udf(jaccard, "double")
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_right"))
    return pairs.join(left, "a").join(right, "b").where(similarity("_left", "_right") >= SIMILARITY).select(*pairs.columns)


def _has_words(text):
    return F.coalesce(F.regexp_like(text, F.lit(WORD)), F.lit(False))


def similar_texts(docs: DataFrame) -> DataFrame:
    """Near-duplicate components of the different texts: (node, root), where node is a text's hash.

    Texts without a near duplicate have no row.
    """
    texts = docs.where(_has_words(F.col("text"))).select(F.xxhash64("text").alias("node"), "text")
    sketches = texts.mapInArrow(_sketches, "node long, size long, keys array<long>")
    members = materialize(sketches.select("node", "size", F.explode("keys").alias("bucket")).distinct(), "bands")
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = materialize(members.join(shared, "bucket"), "buckets")
    wanted = materialize(members.select("node").distinct(), "candidates")
    # The few texts that the bitmap finds by mistake do no harm.
    likely = Bitmap(wanted).mark(texts, "node", "_likely").where("_likely").drop("_likely")
    sets = likely.mapInArrow(_shingle_sets, "node long, shingles binary")
    sets = materialize(sets.groupBy("node").agg(F.first("shingles").alias("shingles")), "shingles")

    found = materialize(_verified(_leader_pairs(members), sets), "similar")
    roots = connected_components(found)
    found = materialize(_links_of_split_buckets(members, roots, sets), "similar")
    release(members, wanted, sets)
    if found.isEmpty():
        return roots
    # Groups join as wholes: only the new links between their roots need another search for components.
    merged = connected_components(found).select(F.col("node").alias("old"), F.col("root").alias("new"))
    moved = roots.join(merged, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root"))
    return materialize(moved.unionByName(merged.select(F.col("old").alias("node"), F.col("new").alias("root"))), "roots")


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of one member of each bucket with all others that are not too different in size."""
    # Buckets draw their leaders apart, so a document that is in many of them meets many others.
    turn = F.struct(F.xxhash64("node", "bucket").alias("turn"), "node", "size")
    leaders = members.groupBy("bucket").agg(F.min(turn).alias("leader"))
    larger, smaller = F.greatest("size", "leader.size"), F.least("size", "leader.size")
    return (
        members.join(leaders, "bucket")
        .where((F.col("node") != F.col("leader.node")) & (smaller >= SIMILARITY * larger))
        .select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b"))
        .distinct()
    )


def _links_of_split_buckets(members: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between the roots of groups that have similar members in a common bucket."""
    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = (
        placed.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles"), F.bit_xor(F.xxhash64("node")).alias("who"),
            F.min("root").alias("least"), F.max("root").alias("most"),
        )
        # Of two members one was the leader, so they have met.
        .where("n > 2 AND least < most")
        # Buckets of different bands with the same members need one comparison.
        .groupBy("n", "shingles", "who")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.greatest(F.col("n") / BLOCK_MEMBERS, F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (i != own) | (F.col("blocks") == 1))
    meetings = F.transform(others, lambda i: F.struct(F.least(i, own).alias("one"), F.greatest(i, own).alias("other")))
    return (
        placed.join(split, "bucket")
        .join(sets, "node")
        .select("bucket", F.explode(meetings).alias("blocks"), "root", "shingles")
        .groupBy("bucket", "blocks")
        .applyInArrow(_similar_groups, "a long, b long")
        .distinct()
    )


def _similar_groups(members: pa.Table) -> pa.Table:
    """Compare all members with all others; link the first root of each connected set to its other roots."""
    roots = members["root"].to_numpy()
    sets = [np.frombuffer(s, np.uint32) for s in members["shingles"].to_pylist()]
    similar = (similarities(sets) >= SIMILARITY) | (roots[:, None] == roots)
    links, left = [], np.ones(len(roots), bool)
    while left.any():
        first = int(left.argmax())
        reached = np.arange(len(roots)) == first
        new = reached
        while new.any():
            left &= ~new
            new = similar[new].any(0) & left
            reached = reached | new
        links += [(roots[first], r) for r in np.unique(roots[reached]) if r != roots[first]]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def similarities(sets: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarities of all sets with all others."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    elements, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    # An element that only one set has is in no common part.
    same = elements[1:] == elements[:-1]
    held = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    elements, owner = elements[held], owner[held]
    column = np.cumsum(np.concatenate([[0], elements[1:] != elements[:-1]])) if len(elements) else np.zeros(0, int)
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        i, j = np.searchsorted(column, [start, start + _COLUMNS])
        has = np.zeros((n, _COLUMNS), np.float32)
        has[owner[i:j], column[i:j] - start] = 1
        common += has @ has.T
    return common / np.maximum(1.0, sizes[:, None] + sizes - common.astype(float))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Add ``group_id`` to each document: the smallest doc_id of its group of near duplicates.

    Texts are near duplicates if at least 0.8 of their five-word shingles are common,
    directly or through others. Equal texts are always together. Documents without a
    word (null, empty or blank) are in no group and keep their own id. Other columns
    stay; a column named ``group_id`` is replaced.
    """
    docs = docs.drop("group_id").withColumn("_node", F.when(_has_words(F.col("text")), F.xxhash64("text")))
    roots = similar_texts(docs)
    first = docs.where(F.col("_node").isNotNull()).groupBy("_node").agg(F.min("doc_id").alias("_first"))
    known = first.join(roots, F.col("_node") == F.col("node"), "left").withColumn("root", F.coalesce("root", "_node"))
    groups = known.groupBy("root").agg(F.min("_first").alias("group_id"))
    named = known.select(F.col("_node").alias("_n"), "root").join(groups, "root").drop("root")
    return (
        docs.join(named, F.col("_node") == F.col("_n"), "left")
        .withColumn("group_id", F.coalesce("group_id", "doc_id"))
        .drop("_node", "_n")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Of a group one text stays, and of its copies the one with the smallest doc_id.
    Documents without a word all stay.
    """
    columns = docs.columns
    docs = docs.withColumn("_node", F.when(_has_words(F.col("text")), F.xxhash64("text")))
    roots = similar_texts(docs)
    copies = (
        docs.where(F.col("_node").isNotNull())
        .groupBy("_node")
        .agg(F.count(F.lit(1)).alias("_copies"), F.min("doc_id").alias("_first"))
        .where("_copies > 1")
    )
    # Only texts with near duplicates or copies need a decision; this table is small beside the documents.
    special = materialize(
        copies.join(roots.withColumnRenamed("node", "_node"), "_node", "full")
        .select(F.col("_node").alias("_n"), F.col("root").isNotNull().alias("_drop"), "_copies", "_first"),
        "decisions",
    )
    joined = docs.join(special, F.col("_node") == F.col("_n"), "left").where(~F.coalesce("_drop", F.lit(False)))
    alone = joined.where(F.col("_copies").isNull())
    copied = joined.where(F.col("_copies").isNotNull() & F.col("doc_id").eqNullSafe(F.col("_first"))).dropDuplicates(["_node"])
    return alone.unionByName(copied).select(*columns)
