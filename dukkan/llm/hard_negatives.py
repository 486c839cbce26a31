"""Mine hard negatives with exact scores from a residue number system.

Vectors of whole numbers are reduced modulo several small primes. For each prime one
float32 matrix product gives all scores modulo that prime without rounding, and Chinese
remaindering joins the residues to exact signed scores. A first pass finds each anchor's
best rows of its own label. A second pass selects rows of other labels whose scores lie in
a window below each of these.

The vectors stay in slices, one slice in memory at a time. Anchors are sent to every slice
and pass through it in batches, so no task holds more than a slice and a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dukkan.sources.sinks import materialize

SLICE_ROWS = 65_536  # vectors that a task holds at most, on average
LEAST_ROWS = 2_048  # smaller slices aren't worth a copy of the anchors
_SCORES = 1_000_000  # scores computed at a time
_DIMENSIONS = 64  # components added up in float32: 64 * 510^2 is below 2^24

# The largest primes below 1020; the product of seven exceeds all 64-bit scores.
PRIMES = [n for n in range(1020, 900, -1) if all(n % d for d in range(2, 32))][:7]

_ROW = ["row", "vec_id", "label", "parts"]


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues between -prime / 2 and prime / 2."""
    low = values % prime
    return low - prime * (low > prime // 2)


class Residues:
    """A matrix of whole numbers with its residues modulo each prime, made once when they are needed."""

    def __init__(self, values: np.ndarray):
        self.values, self.made = values, {}
        size = np.abs(values.astype(float))
        self.largest, self.row_sum = size.max(initial=0), size.sum(1).max(initial=0)

    def modulo(self, prime: int) -> np.ndarray:
        if prime not in self.made:
            self.made[prime] = _centred(self.values, prime).astype(np.float32)
        return self.made[prime]


def exact_products(left: Residues, right: Residues) -> np.ndarray:
    """Inner products of all rows of two matrices; exact if they fit in 64 bits."""
    reach = left.row_sum * right.largest
    digits, span, total = [], 1, 0
    for prime in PRIMES:
        a, b = left.modulo(prime), right.modulo(prime)
        score = np.zeros((len(a), len(b)), np.int32)
        for i in range(0, a.shape[1], _DIMENSIONS):
            score = (score + (a[:, i : i + _DIMENSIONS] @ b[:, i : i + _DIMENSIONS].T).astype(np.int32)) % prime
        # The next digit of the score in mixed radix; signed digits give signed scores.
        weight = 1
        for digit, before in zip(digits, PRIMES, strict=False):
            score = (score - digit * (weight % prime)) % prime
            weight *= before
        digit = _centred(score.astype(np.int64) * pow(span, -1, prime), prime)
        digits.append(digit)
        total = total + digit * np.uint64(span % 2**64).astype(np.int64)
        span *= prime
        if span > 2.01 * reach:
            break
    return total


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest allowed scores, ties to smaller positions."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], len(at) - k)[len(at) - k]]
    return at[np.argsort(-scores[at], kind="stable")[:k]]


def _search(pick: Callable, names: list[str]) -> Callable:
    """A function over sorted batches: each slice is kept, then ``pick`` answers its anchors."""

    def matrix(parts: pa.Array, dim: int) -> Residues:
        return Residues(parts.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim))

    known = ["row", "vec_id", "label", "windows"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, slice_rows = None, [], None
        for batch in batches:
            keys = np.stack([batch["dim"].to_numpy(), batch["slice"].to_numpy(), batch["is_anchor"].to_numpy(zero_copy_only=False)], 1)
            edges = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1), [True]])) if len(keys) else []
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                dim, number, is_anchor = keys[start].tolist()
                part = batch.slice(start, end - start)
                if (dim, number) != key:
                    key, held, slice_rows = (dim, number), [], None
                if not is_anchor:
                    held.append(part)
                    continue
                if slice_rows is None and not held:  # no vector of this length is in the slice
                    continue
                if slice_rows is None:
                    table = pa.Table.from_batches(held).combine_chunks()
                    held = []
                    slice_rows = {c: table[c].to_numpy() for c in ("row", "vec_id", "label")}
                    slice_rows["parts"] = matrix(table["parts"].combine_chunks(), dim)
                step = max(1, _SCORES // len(slice_rows["row"]))
                for i in range(0, part.num_rows, step):
                    anchors = part.slice(i, step)
                    scores = exact_products(matrix(anchors["parts"], dim), slice_rows["parts"])
                    found = [x for anchor, s in zip(anchors.select(known).to_pylist(), scores, strict=True) for x in pick(anchor, s, slice_rows)]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names)

    return run


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives in a window below the positive.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` is a condition on its
    columns. Components become floor(scale * x), and a row's score is its inner product
    with the anchor, which must fit in 64 bits. Positives are the first ``positives`` other rows
    with the anchor's label, by score, then vec_id. Negatives are the first ``negatives``
    rows of other labels that score from ``low`` to ``high`` percent of the positive.

    Rows without vec_id or label, and vectors that are null, empty or hold null or non-finite
    components, take no part. Vectors only meet others of their length. Repeated rows are
    separate rows. Returns anchor_id, positive_id, rank from 1, negative_id,
    positive_score and negative_score; nothing for a positive without such negatives.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite
    rows = materialize(
        vectors.where(usable).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("label").cast("long").alias("label"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("parts"),
            F.size("embedding").alias("dim"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        ),
        "vectors",
    )
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = rows.count()
    slices = max(1, -(-n // SLICE_ROWS), min(partitions, -(-n // LEAST_ROWS)))
    own = F.pmod(F.xxhash64("row"), F.lit(slices)).cast("int")
    no_window = F.lit(None).cast("array<struct<positive_id:long,positive_score:long>>").alias("windows")

    def meet(anchors: DataFrame, pick: Callable, names: list[str]) -> DataFrame:
        data = rows.select("dim", own.alias("slice"), F.lit(False).alias("is_anchor"), *_ROW, no_window)
        sent = anchors.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
        tasks = data.unionByName(sent.select("dim", "slice", F.lit(True).alias("is_anchor"), *_ROW, "windows"))
        placed = tasks.repartition(slices, "dim", "slice").sortWithinPartitions("dim", "slice", "is_anchor", "vec_id")
        return placed.mapInArrow(_search(pick, names), ", ".join(f"{c} long" for c in names))

    def same_label(anchor: dict, scores: np.ndarray, data: dict):
        for i in best(scores, (data["label"] == anchor["label"]) & (data["row"] != anchor["row"]), positives):
            yield anchor["row"], data["row"][i], data["vec_id"][i], scores[i]

    def other_labels(anchor: dict, scores: np.ndarray, data: dict):
        other = data["label"] != anchor["label"]
        for number, w in enumerate(anchor["windows"]):
            top = w["positive_score"]
            inside = other & (scores >= -(-low * top // 100)) & (scores <= high * top // 100)
            for i in best(scores, inside, negatives):
                yield anchor["row"], anchor["vec_id"], number, w["positive_id"], top, data["vec_id"][i], scores[i]

    found = meet(rows.where("is_anchor").withColumn("windows", no_window), same_label, ["anchor_row", "row", "vec_id", "score"])
    order = Window.partitionBy("anchor_row").orderBy(F.desc("score"), "vec_id", "row")
    nearest = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    windows = nearest.groupBy("anchor_row").agg(
        F.sort_array(F.collect_list(F.struct("place", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))).alias("windows")
    )
    asked = rows.join(windows.select(F.col("anchor_row").alias("row"), F.expr("transform(windows, w -> struct(w.positive_id, w.positive_score))").alias("windows")), "row")
    names = ["anchor_row", "anchor_id", "number", "positive_id", "positive_score", "negative_id", "negative_score"]
    mined = meet(materialize(asked, "anchors"), other_labels, names)
    order = Window.partitionBy("anchor_row", "number").orderBy(F.desc("negative_score"), "negative_id")
    return (
        mined.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
