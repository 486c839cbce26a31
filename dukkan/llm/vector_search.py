"""Exact nearest vectors by inner product with a vector-approximation file.

Every component is cut to a coarse cell. The cells of a vector bound its score
from above, and exact components are read in the order of these bounds until no
unread vector can reach the kth result. Spark pairs blocks of queries with slices
of the vectors; each pair is one small task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dukkan.sources.sinks import materialize

CELL_BITS = 4  # low bits of a component that its cell leaves out
FIRST_READ = 32  # exact vectors read before the bound is checked, or k if that is more
SLICE_ROWS = 16_384
QUERY_ROWS = 512
_CHUNK = 64  # queries whose bounds are held at once

_FOUND = "query_row long, query_id long, vec_id long, score long"


def best_matches(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int):
    """For each query, positions and exact scores of the k best vectors, ties to smaller ids.

    ``own`` is the position of the query's own row among the vectors, or -1.
    """
    corner = (vectors >> CELL_BITS << CELL_BITS).astype(np.float64)
    room, start = (1 << CELL_BITS) - 1, max(k, FIRST_READ)
    for at in range(0, len(queries), _CHUNK):
        part = queries[at : at + _CHUNK]
        bounds = part.astype(np.float64) @ corner.T + room * np.maximum(part, 0).sum(1, dtype=np.float64)[:, None]
        for i, bound in enumerate(bounds):
            if own[at + i] >= 0:
                bound[own[at + i]] = -np.inf
            free = len(bound) - int(own[at + i] >= 0)
            read = np.argpartition(-bound, start)[:start] if free > start else np.flatnonzero(bound > -np.inf)
            scores = vectors[read] @ part[i]
            if free > len(read):
                certain = np.partition(scores, len(scores) - k)[len(scores) - k]
                read = np.flatnonzero(bound >= certain)
                scores = vectors[read] @ part[i]
            order = np.lexsort((ids[read], -scores))[:k]
            yield at + i, read[order], scores[order]


def nearest_vectors(vectors: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """The k highest inner products of every query row with all rows but itself.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on its
    columns. Components become floor(scale * x). Vectors that are null or hold null
    or non-finite components take no part; vectors only meet others of their length.
    Repeated rows are separate rows: each is a candidate, and each is answered if it
    is a query. Returns query_id, rank from 1, vec_id, score; fewer rows where there
    are fewer candidates.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    rows = materialize(
        vectors.where(usable & F.col("vec_id").isNotNull())
        .withColumn("_query", F.coalesce(is_query, F.lit(False)))
        .select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("vec_id"),
            F.size("embedding").alias("dim"),
            whole.alias("parts"),
            F.col("_query").alias("is_query"),
        ),
        "vectors",
    )
    sizes = rows.agg(F.count(F.lit(1)).alias("all"), F.sum(F.col("is_query").cast("long")).alias("queries")).first()
    slices, blocks = math.ceil(sizes["all"] / SLICE_ROWS) or 1, math.ceil((sizes["queries"] or 0) / QUERY_ROWS) or 1
    spread = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["dim", "slice", "block"]
    data = rows.withColumn("slice", spread(slices)).withColumn("block", each(blocks))
    queries = rows.where("is_query").withColumn("block", spread(blocks)).withColumn("slice", each(slices))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        def matrix(table):
            return table["parts"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

        out = []
        if left.num_rows and right.num_rows and left["dim"][0].as_py():
            ids, place = right["vec_id"].to_numpy(), {r: i for i, r in enumerate(right["row"].to_pylist())}
            own = np.array([place.get(r, -1) for r in left["row"].to_pylist()])
            names = list(zip(left["row"].to_pylist(), left["vec_id"].to_pylist(), strict=True))
            for i, found, scores in best_matches(matrix(left), matrix(right), own, ids, k):
                out += [(*names[i], v, s) for v, s in zip(ids[found].tolist(), scores.tolist(), strict=True)]
        columns = zip(*out, strict=True) if out else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_row", "query_id", "vec_id", "score"])

    found = queries.groupBy(*key).cogroup(data.groupBy(*key)).applyInArrow(search, _FOUND)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
