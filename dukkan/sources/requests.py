"""The HTTP request log as a source of request tables.

The log may hold the same request twice (equal ``request_id``); every reader
here keeps one row per ``request_id``. Route filters are applied before the
de-duplication so only matching rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(
    requests: DataFrame,
    method: str,
    path: str | None = None,
    prefix: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Requests of one method whose path equals ``path``, starts with ``prefix`` or matches ``pattern``; once per request_id."""
    cond = F.col("method") == F.lit(method)
    if path is not None:
        cond = cond & (F.col("path") == F.lit(path))
    if prefix is not None:
        cond = cond & F.col("path").startswith(F.lit(prefix))
    if pattern is not None:
        cond = cond & F.col("path").rlike(pattern)
    return requests.filter(cond).dropDuplicates(["request_id"])


def query_param(query: Column, name: str) -> Column:
    """Value of ``name`` in a raw (not URL-encoded) query string; null when the parameter is absent."""
    present = query.rlike(f"(^|&){name}=")
    return F.when(present, F.regexp_extract(query, f"(?:^|&){name}=([^&]*)", 1))


def last_path_segment(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)
