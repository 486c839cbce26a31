"""Stored tables with a log of committed changes, read together as one table.

A job never rewrites a base table. It commits changed rows and deleted ids, and readers
see the base with the latest version of each changed row. The changes of all tables in a
commit become visible at once, when the commit's marker is written. A failed job leaves
a folder without a marker, which nobody reads.

    log/data/<commit>/<table>/     changed rows, with the version that wrote them
    log/data/<commit>/<report>/    results of the job that made the commit
    log/commits/version=<n>/       markers

Every ``FOLD_EVERY`` versions a commit holds all changes so far, so readers never open more
folders than that.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dukkan.functions.schemas import LOGGED_ONLY, SCHEMAS
from dukkan.sources.sinks import MAX_PARALLEL_WRITES
from dukkan.sources.tables import Tables, read_table

FOLD_EVERY = 20

_MARKER = "version int, folder string, tables array<string>, folded boolean"
_CHANGE = [T.StructField("_version", T.IntegerType()), T.StructField("_deleted", T.BooleanType())]


class TableLog(Tables):
    """The shop tables under ``root`` with the changes committed under ``log``, as of one version.

    The version is the latest one when the object is made, unless another is given; ``latest()``
    gives the tables as they are now.
    """

    def __init__(self, spark: SparkSession, root: str, log: str, version: int | None = None):
        super().__init__(spark, root)
        self.log = log.rstrip("/")
        markers = sorted(self._markers(), key=lambda m: m.version)
        newest = markers[-1].version if markers else 0
        self.version = newest if version is None else min(version, newest)
        markers = [m for m in markers if m.version <= self.version]
        folds = [i for i, m in enumerate(markers) if m.folded]
        self._commits = markers[folds[-1] :] if folds else markers

    def _markers(self) -> list:
        try:
            return self.spark.read.schema(_MARKER).json(f"{self.log}/commits/*").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def latest(self) -> TableLog:
        return TableLog(self.spark, self.root, self.log)

    def changes(self, name: str) -> DataFrame | None:
        """The latest change of each changed row of a table, with ``_version`` and ``_deleted``; None without changes."""
        paths = [f"{self.log}/data/{m.folder}/{name}" for m in self._commits if name in m.tables]
        if not paths:
            return None
        schema = T.StructType([*SCHEMAS[name].fields, *_CHANGE])
        rows = self.spark.read.schema(schema).parquet(*paths)
        if len(paths) == 1:  # a commit holds a row once
            return rows
        latest = rows.groupBy("id").agg(F.max_by(F.struct(*schema.names), "_version").alias("row"))
        return latest.select("row.*")

    def load(self, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        base = self.spark.createDataFrame([], schema) if name in LOGGED_ONLY else read_table(self.spark, self.root, name)
        changed = self.changes(name)
        if changed is None:
            return base
        # The planner knows the size of the stored changes and broadcasts their ids while they are few.
        stay = base.join(changed.select("id"), "id", "left_anti").select(*schema.names)
        return stay.unionByName(changed.where("NOT _deleted").select(*schema.names))

    def commit(
        self, changed: dict[str, DataFrame], deleted: dict[str, DataFrame] | None = None, reports: dict[str, DataFrame] | None = None
    ) -> dict[str, DataFrame]:
        """Add the next version: new or changed whole rows and deleted ids per table, and the job's own results.

        A row may be changed once in a commit. Returns the results as stored. Fails if another
        job has committed since this object was made, as its changes may rest on old rows.
        """
        version, deleted, reports = self.version + 1, deleted or {}, reports or {}
        outputs = {name: self._rows(name, changed.get(name), deleted.get(name), version) for name in {**changed, **deleted}}
        folded = version % FOLD_EVERY == 0
        if folded:
            known = {t for m in self._commits for t in m.tables} | set(outputs)
            outputs = {name: self._folded(name, outputs.get(name)) for name in known}
        folder = f"{version}-{uuid.uuid4().hex}"
        path = f"{self.log}/data/{folder}"
        with ThreadPoolExecutor(max_workers=MAX_PARALLEL_WRITES) as pool:
            list(pool.map(lambda item: item[1].write.parquet(f"{path}/{item[0]}"), {**outputs, **reports}.items()))
        marker = self.spark.createDataFrame([(version, folder, sorted(outputs), folded)], _MARKER)
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.log}/commits/version={version}")
        return {name: self.spark.read.schema(df.schema).parquet(f"{path}/{name}") for name, df in reports.items()}

    def _rows(self, name: str, changed: DataFrame | None, deleted: DataFrame | None, version: int) -> DataFrame:
        columns = SCHEMAS[name].fields
        parts = []
        if changed is not None:
            parts.append(changed.select(*[F.col(f.name).cast(f.dataType) for f in columns], F.lit(False).alias("_deleted")))
        if deleted is not None:
            gone = deleted.select("id").distinct()
            empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in columns if f.name != "id"]
            parts.append(gone.select("id", *empty, F.lit(True).alias("_deleted")))
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return rows.withColumn("_version", F.lit(version))

    def _folded(self, name: str, new: DataFrame | None) -> DataFrame:
        old = self.changes(name)
        if new is None or old is None:
            return old if new is None else new
        return old.join(new.select("id"), "id", "left_anti").unionByName(new)
