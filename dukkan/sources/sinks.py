"""Writers: table snapshots committed last, appends, quarantines and JSON export.

Plain Parquet has no transactions, so a job writes every table it changes
into a new snapshot folder and writes the ``_commit`` marker only after all
tables are in place. Readers take a snapshot only when its marker exists. An
input is never overwritten; a retried job writes a fresh folder (or, for a
stream batch, the same batch-named folder again, replacing its own partial
output).
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukkan.sources.tables import table_path

# Independent tables of one snapshot are written by concurrent Spark jobs.
MAX_PARALLEL_WRITES = 4

COMMIT_MARKER = "_commit"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write one table as Parquet (``append`` adds files; the default refuses to replace)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_shop_table(df: DataFrame, root: str, name: str, mode: str = "append") -> str:
    """Append rows to (or, with ``mode='errorifexists'``, start) a shop table where ``read_table`` finds it.

    Rows with a ``month`` column are stored in month partitions. They are sorted into
    balanced ranges of month and id first, so each task writes few months and a busy month is
    spread over several files. Returns the table path.
    """
    path = table_path(root, name)
    if "month" in df.columns:
        write_table(df.repartitionByRange("month", "id"), path, mode, ["month"])
    else:
        write_table(df, path, mode)
    return path


def write_snapshot(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    snapshot_dir: str,
    replace: bool = False,
    partition_by: list[str] | None = None,
) -> dict[str, DataFrame]:
    """Write each table under ``snapshot_dir/<name>`` and then the commit marker.

    Returns the written tables read back, so later steps start from the
    stored result instead of recomputing the lineage. ``replace`` lets a
    retried stream batch rewrite its own batch-named folder.
    """
    mode = "overwrite" if replace else "errorifexists"
    if replace and is_committed(spark, snapshot_dir):
        # Readers must not take the folder while it is rewritten.
        spark.range(0).selectExpr("'' AS committed_at", "'' AS tables").write.mode("overwrite").json(f"{snapshot_dir}/{COMMIT_MARKER}")

    def write(item):
        name, df = item
        write_table(df, f"{snapshot_dir}/{name}", mode, partition_by)

    with ThreadPoolExecutor(max_workers=MAX_PARALLEL_WRITES) as pool:
        list(pool.map(write, tables.items()))
    marker = spark.range(1).select(
        F.lit(_dt.datetime.now(_dt.timezone.utc).isoformat()).alias("committed_at"),
        F.lit(",".join(sorted(tables))).alias("tables"),
    )
    marker.coalesce(1).write.mode(mode).json(f"{snapshot_dir}/{COMMIT_MARKER}")
    return {name: spark.read.schema(df.schema).parquet(f"{snapshot_dir}/{name}") for name, df in tables.items()}


def is_committed(spark: SparkSession, snapshot_dir: str) -> bool:
    """Whether a snapshot folder carries its commit marker."""
    try:
        return bool(spark.read.schema("committed_at string").json(f"{snapshot_dir}/{COMMIT_MARKER}").take(1))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def export_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as JSON lines, keeping null fields (``"field": null``) in every document."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def quarantine(df: DataFrame, reason, path: str, mode: str = "errorifexists") -> None:
    """Write rejected rows with a ``reason`` column to a quarantine folder."""
    df.withColumn("reason", reason).write.mode(mode).parquet(path)


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write an intermediate result once to the shared checkpoint folder and read it back.

    Cuts the lineage like ``DataFrame.checkpoint()`` but computes the plan
    only once (a reliable checkpoint of an unpersisted plan computes it a
    second time to save it). The folder is new for every call.
    """
    from dukkan.session import checkpoint_dir

    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/materialized/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    out = spark.read.parquet(path)
    _MADE[out] = path
    return out


# Folders that materialize made in this process, by the DataFrame that reads them.
_MADE: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def release(*frames: DataFrame) -> None:
    """Delete the stored rows of results of ``materialize`` that nothing reads any more."""
    for frame in frames:
        path = _MADE.pop(frame, None)
        if path:
            spark = frame.sparkSession
            target = spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def apply_changes(base: DataFrame, changed: DataFrame | None = None, deleted: DataFrame | None = None,
                  key: str = "id") -> DataFrame:
    """A table after a change set: rows of ``changed`` replace or add rows by ``key``, keys in ``deleted`` go.

    Jobs write change sets (changed rows and deleted keys) instead of
    rewriting whole tables; readers fold them in with this function.
    """
    cols = base.columns
    out = base
    if deleted is not None:
        out = out.join(deleted.select(key).distinct(), key, "left_anti")
    if changed is not None:
        out = out.join(changed.select(key), key, "left_anti").select(*cols).unionByName(changed.select(*cols))
    return out.select(*cols)
