"""Payment-event processing as a Structured Streaming job.

The gateway log is read as a file stream in arrival order (one file per
micro-batch). Each micro-batch runs the same steps as the batch job
(``dukkan.plans.payment_batch``) against the current shop state and writes
its changes as a snapshot named by its batch id, committed last.

A micro-batch reads only what its events touch. The first one reads the stored
tables as they are. Before the second, the tables are copied once into parts
by payment, order or key, each of a bounded number of rows, and from then on a
micro-batch reads the parts of its own payments, orders and keys, the rows that
the shop has stored since the copy, and the changes of earlier micro-batches in
the same parts. Free licence keys are numbered per product when they are
copied; since keys are given in that order, the number given so far says where
the next ones are.

The stored tables may grow while the stream runs (new rows have higher ids);
rows that other jobs change in place are not looked at again.

A payment applied (or set aside) in an earlier batch is not applied again,
so a replayed or late event changes nothing, and no event is dropped for
being late. Signatures are checked first, so forged events are quarantined
whatever payment they name. An order moves with its first applied payment.
A retried batch takes its state from the batches before it only and overwrites
its own folder, so a retry is harmless. The stream checkpoint records which
batches are done, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from functools import reduce
from types import SimpleNamespace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dukkan.functions.ranking import sequence_by
from dukkan.functions.schemas import SCHEMAS
from dukkan.plans.payment_batch import Handled, apply_checked
from dukkan.sources import sinks
from dukkan.sources.events import checked_events, split_checked
from dukkan.sources.tables import Tables

# The column by which a micro-batch looks up rows of each table.
_KEYS = {"payments": "provider_payment_id", "shop_orders": "id", "order_items": "order_id", "license_keys": "id"}

# The outputs of a micro-batch that hold changed or added rows of each table.
_CHANGES = {
    "payments": ("payments_updated", "payments_added"),
    "shop_orders": ("orders_updated",),
    "order_items": ("items_linked",),
    "license_keys": ("keys_sold",),
}

# The outputs of a micro-batch that name what needs no second look, with the column that does.
_SETTLED = {
    "payment_id": (("report", "provider_payment_id"), ("set_aside_events", "payment_id")),
    "event_id": (("quarantined_events", "event_id"),),
}

# The outputs with rows that get new ids.
_ADDED = {"payments": "payments_added", "email_logs": "licence_mails"}

COMPACT_EVERY = 20
ROWS_PER_PART = 1_000_000
FREE_KEYS_PER_BLOCK = 10_000


def _committed(spark: SparkSession, batches_dir: str, kind: str, before: int) -> list[int]:
    """Ids of committed ``kind`` folders (``batch`` or ``compact``) below ``before``."""
    try:
        markers = spark.read.json(f"{batches_dir}/{kind}=*/{sinks.COMMIT_MARKER}").select(
            F.input_file_name().alias("f")
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    ids = markers.select(F.regexp_extract("f", kind + r"=(\d+)/", 1).cast("int").alias("b")).distinct()
    return sorted(r.b for r in ids.filter(F.col("b") < before).collect())


def _highest_id(rows: DataFrame) -> int:
    return int(rows.agg(F.max("id")).first()[0] or 0)


def copy_tables(spark: SparkSession, base: Tables, path: str, rows_per_part: int = ROWS_PER_PART) -> None:
    """Copy the stored tables into parts by the column that micro-batches look rows up by.

    ``limits`` keeps the number of parts and the highest id copied of each table.
    """
    highest = {name: _highest_id(base.read(name)) for name in (*_KEYS, "email_logs")}
    tables = {name: base.read(name).filter(F.col("id") <= highest[name]) for name in _KEYS}
    parts = max(1, -(-max(rows.count() for rows in tables.values()) // rows_per_part))
    free = sequence_by(
        tables["license_keys"].filter(F.col("status") == "available").select("id", "product_id"),
        [F.col("id").asc()], partition_by=["product_id"],
    )
    block = F.struct("product_id", F.floor(F.col("position") / FREE_KEYS_PER_BLOCK))
    copies = {name: rows.withColumn("part", _part(F.col(_KEYS[name]), parts)) for name, rows in tables.items()}
    copies["free_keys"] = free.withColumn("part", _part(block, parts))
    outputs = {name: rows.repartition("part") for name, rows in copies.items()}
    outputs["limits"] = spark.range(1).select(
        F.lit(parts).alias("parts"), *[F.lit(n).cast("long").alias(name) for name, n in highest.items()],
        F.lit(0).alias("part"),
    )
    sinks.write_snapshot(spark, outputs, path, replace=True, partition_by=["part"])


def _part(key: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


class StreamState:
    """The shop as the committed batches below ``before`` have left it, looked up by key.

    Changes come from the latest compaction below the batch (all changes up
    to it) plus the batch folders after it, so few folders are read per batch.
    """

    def __init__(self, spark: SparkSession, base: Tables, batches_dir: str, before: int, compacted_before: int | None = None):
        self.spark = spark
        self.base = base
        self.copy = f"{batches_dir}/copy"
        self.limits = spark.read.parquet(f"{self.copy}/limits").first()
        compacts = _committed(spark, batches_dir, "compact", before if compacted_before is None else compacted_before)
        self.compact = f"{batches_dir}/compact={compacts[-1]}" if compacts else None
        # Every batch is committed before the next one starts, so their ids have no gaps.
        first = compacts[-1] + 1 if compacts else 0
        self.dirs = [f"{batches_dir}/batch={b}" for b in range(first, before)]

    def _recent(self, output: str) -> list[DataFrame]:
        """One output of the batches after the compaction."""
        return [self.spark.read.parquet(*[f"{d}/{output}" for d in self.dirs])] if self.dirs else []

    def _parts(self, folder: str, key: Column, keys: DataFrame | None) -> DataFrame:
        """Rows of a folder in parts; with ``keys``, only the parts that can hold them."""
        rows = self.spark.read.parquet(folder)
        if keys is not None:
            # At most one number per part comes to the driver.
            touched = [r[0] for r in keys.select(_part(key, self.limits["parts"])).distinct().collect()]
            rows = rows.filter(F.col("part").isin(touched))
        return rows.drop("part")

    def stored(self, name: str, keys: DataFrame) -> DataFrame:
        """Rows with the given keys as the shop has stored them, without this stream's changes."""
        key = _KEYS[name]
        copied = self._parts(f"{self.copy}/{name}", F.col(key), keys)
        later = self.base.read(name).filter(F.col("id") > self.limits[name])
        return copied.unionByName(later.select(*copied.columns)).join(keys, key, "left_semi")

    def changes(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Latest changed row per id, with the batch that wrote it; with ``keys``, of those keys only."""
        key = _KEYS[name]
        columns = [*SCHEMAS[name].fieldNames(), "_batch"]
        written = F.regexp_extract(F.input_file_name(), r"batch=(\d+)/", 1).cast("int")
        frames = [rows.withColumn("_batch", written) for output in _CHANGES[name] for rows in self._recent(output)]
        if self.compact:
            frames.append(self._parts(f"{self.compact}/{name}", F.col(key), keys))
        changed = reduce(DataFrame.unionByName, [f.select(*columns) for f in frames])
        if keys is not None:
            changed = changed.join(keys, key, "left_semi")
        return changed.groupBy("id").agg(F.max_by(F.struct(*columns), "_batch").alias("row")).select("row.*")

    def current(self, name: str, keys: DataFrame) -> DataFrame:
        """Rows with the given keys after the changes of earlier batches, written once."""
        rows = sinks.apply_changes(self.stored(name, keys), changed=self.changes(name, keys))
        return sinks.materialize(rows.select(*SCHEMAS[name].fieldNames()), f"touched_{name}")

    def settled(self, key: str, keys: DataFrame | None = None) -> DataFrame:
        """Payments (``payment_id``) or bad events (``event_id``) that earlier batches have dealt with."""
        frames = [rows.select(F.col(column).alias(key)) for output, column in _SETTLED[key] for rows in self._recent(output)]
        if self.compact:
            frames.append(self._parts(f"{self.compact}/settled_{key}", F.col(key), keys))
        return reduce(DataFrame.unionByName, frames).distinct()

    def keys_given(self) -> DataFrame:
        """Number of copied keys given to lines so far, per product."""
        copied = F.col("id") <= self.limits["license_keys"]
        frames = [rows.filter(copied).groupBy("product_id").agg(F.count("id").alias("given")) for rows in self._recent("keys_sold")]
        if self.compact:
            frames.append(self.spark.read.parquet(f"{self.compact}/keys_given").drop("part"))
        return reduce(DataFrame.unionByName, frames).groupBy("product_id").agg(F.sum("given").alias("given"))

    def next_keys(self, items: DataFrame) -> DataFrame:
        """Ids of the keys that can come next for the waiting lines among ``items``."""
        waiting = items.filter((F.col("license_sent") == F.lit(False)) & F.col("license_key_id").isNull())
        wanted = waiting.groupBy("product_id").agg(F.count("id").alias("wanted")).join(self.keys_given(), "product_id", "left")
        wanted = sinks.materialize(wanted.fillna(0, ["given"]), "wanted_keys")
        first, last = F.col("given") + 1, F.col("given") + F.col("wanted")
        blocks = wanted.select("product_id", F.explode(F.sequence(
            F.floor(first / FREE_KEYS_PER_BLOCK), F.floor(last / FREE_KEYS_PER_BLOCK))).alias("block"))
        free = self._parts(f"{self.copy}/free_keys", F.struct("product_id", "block"), blocks)
        copied = free.join(wanted, "product_id").filter(F.col("position").between(first, last))
        later = self.base.license_keys.filter((F.col("id") > self.limits["license_keys"]) & (F.col("status") == "available"))
        return copied.select("id").unionByName(later.join(wanted, "product_id", "left_semi").select("id"))

    def highest_id(self, name: str, output: str) -> int:
        """The highest id of a table, stored by the shop or given by an earlier batch."""
        frames = [self.base.read(name).filter(F.col("id") > self.limits[name]), *self._recent(output)]
        if self.compact:
            frames.append(self.spark.read.parquet(f"{self.compact}/highest_{name}"))
        return max(self.limits[name], _highest_id(reduce(DataFrame.unionByName, [f.select("id") for f in frames])))

    def touched_by(self, checked: DataFrame) -> tuple[SimpleNamespace, Handled]:
        """The rows that the checked events can change or need, and what earlier batches settled about them."""
        good, bad = split_checked(checked)
        paid = good.select(F.col("payment_id").alias("provider_payment_id")).filter("provider_payment_id IS NOT NULL").distinct()
        payments = self.current("payments", paid)
        orders = sinks.materialize(
            good.select("order_id").unionByName(payments.select("order_id")).filter("order_id IS NOT NULL").distinct(),
            "touched_order_ids",
        )
        order_ids = orders.select(F.col("order_id").alias("id"))
        items = self.current("order_items", orders)
        linked = items.filter("license_key_id IS NOT NULL").select(F.col("license_key_id").alias("id"))
        keys = sinks.materialize(self.next_keys(items).unionByName(linked).distinct(), "touched_key_ids")
        state = SimpleNamespace(payments=payments, shop_orders=self.current("shop_orders", order_ids), order_items=items,
                                license_keys=self.current("license_keys", keys))
        handled = Handled(
            payments=self.settled("payment_id", paid.select(F.col("provider_payment_id").alias("payment_id"))),
            orders=self.changes("shop_orders", order_ids).select(F.col("id").alias("order_id")),
            quarantined=self.settled("event_id", bad.select("event_id")),
            stored_orders=self.stored("shop_orders", order_ids),
        )
        return state, handled


def compact_changes(spark: SparkSession, base: Tables, batches_dir: str, through: int) -> None:
    """Fold the changes of every committed batch up to ``through`` into ``compact=<through>``, in the copy's parts."""
    # A retried batch must not read the compaction that it is about to replace.
    state = StreamState(spark, base, batches_dir, through + 1, compacted_before=through)
    parts = state.limits["parts"]
    outputs = {name: state.changes(name).withColumn("part", _part(F.col(key), parts)) for name, key in _KEYS.items()}
    outputs |= {f"settled_{key}": state.settled(key).withColumn("part", _part(F.col(key), parts)) for key in _SETTLED}
    outputs = {name: rows.repartition("part") for name, rows in outputs.items()}
    outputs["keys_given"] = state.keys_given().withColumn("part", F.lit(0))
    for name, output in _ADDED.items():
        highest = state.highest_id(name, output)
        outputs[f"highest_{name}"] = spark.range(1).select(F.lit(highest).cast("long").alias("id"), F.lit(0).alias("part"))
    sinks.write_snapshot(spark, outputs, f"{batches_dir}/compact={through}", replace=True, partition_by=["part"])


def process_batch(spark: SparkSession, base: Tables, batches_dir: str, events: DataFrame, batch_id: int,
                  secret: str | None, compact_every: int = COMPACT_EVERY,
                  rows_per_part: int = ROWS_PER_PART) -> None:
    """Apply one micro-batch of raw events and commit its snapshot under ``batch=<batch_id>``.

    Every ``compact_every`` batches the changes so far are folded into one
    compaction folder, which later batches read instead of all earlier batches.
    """
    checked = sinks.materialize(checked_events(events, secret), "checked_events")
    if batch_id == 0:
        ids = {name: _highest_id(base.read(name)) for name in _ADDED}
        outputs = apply_checked(base, checked, ids)
    else:
        if not sinks.is_committed(spark, f"{batches_dir}/copy"):
            copy_tables(spark, base, f"{batches_dir}/copy", rows_per_part)
        state = StreamState(spark, base, batches_dir, batch_id)
        ids = {name: state.highest_id(name, output) for name, output in _ADDED.items()}
        touched, handled = state.touched_by(checked)
        outputs = apply_checked(touched, checked, ids, handled)
    sinks.write_snapshot(spark, outputs, f"{batches_dir}/batch={batch_id}", replace=True)
    if compact_every and batch_id and (batch_id + 1) % compact_every == 0:
        compact_changes(spark, base, batches_dir, batch_id)


def start_payment_stream(
    spark: SparkSession,
    source_dir: str,
    tables_root: str,
    work_dir: str,
    secret: str | None,
    file_pattern: str = "*.parquet",
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
    files_per_batch: int | None = 1,
    rows_per_part: int = ROWS_PER_PART,
):
    """Start the stream over event files in ``source_dir``; state and outputs live under ``work_dir``.

    Files must land in arrival order (each file's events arrive after the
    previous file's); each micro-batch takes ``files_per_batch`` files, or
    every available file when None (for a stored table whose part files are
    not in arrival order). Calling again with the same ``work_dir`` resumes
    after the last committed batch. ``rows_per_part`` is about the number of rows
    that are read to look up one payment, order or key. Webhooks must be signed with
    ``secret``; without one, every event is taken as valid.
    """
    batches_dir = f"{work_dir}/batches"
    reader = spark.readStream.schema(SCHEMAS["payment_events"]).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, Tables(spark, tables_root), batches_dir, batch, batch_id, secret, compact_every, rows_per_part)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_stream_report(spark: SparkSession, work_dir: str) -> DataFrame:
    """Applied payments of every committed batch (each payment is applied in exactly one batch)."""
    ids = _committed(spark, f"{work_dir}/batches", "batch", before=2**31 - 1)
    if not ids:
        return spark.createDataFrame([], "provider_payment_id string, order_id bigint, previous_order_status string, "
                                         "payment_method string, amount_mismatch boolean, keys_allocated bigint, "
                                         "lines_unallocated bigint")
    return spark.read.parquet(*[f"{work_dir}/batches/batch={b}/report" for b in ids])
