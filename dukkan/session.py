"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all timestamp arithmetic, adaptive
# execution for runtime join selection, partition coalescing and skew splits.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}

OUTPUT_ROOT_CONF = "spark.dukkan.outputRoot"


# Settings fixed when a session starts: no web UI server for batch jobs.
STARTUP_CONF = {"spark.ui.enabled": "false"}


def build_session(master: str | None = None, app_name: str = "dukkan", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**STARTUP_CONF, **RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs need on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from the session: the context's checkpoint folder, else the
    ``spark.checkpoint.dir`` setting. Without one there is no folder that all
    executors are known to share, which is an error.
    """
    value = spark.sparkContext.getCheckpointDir()
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError("no shared folder configured: set spark.checkpoint.dir to a location every executor can reach")
    return value.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root of written snapshots: the configured output root, else under the checkpoint folder."""
    value = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if value:
        return value.rstrip("/")
    return checkpoint_dir(spark) + "/dukkan-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; runs never share or overwrite folders."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"
