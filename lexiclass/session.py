"""Session helpers: building a session and locating shared folders.

Jobs that cut lineage or write tables need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; it is read
from the session and never replaced. Only a local session without that setting
gets a private temporary folder, which keeps tests and laptops working.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.lexiclass.outputDir"


def build_session(app_name: str = "lexiclass", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session configured for these jobs (AQE on, UI off, UTC)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Text jobs are CPU-bound per byte: let AQE keep at least one
        # partition per core for small inputs instead of merging them into
        # one 1 MB partition. Large inputs still use the advisory size.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or a folder already set on the context).
    A local session without one gets a fresh temporary folder; a cluster
    session without one is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="lexiclass-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by the jobs.

    ``spark.lexiclass.outputDir`` if set, else a ``lexiclass`` folder beside
    the checkpoint data.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/lexiclass-output"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of one job over one input folder.

    The input path is part of the name so that results of different corpora
    never mix.
    """
    # An address with a scheme is the same wherever the job starts.
    place = source.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", source) else os.path.abspath(source)
    digest = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{digest}"


def fresh_folder(spark: SparkSession, job: str, source: str) -> str:
    """A new, unused folder under ``job_folder`` for one run's outputs."""
    root = job_folder(spark, job, source)
    stamp = hashlib.sha1(os.urandom(16)).hexdigest()[:10]
    return f"{root}/run-{stamp}"
