"""Session settings and the shared work folder.

All jobs work in UTC: the input times are UTC and stored dates are UTC dates.
State tables, progress records and checkpoints live under the folder named by
``spark.checkpoint.dir``, which on a cluster must be a shared file system.  A
local session without that setting (tests, a laptop) gets a fresh folder of its
own; a cluster session without it is an error, since a machine-local folder
would not survive the loss of an executor or the driver.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

UTC = "UTC"

# Settings the jobs rely on; applied by build_session and checked by use_utc.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Bucketed joins on (match_id, player) reuse buckets made on match_id alone.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # No Python call-site capture on every Column call: it dominates the
    # driver-side cost of building each step's plan in day/year loops.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_local_work_dirs: dict[str, str] = {}


def build_session(app_name: str = "dimweave", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session configured for the jobs (UTC, AQE, dynamic overwrite)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every job assumes."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for state tables and checkpoints.

    Taken from ``spark.checkpoint.dir``.  Only a local session may fall back to
    a folder of its own, which is then also registered as the checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir(base) stores base/<uuid>; keep the stable base.
        return os.path.dirname(current.rstrip("/"))
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a shared folder so that state "
            "tables and checkpoints survive the loss of an executor")
    app = spark.sparkContext.applicationId
    if app not in _local_work_dirs:
        _local_work_dirs[app] = tempfile.mkdtemp(prefix="dimweave-")
        spark.sparkContext.setCheckpointDir(_local_work_dirs[app])
    return _local_work_dirs[app]


def default_target(spark: SparkSession, job: str, *inputs: object) -> str:
    """Stable folder for a job's output, keyed by the job and its inputs.

    Runs over different input folders or parameters never share state, while a
    rerun with the same ones finds its earlier progress and resumes.
    """
    def canonical(value: object) -> object:
        if isinstance(value, str) and os.sep in value and "://" not in value:
            return os.path.abspath(value)
        return value

    digest = hashlib.sha1(repr([canonical(i) for i in inputs]).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/dimweave/{job}/{digest}"
