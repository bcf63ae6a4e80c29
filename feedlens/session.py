"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession

# Version of the layout of stored job outputs; bumped whenever a stored format changes, so
# outputs written in an older layout are never read by newer code.
LAYOUT_VERSION = "v4"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "feedlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with UTC time, adaptive execution and dynamic partition overwrite."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). In local mode, and only
    when it is unset, a fresh local folder is taken and registered for ``checkpoint()``.
    """
    location = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if location:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(location)
        return location.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    location = tempfile.mkdtemp(prefix="feedlens-")
    spark.conf.set("spark.checkpoint.dir", location)
    spark.sparkContext.setCheckpointDir(location)
    return location


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job's tables under the shared folder.

    ``run=None`` gives the job's stable location (tables that persist across runs); any other value
    names a separate location, e.g. a fresh ``uuid`` for a run that must start empty.
    """
    base = f"{shared_dir(spark)}/feedlens/{LAYOUT_VERSION}/{job}"
    return base if run is None else f"{base}/{run}"


def fresh_run_id() -> str:
    return uuid.uuid4().hex[:12]


def materialize(df):
    """Checkpoint ``df`` into the shared folder, computing it once.

    A reliable checkpoint writes the data in a second pass over the plan; persisting first lets
    that pass read the computed blocks instead of running the plan again. The result's lineage
    starts at the checkpoint files, so a lost executor never re-runs the work before it."""
    shared_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
