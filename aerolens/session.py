"""Session settings the models rely on, and the shared work folder of a run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All calendar logic is UTC: dates, hours and weekdays of ingest times."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Outputs that must outlive an executor (landed lake files, published marts,
    stream checkpoints, lineage cuts) go below it.  The folder is read from the
    session, never invented here; configure it when building the session.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        # A local session runs on one machine, where a scratch folder is shared
        # by every task; a cluster must name its shared folder.
        base = tempfile.mkdtemp(prefix="aerolens-")
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: configure a shared folder (HDFS, object store "
            "or a network mount) so runs can write their tables and checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/aerolens/{name}-{uuid.uuid4().hex[:12]}"
