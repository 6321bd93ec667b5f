"""Session helpers: where jobs may write their working tables."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep staging tables, stream checkpoints and lineage cuts below it.  On
    a cluster the setting must name shared storage and is required.  In local
    mode, when it is unset, a fresh folder is made and registered so tests and
    single-machine runs work without configuration.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return str(configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running netusage jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="netusage-")
    sc.setCheckpointDir(folder)
    log.info("spark.checkpoint.dir was unset; using %s for this local session", folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/netusage/{name}-{uuid.uuid4().hex[:12]}"
