"""Session settings and the shared work area.

Jobs that store tables (the warehouse, the partitioned facts, the streams and
their checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster; a
local session without the setting gets a fresh local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
SPARKS_SPLIT_SIZE = "134217728b"


def configure(spark: SparkSession) -> SparkSession:
    """Session settings that the jobs' results and plans rely on.

    Times in the feeds are zone-less wall clock, so the zone is UTC. A JSON
    object may name a field twice; the last value counts. A join may split a hot
    id even if what follows then has to shuffle again.

    Files of readings unpack to some fifteen times their size, so a task takes
    16 MB of them where no other size than Spark's own is set.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    if spark.conf.get(SPLIT_SIZE) == SPARKS_SPLIT_SIZE:
        spark.conf.set(SPLIT_SIZE, "16m")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up locally when unset."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "stored tables and checkpoints survive the loss of an executor")
    root = tempfile.mkdtemp(prefix="assetpulse-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
