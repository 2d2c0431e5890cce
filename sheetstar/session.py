"""Spark session helpers and the shared folders a run writes to."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

LAKE_CONF = "spark.sheetstar.lake.dir"


def local_session(cores: int = 8, app: str = "sheetstar", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured as the jobs expect (for tests and trials).

    On a cluster, build the session with the cluster's own settings; the jobs
    only rely on adaptive execution being on and the session time zone.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset on a local master, a fresh folder is created and set,
    since a local run has only one machine; on a cluster an unset folder is an
    error, as no machine-local folder is visible to every executor.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="sheetstar-checkpoint-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def lake_root(spark: SparkSession, source_dir: str) -> str:
    """Folder that receives the layer tables built from ``source_dir``.

    ``spark.sheetstar.lake.dir`` names it; otherwise it is a folder under the
    shared checkpoint folder, fixed per source folder, so that readers find the
    tables of the last finished run.
    """
    configured = spark.conf.get(LAKE_CONF, None)
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    if configured:
        return f"{configured.rstrip('/')}/{tag}"
    return f"{checkpoint_root(spark)}/sheetstar-lake/{tag}"
