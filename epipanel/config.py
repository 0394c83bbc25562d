"""Where jobs keep the tables they write and the checkpoints they cut lineage with.

Nothing here invents a location: written tables go under ``spark.epipanel.warehouse`` when set,
else under Spark's own ``spark.sql.warehouse.dir``; checkpoints go under the cluster's
``spark.checkpoint.dir``. Both are read from the running session. On a cluster whose session names no
warehouse, tables go under the checkpoint folder too, which all machines share.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.epipanel.warehouse"


def warehouse_root(spark: SparkSession) -> str:
    """Base folder for the tables the jobs write."""
    root = (spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    sc = spark.sparkContext
    checkpoints = spark.conf.get("spark.checkpoint.dir", None)
    # The executors of a "local-cluster[...]" are processes of their own, those of "local[...]" are not.
    in_driver = sc.master.startswith("local") and not (sc.master.startswith("local-cluster") and checkpoints)
    if in_driver or not is_default_warehouse(root, sc._jvm.System.getProperty("user.dir")):
        return root
    # Executors may not see the driver's working directory.
    shared = checkpoints or sc.getCheckpointDir()
    if not shared:
        raise ValueError(f"{root} is on the driver's own disk: set spark.sql.warehouse.dir to a folder all machines share")
    return f"{shared.rstrip('/')}/tables"


def is_default_warehouse(root: str, working_dir: str = "") -> bool:
    """Whether a folder is the one that Spark makes up in the driver's working directory (any, if not given)."""
    return root.startswith(("file:", "/")) and root.endswith(f"{working_dir.rstrip('/')}/spark-warehouse")


def source_tag(source: str) -> str:
    """Short stable tag of an input location, so that jobs run over different inputs keep apart."""
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:10]


def table_location(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Folder of the work table ``name``; tables derived from different inputs get different folders."""
    leaf = name if source is None else f"{name}/{source_tag(source)}"
    return f"{warehouse_root(spark)}/{leaf}"


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session; makes sure ``DataFrame.checkpoint`` can use it.

    Uses ``spark.checkpoint.dir`` (or a folder already given to the SparkContext). Only where the
    session names none does it set one: ``_checkpoints`` under the warehouse root, which a cluster
    keeps on shared storage like the tables themselves.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current is not None:
        return current.rstrip("/")
    fallback = f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(fallback)
    return fallback


def stream_checkpoint(spark: SparkSession, name: str, source: str) -> str:
    """Checkpoint folder of a streaming job, stable across application restarts so that a restart
    resumes where the job stopped: under ``spark.checkpoint.dir``, else under the warehouse root."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured.rstrip("/") if configured else f"{warehouse_root(spark)}/_checkpoints"
    return f"{root}/streams/{name}/{source_tag(source)}"


def share_library(spark: SparkSession) -> None:
    """Lets Python workers import this library from where the driver has it."""
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if home not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, home])
