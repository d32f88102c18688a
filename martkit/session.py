"""Session settings and the shared output folder.

Jobs that write tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), each run in a fresh sub-folder, so that nothing is
ever written over a path that is being read and executors on any node can
reach the files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """All epoch and calendar logic is defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that write tables"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/martkit/{job}/{uuid.uuid4().hex}"


def table_path(base_dir: str, name: str) -> str:
    """Path of one input table (``<base_dir>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
