"""Session helpers: the shared work folder and the clock zone."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Claim clocks carry no zone; all rendering and parsing is done in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    On a cluster this must be set to shared storage. Only a local-mode session without
    the setting gets a fresh local folder, which is then also used for checkpoints.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="claimlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_workspace(spark: SparkSession, name: str = "run") -> str:
    """A new, unique folder under the shared folder for one job's tables."""
    root = shared_folder(spark)
    path = f"{root}/claimlake/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
