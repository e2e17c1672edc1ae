"""Where jobs write: a shared folder named by the session.

Jobs that persist tables (loads, versions, snapshots, exports) write below the
folder the cluster names in ``spark.checkpoint.dir``; the same folder holds
checkpoints that cut long lineages. Each run takes a fresh sub-folder, so a job
never overwrites a path it might be reading and never deletes what it did not make.
"""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def workspace(spark: SparkSession) -> str:
    """The shared folder for written tables, from the session's checkpoint setting."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
    if not folder and re.match(r"local(\[|$)", spark.sparkContext.master):
        # One machine: any folder is shared by all that run here.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlens-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return folder.rstrip("/")


def run_id(now: _dt.datetime | None = None) -> str:
    """A sortable, unique run identifier: UTC time stamp plus a random suffix."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` inside the workspace."""
    return f"{workspace(spark)}/reviewlens/{job}/{run_id()}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss).

    The frame is cached while the checkpoint is written, so it is computed once."""
    workspace(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
