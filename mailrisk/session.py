"""Where jobs write their tables.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
        path = tempfile.mkdtemp(prefix="mailrisk-work-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the work folder."""
    return f"{work_dir(spark)}/mailrisk/{job}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, computed once.

    Writing a checkpoint recomputes its input unless that input is kept, so the
    rows are kept (memory, then disk) until written and released afterwards.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint()
    finally:
        kept.unpersist()
