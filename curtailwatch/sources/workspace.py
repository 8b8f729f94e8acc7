"""Where jobs keep the stores and snapshots they create.

Work folders live under the session's checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at shared storage that
every executor can reach.  Only a single-machine session without that
setting gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="curtailwatch-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of ``purpose``."""
    return f"{shared_folder(spark)}/curtailwatch/{purpose}-{uuid.uuid4().hex[:12]}"
