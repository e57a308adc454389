"""Where jobs keep what they write: a fresh folder under the cluster's shared checkpoint folder.

The shared folder is the ``spark.checkpoint.dir`` setting of the session.  Jobs
never fall back to a machine-local temporary folder; a session without the
setting must get one from its caller.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or else the one set on the Spark context."""
    folder = spark.conf.get(SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(f"set {SETTING} to a folder every executor can reach")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    return f"{shared_folder(spark)}/channelyst/{job}/{uuid.uuid4().hex}"
