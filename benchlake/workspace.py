"""Where jobs keep the tables they write.

Jobs that materialize tables (a run fact, a quarantine, a loaded warehouse, a
checkpoint that cuts lineage) write below the shared folder that the cluster
names in ``spark.checkpoint.dir``.  On a cluster that folder is on shared
storage, so any executor can read what another wrote, and a lost executor never
takes a table with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job tables"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root.

    Each call returns a new path, so a run never overwrites what an earlier run
    wrote and never needs to delete anything it did not make itself.
    """
    return f"{checkpoint_root(spark)}/benchlake/{job}/{uuid.uuid4().hex}"
