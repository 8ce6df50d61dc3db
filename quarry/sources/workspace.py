"""Where jobs keep intermediate tables and default outputs.

Jobs that cut lineage or stage data write real tables into the shared folder
the cluster names in ``spark.checkpoint.dir``; no machine-local temporary
folder is ever used, because executors on other hosts must see the files and
a lost executor must not lose them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared work folder.

    ``spark.checkpoint.dir`` when set, else the checkpoint folder of the
    context.  A local session without either uses its SQL warehouse folder; a
    cluster must name a folder that all its hosts see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all hosts share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """A stable folder for job ``name``'s default output; reruns replace what is there."""
    return f"{shared_root(spark)}/quarry/outputs/{name}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder, unique to this call, for intermediate tables of job ``name``."""
    return f"{shared_root(spark)}/quarry/scratch/{name}/{uuid.uuid4().hex}"
