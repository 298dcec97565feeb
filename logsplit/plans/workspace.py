"""Where jobs write: a fresh folder under the session's checkpoint folder."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs never fall back to a machine-local folder: on a cluster that would
    lose output and progress with the executor that wrote it.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at shared storage before running jobs that write"
        )
    return root


def new_workspace(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    return posixpath.join(checkpoint_root(spark), "logsplit", job, uuid.uuid4().hex)
