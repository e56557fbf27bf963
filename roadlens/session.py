"""Where jobs keep their durable intermediate state.

Streaming checkpoints, saved models and lineage-cutting tables live under the shared folder the
cluster names in ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``). On a cluster
without that setting the jobs refuse to run rather than fall back to a machine-local folder,
which would not survive a lost executor; only a local-mode session, which runs on one machine,
gets a folder of its own when none is set.
"""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if the session names none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if re.match(r"local(\[|$)", spark.sparkContext.master):
        # Local mode runs on one machine, so a folder of its own is reachable by every task.
        local = tempfile.mkdtemp(prefix="roadlens-checkpoints-")
        spark.sparkContext.setCheckpointDir(local)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared checkpoint folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a directory every executor can reach."
    )


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/roadlens/{job}/{uuid.uuid4().hex}"


def ship_library() -> None:
    """Send the library to the executors of the active session, once per application.

    Functions that run in Python tasks use modules of this library. Without this, executors would find them
    only if the job was started from the right folder or the library installed everywhere.
    """
    context = SparkSession.active().sparkContext
    if context.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="roadlens-"), "roadlens")
    context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
    _shipped.add(context.applicationId)
