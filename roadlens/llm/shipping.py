"""Makes this library importable where Spark runs its Python functions."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import roadlens

_shipped: set[str] = set()


def ship_library() -> None:
    """Send the library to the executors of the active session, once per application.

    Functions that run in tasks use modules of this library. Without this, executors would find
    them only if the job was started from the right folder or the library installed everywhere.
    """
    context = SparkSession.active().sparkContext
    if context.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(roadlens.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="roadlens-"), "roadlens")
    context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
    _shipped.add(context.applicationId)
