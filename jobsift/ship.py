"""Sending the library's code to the executors' Python workers."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import jobsift

_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Add this package to the session's Python files, once per application.

    Functions that run in Python workers are found there by name, so the package
    must be importable on every executor, also where nobody installed it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(jobsift.__file__).parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='code-')}/{package.name}", "zip",
                                  package.parent, package.name)
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
