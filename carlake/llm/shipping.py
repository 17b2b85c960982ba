"""Make this package importable in the Python workers of the executors."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import carlake


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the executors, once per application.

    Functions that run there refer to this package by name, and on a cluster
    it may be installed on the driver alone.
    """
    sc = spark.sparkContext
    name = f"{carlake.__name__}-{sc.applicationId}"
    if any(name in f for f in sc._python_includes):
        return
    folder = Path(carlake.__file__).resolve().parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{name}", "zip", folder.parent, folder.name)
    sc.addPyFile(archive)
