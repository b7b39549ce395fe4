"""Make this package importable in the Python workers of every executor."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the executors, once per Spark application.

    Workers keep imported modules between tasks, so what a module remembers,
    such as a tokenizer's tables, is built once per worker.
    """
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if os.path.isdir(package):
        top = os.path.dirname(package)
        archive = os.path.join(tempfile.mkdtemp(prefix="docfold-code-"), "docfold_code.zip")
        with zipfile.ZipFile(archive, "w") as code:
            for folder, _, names in os.walk(package):
                for name in names:
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        code.write(path, os.path.relpath(path, top))
        spark.sparkContext.addPyFile(archive)
    _shipped.add(application)
