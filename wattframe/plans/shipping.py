"""Make the package importable in Python workers for grouped pandas functions."""

from __future__ import annotations

import os
import tempfile
import zipfile
from threading import Lock

from pyspark import SparkContext
from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()
_SHIPPING = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package once per SparkContext and add it to every executor's Python path."""
    sc = spark.sparkContext
    # jobs that run side by side must not add the file twice
    with _SHIPPING:
        if sc.applicationId not in _SHIPPED:
            _add_package(sc)
            _SHIPPED.add(sc.applicationId)


def _add_package(sc: SparkContext) -> None:
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = os.path.dirname(pkg_dir)
    name = os.path.basename(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix=f"{name}-pyfiles-"), f"{name}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
