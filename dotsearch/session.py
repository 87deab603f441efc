"""Making the package importable in Spark's Python workers.

Jobs that run numpy or pandas inside tasks pickle functions of this package;
the workers must be able to import it.  On a cluster ship it with
``spark-submit --py-files``; ``ship_package`` does the same from a running
session by zipping the installed package once and adding it with
``SparkContext.addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the session's Python path on every executor (once)."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix="dotsearch-pyfiles-")
    archive = os.path.join(out_dir, "dotsearch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in os.walk(pkg_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
