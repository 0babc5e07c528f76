"""Session helpers."""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers (once per application).

    Jobs that run Python on executors (grouped pandas state functions) need
    the package there.  A deployment that installs it on every node does not
    need this; otherwise the package is zipped under the shared root and
    added with `addPyFile`, which distributes it to every executor.
    """
    from martflow.sources.tables import fresh_dir

    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = fresh_dir(spark, "package")
    if not target.startswith("file:") and not os.path.isdir(target):
        # Non-local shared storage: build the archive next to the driver instead.
        target = os.path.join(os.getcwd(), ".martflow-package")
        os.makedirs(target, exist_ok=True)
    archive = os.path.join(target.removeprefix("file:"), "martflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)
