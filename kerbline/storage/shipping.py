"""Distribute this library to the executors, for the few steps that run Python there."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from kerbline.storage import files
from kerbline.storage.scratch import run_folder

_shipped_to: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip this library and add it to the executors' Python path, unless it was already distributed as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _lock:
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{run_folder(spark)}/{package_dir.name}.zip"
        files.publish_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_to.add(sc.applicationId)
