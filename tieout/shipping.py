"""Distribute this package to executors so that it is importable without being installed there."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tieout.storage import files
from tieout.storage.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = "tieout-sources.zip"
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and distribute them to executors, once per application.

    Skipped when running from an archive, since ``--py-files`` has already distributed the package.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source_file.read_bytes(),
                )
        temp_dir = new_scratch_path(spark, "sources")
        files.make_temporary_folder(spark, temp_dir)
        files.create_file(spark, f"{temp_dir}/{_ARCHIVE_NAME}", buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, f"{temp_dir}/{_ARCHIVE_NAME}"))
