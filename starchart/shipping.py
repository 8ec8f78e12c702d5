"""Distribute this package to the Python workers of a cluster where it is not installed."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from starchart.files import HadoopFileSystem
from starchart.scratch import shared_scratch_folder

_PACKAGE = Path(__file__).parent
_shipped_contexts = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and ship it to executors once per application, like ``--py-files``.

    The archive stays in the shared folder so that executors started later can also fetch it. Does
    nothing if the package was imported from an archive, as it has then already been shipped.
    """
    sc = spark.sparkContext
    with _lock:
        if sc in _shipped_contexts or not _PACKAGE.is_dir():
            return
        zip_path = f"{shared_scratch_folder(spark)}/{_PACKAGE.name}.zip"
        fs = HadoopFileSystem(spark, zip_path)
        if not fs.exists(zip_path):
            fs.write_bytes(zip_path, _zip_modules())
        sc.addPyFile(fs.uri(zip_path))
        _shipped_contexts.add(sc)


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
            )
    return buffer.getvalue()
