"""Distribute this package to executors where it is not installed."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from postsieve import filesystem
from postsieve.scratch import shared_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the package's source files to all current and future executors, once per application.

    Skipped if the package was imported from an archive, since `--py-files` already distributed it.
    """
    package_dir = Path(__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder, _ = filesystem.make_temporary_folder(
        spark, shared_folder(spark), "postsieve-code"
    )
    path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    filesystem.create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.get_qualified_path(spark, path))
    _shipped_contexts.add(spark.sparkContext)
