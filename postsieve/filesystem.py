"""File system helpers that use the session's Hadoop configuration to support any path Spark reads.

The delete helpers only remove files and directories created by this process.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Matches the output of Hadoop's `FileStatus.toString()` for a file.
_FILE_STATUS_PATTERN = (
    r"(?s)\{path=(.*); isDirectory=false; length=(\d+);.*? modification_time=(\d+);"
)

# Paths this process created inside `making`, mapped to their fully qualified form.
_owned_paths: dict[str, str] = {}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _as_object_array(spark: SparkSession, array):
    """Copy a Java array to an `Object[]`, which Py4J needs to resolve generic array methods."""
    lang, size = spark._jvm.java.lang, len(array)
    objects = spark.sparkContext._gateway.new_array(lang.Object, size)
    lang.System.arraycopy(array, 0, objects, 0, size)
    return objects


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash a file's path, size and modification time for change detection."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    metadata = f"{status.getLen()} {status.getModificationTime()} {status.getPath().toString()}"
    return hashlib.sha256(metadata.encode()).hexdigest()


def list_files(spark: SparkSession, glob: str) -> DataFrame:
    """List files at or under a glob with their `location`, `size` and mtime (`millis`).

    The DataFrame is built inside the driver JVM, with one Hadoop call per directory level.
    """
    java, (fs, level_glob) = spark._jvm.java, _get_filesystem_and_path(spark, glob)
    to_strings = getattr(
        spark._jvm, "org.apache.commons.lang3.ArrayUtils"
    ).toStringArray
    statuses = java.util.ArrayList()
    while matches := fs.globStatus(level_glob):
        status_strings = to_strings(_as_object_array(spark, matches))
        java.util.Collections.addAll(statuses, _as_object_array(spark, status_strings))
        level_glob = level_glob.suffix("/*")
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    status_df = DataFrame(
        spark._jsparkSession.createDataset(statuses, encoder).toDF(), spark
    )
    location, *numeric_cols = (
        F.regexp_extract("value", _FILE_STATUS_PATTERN, group) for group in (1, 2, 3)
    )
    files_df = status_df.filter(location != "").select(
        location, *(c.try_cast("long") for c in numeric_cols)
    )
    return files_df.toDF("location", "size", "millis")


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """The names directly inside a folder, fetched as one text; none if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    to_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
    join = getattr(spark._jvm, "org.apache.commons.lang3.StringUtils").join
    joined_paths = join(
        _as_object_array(spark, to_paths(fs.listStatus(hadoop_path))), "///"
    )
    return [path.rpartition("/")[2] for path in joined_paths.split("///") if path]


def get_modification_times(
    spark: SparkSession, folder: str, prefix: str
) -> dict[str, float]:
    """Map each file name in `folder` that starts with `prefix` to its mtime in epoch seconds."""
    fs, pattern = _get_filesystem_and_path(spark, f"{literally(f'{folder}/{prefix}')}*")
    statuses = fs.globStatus(pattern) or ()
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in statuses
    }


def literally(path: str) -> str:
    """Escape glob metacharacters so that the path matches only itself."""
    return "".join(
        f"\\{character}" if character in "[]{}*?\\" else character for character in path
    )


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and host, making it independent of the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None for a path on HDFS or an object store."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def atomic_replace(
    spark: SparkSession, staged_path: str, path: str, modified_millis: int
) -> None:
    """Set a staged file's mtime and atomically rename it to `path`, replacing any existing file."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, staged_path
    ), _get_filesystem_and_path(spark, path)
    # Don't move Hadoop's checksum file, or reads would fail after a manual edit.
    fs = _get_raw_filesystem(fs)
    fs.setTimes(source, modified_millis, -1)
    if not fs.rename(source, target):
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
        context = context_class.getFileContext(fs.getUri(), fs.getConf())
        context.rename(source, target, options)


def _get_raw_filesystem(fs):
    is_local = fs.getUri().getScheme() == "file"
    return fs.getRawFileSystem() if is_local else fs


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def copy_folder(spark: SparkSession, folder: str, target_folder: str) -> None:
    """Copy a small directory to a path that does not exist yet."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, folder
    ), _get_filesystem_and_path(spark, target_folder)
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    copy(fs, source, fs, target, False, False, fs.getConf())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def create_mark(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file if it does not exist. Only one concurrent caller gets True."""
    if local_path := mounted_path(spark, path):
        # Hadoop's local file system checks and then creates, which is not atomic.
        file = spark._jvm.java.io.File(local_path)
        file.getParentFile().mkdirs()
        return file.createNewFile()
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.createNewFile(hadoop_path)


def refresh_marker_file(spark: SparkSession, path: str) -> None:
    """Rewrite a marker file owned by this process, which updates its mtime on any file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, _owned_paths[path])
    with closing(_get_raw_filesystem(fs).create(hadoop_path, True)) as stream:
        stream.write(b"\n")


def join_files(spark: SparkSession, parts: Sequence[str], path: str) -> None:
    """Concatenate part files, in order, into a new file in the same directory.

    HDFS relinks the existing blocks. Other file systems stream the bytes through the driver JVM.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    sources = [_get_filesystem_and_path(spark, part)[1] for part in parts]
    if fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat"):
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        source_array = spark.sparkContext._gateway.new_array(path_class, len(sources))
        source_array[:] = sources
        fs.createNewFile(hadoop_path)
        fs.concat(hadoop_path, source_array)
        return
    copy = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
    with closing(fs.create(hadoop_path, False)) as output_stream:
        for source in sources:
            with closing(fs.open(source)) as input_stream:
                copy(input_stream, output_stream, fs.getConf(), False)


@contextmanager
def making(spark: SparkSession, path: str) -> Iterator[None]:
    """Register a path created in the block as safe to delete, unless it already existed."""
    is_new = not exists(spark, path)
    yield
    if is_new:
        _owned_paths[path] = get_qualified_path(spark, path)


def remove_if_made_here(spark: SparkSession, path: str) -> bool:
    """Delete a path if this process created it inside `making`. Return whether it was deleted."""
    if (owned_path := _owned_paths.pop(path, None)) is None:
        return False
    fs, hadoop_path = _get_filesystem_and_path(spark, owned_path)
    fs.delete(hadoop_path, True)
    return True


def make_temporary_folder(
    spark: SparkSession, parent: str, prefix: str
) -> tuple[str, Callable[[], None]]:
    """Create a uniquely named directory that is deleted when the application exits.

    Returns its path and a cleanup function that deletes it early and cannot delete anything else.
    """
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return folder, cleanup
