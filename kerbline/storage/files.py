"""Hadoop file system operations that Spark's reader and writer do not provide.

Only paths this process owns, through :func:`reserve_folder` or :func:`publish_bytes`, can be deleted. Only owned paths
and marked output of an earlier run can be moved. This prevents data loss from a mistyped argument.
"""

import threading
import uuid

from pyspark.sql import SparkSession

OUTPUT_MARKER = "_KERBLINE"

_made_here: set[str] = set()
_publish_lock = threading.Lock()


def _jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match a glob."""
    fs, hadoop_path = _resolve_path(spark, f"{literal_pattern(folder)}/{pattern}")
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Join the paths in the JVM: fetching them individually costs several Py4J calls each.
    paths = _jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    depth = pattern.count("/") + 1
    return sorted("/".join(path.split("/")[-depth:]) for path in listing.split("\n"))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    return publish_bytes(spark, path, text.encode())


def publish_bytes(spark: SparkSession, path: str, content: bytes) -> bool:
    """Create a small file atomically. Return False and change nothing if the path already exists.

    Cross-process safety relies on the file system rejecting a rename onto an existing file, as HDFS does.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    _, temp_path = _resolve_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    with _publish_lock:
        published = not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)
    if published:
        _made_here.add(path)
    else:
        fs.delete(temp_path, False)
    return published


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def reserve_folder(parent: str, prefix: str) -> str:
    """Reserve a unique folder path under ``parent``. This process owns anything written there."""
    path = f"{parent}/{prefix}{uuid.uuid4().hex}"
    _made_here.add(path)
    return path


def is_owned(path: str) -> bool:
    """Return whether this process owns the path or one of its ancestors."""
    parts = path.split("/")
    return ".." not in parts and any(
        "/".join(parts[:end]) in _made_here for end in range(len(parts), 0, -1)
    )


def _resolve_owned_path(spark: SparkSession, path: str):
    if not is_owned(path):
        raise PermissionError(f"{path} was not made by this run")
    return _resolve_path(spark, path)


def remove_owned(spark: SparkSession, path: str) -> None:
    """Delete a file or folder recursively. Raise ``PermissionError`` unless this process owns it."""
    fs, hadoop_path = _resolve_owned_path(spark, path)
    fs.delete(hadoop_path, True)
    _made_here.discard(path)


def remove_owned_at_exit(spark: SparkSession, path: str) -> None:
    """Like :func:`remove_owned`, but deferred until the application exits."""
    fs, hadoop_path = _resolve_owned_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def move_owned(spark: SparkSession, path: str, destination: str) -> None:
    """Rename a completed folder, so that a stream watching the destination sees all its files at once."""
    _rename(*_resolve_owned_path(spark, path), _resolve_path(spark, destination)[1])


def is_replaceable(spark: SparkSession, path: str) -> bool:
    """Return whether the path is missing, an empty folder, or a folder with this library's output marker."""
    return not is_file(spark, path) and (
        exists(spark, f"{path}/{OUTPUT_MARKER}") or not find(spark, path, "*")
    )


def archive_folder(spark: SparkSession, path: str, shelf: str) -> None:
    """Move a replaceable folder to a unique name in the archive folder ``shelf``. Cleanup is left to the user."""
    if not is_replaceable(spark, path):
        raise PermissionError(f"{path} is not the output of an earlier run")
    make_folder(spark, shelf)
    _rename(
        *_resolve_path(spark, path),
        _resolve_path(spark, f"{shelf}/{path.rpartition('/')[2]}-{uuid.uuid4().hex}")[
            1
        ],
    )


def _rename(fs, source, destination) -> None:
    if not fs.rename(source, destination):
        raise OSError(f"could not move {source} to {destination}")
