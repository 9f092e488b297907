"""File operations via the Hadoop FileSystem API, to support any URI that Spark can read."""

from collections.abc import Sequence
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for ``path``."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI; the catalog would resolve a relative path incorrectly."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes, or 0 for a folder."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else 0


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match the glob ``pattern``."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )
    return sorted("/".join(match.split("/")[-depth:]) for match in matches)


def build_glob_pattern(paths: Sequence[str]) -> str:
    """Build a single glob pattern matching ``paths``, which must share a parent folder."""
    names = ",".join(path.rpartition("/")[2] for path in paths)
    return f"{paths[0].rpartition('/')[0]}/{{{names}}}"


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not exist."""
    fs, source_path = get_hadoop_fs_and_path(spark, source)
    _, target_path = get_hadoop_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or folder unchanged, within or across file systems. The target must not exist."""
    if exists(spark, target):
        raise FileExistsError(target)
    copy_args = (
        *get_hadoop_fs_and_path(spark, source),
        *get_hadoop_fs_and_path(spark, target),
    )
    file_util = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil")
    if not file_util.copy(*copy_args, False, spark._jsc.hadoopConfiguration()):
        raise OSError(f"could not copy {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to ``path``. Intended for small files."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first line of a plain or gzipped text file, or '' if the file is empty."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        gzip_stream_class = _get_java_class(spark, "java.util.zip.GZIPInputStream")
        input_stream = gzip_stream_class(stream) if path.endswith(".gz") else stream
        reader = _get_java_class(spark, "java.io.InputStreamReader")(
            input_stream, "UTF-8"
        )
        line = _get_java_class(spark, "java.io.BufferedReader")(reader).readLine()
    return (line or "").removeprefix("\N{BYTE ORDER MARK}")


def _get_java_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, name)
