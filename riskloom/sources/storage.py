"""Small-file I/O and file listing on any Hadoop-compatible file system available to the session."""

from __future__ import annotations

import json
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

_OUTPUT_MARKER_GLOB = "{_SUCCESS,_temporary,part-00000*,metadata}"


class FileInfo(NamedTuple):
    """A file's full path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[FileInfo]:
    """List the files and directories that match a Hadoop glob pattern, sorted by path."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return sorted(
        FileInfo(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in file_system.globStatus(hadoop_path) or []
    )


def check_overwritable(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it is missing, empty or holds previous (possibly partial) output; otherwise raise.

    Spark's overwrite mode deletes everything at the target, so this guards against mistyped paths.
    """
    file_system, hadoop_path = _resolve(spark, path)
    if (
        file_system.exists(hadoop_path)
        and file_system.listStatusIterator(hadoop_path).hasNext()
    ):
        if not file_system.globStatus(
            _resolve(spark, f"{path}/{_OUTPUT_MARKER_GLOB}")[1]
        ):
            raise FileExistsError(
                f"{path} holds something other than an earlier output; choose another location."
            )
    return path


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file or directory to a path that does not exist yet."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy_args = (*_resolve(spark, source), *_resolve(spark, target))
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(*copy_args, False, False, hadoop_conf)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"There is no file at {path}.")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, content: Any, indent: int | None = 2
) -> None:
    """Create or overwrite a small JSON file."""
    write_text(
        spark,
        path,
        json.dumps(content, indent=indent, ensure_ascii=False, default=str) + "\n",
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))
