"""File utilities for any Hadoop-compatible file system available to Spark."""

import uuid

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def fingerprint(spark: SparkSession, pattern: str) -> list[str]:
    """Return the path, size and modification time of each glob match, to detect input changes."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    matches = [(s.getPath().toString(), s) for s in fs.globStatus(hadoop_path) or ()]
    return [
        f"{path}:{size_in_bytes(spark, path)}:{s.getModificationTime()}"
        for path, s in matches
    ]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new text file atomically by writing a temporary file and renaming it."""
    fs, temp_path = get_filesystem_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _, final_path = get_filesystem_and_path(spark, path)
    if fs.exists(final_path) or not fs.rename(temp_path, final_path):
        raise FileExistsError(f"{path} was written by another job")


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move Parquet files from ``source`` to ``target`` one at a time, so a retry can resume."""
    fs, target_dir = get_filesystem_and_path(spark, target)
    fs.mkdirs(target_dir)
    for name in glob_names(spark, f"{source}/*.parquet"):
        (_, src_path), (_, dst_path) = get_filesystem_and_path(
            spark, f"{source}/{name}"
        ), get_filesystem_and_path(spark, f"{target}/{name}")
        if not fs.exists(dst_path) and not fs.rename(src_path, dst_path):
            raise OSError(f"{source}/{name} could not be moved to {target}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    (fs, src_path), (_, dst_path) = get_filesystem_and_path(
        spark, source
    ), get_filesystem_and_path(spark, target)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"{source} could not be renamed to {target}")
