"""File operations for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

_COMPLETE = "_COMPLETE"
# Spark's readers skip a folder whose name starts with an underscore.
_SUPERSEDED = "_superseded"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent folders if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to record that the folder is fully written."""
    touch(spark, f"{folder}/{_COMPLETE}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a completion marker."""
    fs, marker = _resolve_hadoop_path(spark, f"{folder}/{_COMPLETE}")
    return fs.exists(marker)


def prepare_output_path(spark: SparkSession, path: str) -> str:
    """Archive any existing output to a sibling ``_superseded`` folder and return ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        archive_dir = (
            f"{hadoop_path.getParent().toString()}/{_SUPERSEDED}/{uuid.uuid4().hex}"
        )
        _, archive_path = _resolve_hadoop_path(
            spark, f"{archive_dir}/{hadoop_path.getName()}"
        )
        if not (
            fs.mkdirs(archive_path.getParent()) and fs.rename(hadoop_path, archive_path)
        ):
            raise OSError(f"{path} could not be set aside")
    return path


def remove_at_exit(spark: SparkSession, folder: str) -> None:
    """Register a folder created by this run for deletion when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
