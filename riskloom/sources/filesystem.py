"""File operations missing from the DataFrame API, for any Hadoop file system the session can access."""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, folder)
    if not file_system.exists(jvm_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(jvm_path)
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(jvm_path) or ()
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.getContentSummary(jvm_path).getLength()


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> str:
    """Write a small file, failing if it already exists, and return its full address."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path, False)
    stream.write(content)
    stream.close()
    return qualify_path(spark, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, failing if the target already exists."""
    file_system, destination = hadoop_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(f"{target} already exists.")
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(hadoop_path(spark, source)[1], destination):
        raise OSError(f"Could not move {source} to {target}.")


def write_json_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write a small JSON file that appears whole or not at all, failing if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    create_file(spark, temp_path, json.dumps(record).encode())
    move(spark, temp_path, f"{path}.json")


def read_json_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a record written by `write_json_record`."""
    file_system, jvm_path = hadoop_path(spark, f"{path}.json")
    stream = file_system.open(jvm_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def list_json_records(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the fully written JSON records in a directory, sorted by file name."""
    return [
        name.removesuffix(".json")
        for name in list_names(spark, folder)
        if name.endswith(".json")
    ]
