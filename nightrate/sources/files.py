"""Helpers for small-file I/O and directory listings on any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it is not an existing directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.isDirectory(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a new UTF-8 file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    create_file(spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
