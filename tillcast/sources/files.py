"""Utilities for reading and writing small files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from contextlib import closing, suppress

from pyspark.sql import SparkSession

_BACKUP_SUFFIX = ".spare"


def get_file_system(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> set[str]:
    """Return the paths under `folder` that match a glob pattern."""
    fs, hadoop_path = get_file_system(
        spark, re.sub(r"[\\*?[\]{}]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    return {status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()}


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def save_json(spark: SparkSession, path: str, data: dict) -> None:
    """Write `data` to a backup file and then to `path`, so a crash cannot corrupt both copies."""
    for file_path in (path + _BACKUP_SUFFIX, path):
        fs, hadoop_path = get_file_system(spark, file_path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(json.dumps(data, indent=2).encode())


def find_json(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON at `path`, falling back to its backup. Return None if neither is valid."""
    for file_path in (path, path + _BACKUP_SUFFIX):
        fs, hadoop_path = get_file_system(spark, file_path)
        if fs.exists(hadoop_path):
            with closing(fs.open(hadoop_path)) as stream, suppress(
                json.JSONDecodeError
            ):
                return json.loads(bytes(stream.readAllBytes()))
    return None


def load_json(spark: SparkSession, path: str) -> dict:
    if (data := find_json(spark, path)) is None:
        raise FileNotFoundError(path)
    return data
