"""Folder listings, empty marker files and removal, through Hadoop's file system API.

Paths may name any store that Spark reads, so nothing here assumes local files.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what a folder holds, sorted; none if it doesn't exist."""
    files, located = _located(spark, folder)
    return sorted(status.getPath().getName() for status in files.listStatus(located)) if files.exists(located) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, which stores do in one step."""
    files, located = _located(spark, path)
    files.create(located).close()


def remove(spark: SparkSession, path: str) -> None:
    files, located = _located(spark, path)
    files.delete(located, True)


def content_state(spark: SparkSession, path: str) -> str:
    """A text that changes when files are added to, removed from or rewritten in a file or folder.

    It holds names, sizes and modification times, and for local files the time of their last
    change of any kind, which can't be set back. No content is read.
    """
    files, located = _located(spark, path)
    if not files.exists(located):
        return "missing"
    statuses = files.listStatus(located)
    # One call describes all files, however many; times of reading would make a folder look new.
    state = re.sub(r"access_time=\d+", "", spark._jvm.scala.runtime.ScalaRunTime.stringOf(statuses))
    if "isDirectory=true" in state:
        state += "".join(content_state(spark, status.getPath().toString()) for status in statuses if status.isDirectory())
    resolved = files.resolvePath(located).toUri()
    if resolved.getScheme() == "file" and os.path.exists(resolved.getPath()):
        local = resolved.getPath()
        inside = os.scandir(local) if os.path.isdir(local) else []
        state += str(sorted((entry.name, entry.stat().st_ctime_ns) for entry in inside)) + str(os.stat(local).st_ctime_ns)
    return state
