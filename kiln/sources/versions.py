"""Outputs that each run replaces without deleting anything.

Every run writes a new folder below the output's path and then names it the current version, by an empty file whose name
holds a rising number and the folder.  Readers see the version before or the one after, never a part of either, and one
who reads the former version can finish.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

POINTERS = "_versions"


def _listed(spark: SparkSession, path: str) -> tuple[object, list[str]]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{POINTERS}")
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = system.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, "*"))
    return system, sorted(f.getPath().getName() for f in found or [])


def replace_output(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Run ``write(folder)`` with a new folder below ``path`` and make it the current version; returns the folder.

    If ``write`` fails, the former version stays current.  Of two runs at once, one of the two stays.
    """
    name = f"v-{uuid.uuid4().hex[:16]}"
    write(f"{path}/{name}")
    system, pointers = _listed(spark, path)
    number = int(pointers[-1].partition(".")[0]) + 1 if pointers else 0
    system.create(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{POINTERS}/{number:012d}.{name}"), False).close()
    return f"{path}/{name}"


def current_version(spark: SparkSession, path: str) -> str:
    """The folder that holds the current version of the output at ``path``."""
    pointers = _listed(spark, path)[1]
    if not pointers:
        raise FileNotFoundError(f"nothing was written to {path}")
    return f"{path}/{pointers[-1].partition('.')[2]}"
