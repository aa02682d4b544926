"""Versions of a set of tables below one folder, switched in one step.

Each version is a folder of its own. A version counts only once an empty marker file names it, and
the marker is made after all its data is written. Creating one empty file is atomic on local disks,
HDFS and object stores alike, so a reader finds the whole old version or the whole new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from vitrine.sources.files import create_empty_file, exists, list_files

_MARKERS = "_versions"


def new_version(root: str) -> str:
    """A fresh folder below ``root`` to write a version into; nobody reads it before the switch."""
    return f"{root.rstrip('/')}/version-{uuid.uuid4().hex}"


def _markers(spark: SparkSession, root: str) -> list[str]:
    folder = f"{root.rstrip('/')}/{_MARKERS}"
    return sorted(name for _, name, _ in list_files(spark, folder)) if exists(spark, folder) else []


def switch_to(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` the current one. Of two switches at the same moment, all readers see the same winner."""
    known = _markers(spark, root)
    number = int(known[-1].split("@")[0]) + 1 if known else 1
    create_empty_file(spark, f"{root.rstrip('/')}/{_MARKERS}/{number:012d}@{version.rsplit('/', 1)[-1]}")


def current_version(spark: SparkSession, root: str) -> str:
    """The folder of the current version; an error when nothing has been published below ``root``."""
    known = _markers(spark, root)
    if not known:
        raise FileNotFoundError(f"nothing has been published below {root}")
    return f"{root.rstrip('/')}/{known[-1].split('@')[1]}"
