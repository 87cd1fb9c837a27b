"""Durable outputs that are replaced atomically.

Each write goes to a fresh version folder under the target; Spark's commit protocol
marks a finished folder with `_SUCCESS`. Readers take the newest finished version, so
a job stopped half-way never exposes a partial table, and a rerun replaces the result
as a whole. Versions are numbered, so the clock of the machine plays no part in which is
newest. Old versions are left in place for a retention job to remove.

A table that changes a little at a time is kept as a log instead: most versions hold only
the changed rows, and now and then one holds the whole table. Readers take the newest whole
version with all changes after it, and keep the valid row of each key themselves.
"""

from __future__ import annotations

import re
import uuid
from typing import Callable, Mapping, Optional

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v"
_PACKAGE_FOLDER = "marketlens"
_WHOLE_SUFFIX = "-whole"
#: Versions with changes after which the whole table is written again.
CHANGES_KEPT = 16


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder: `spark.checkpoint.dir`, else the warehouse.

    Also makes sure the SparkContext has a checkpoint directory, so that
    `DataFrame.checkpoint()` writes to shared storage.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    base = base.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{base}/{_PACKAGE_FOLDER}-checkpoints")
    return base


def output_root(spark: SparkSession, *parts: str) -> str:
    """A folder for this library's outputs inside the shared folder."""
    return "/".join([shared_folder(spark), _PACKAGE_FOLDER, *parts])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _finished_versions(spark: SparkSession, target: str) -> list[str]:
    """Names of the finished versions under `target`, oldest first."""
    fs, root = _fs(spark, target)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    folders = [status.getPath() for status in fs.listStatus(root) if status.isDirectory()]
    done = [f.getName() for f in folders if f.getName().startswith(_VERSION_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS"))]
    return sorted(done)


def latest_version(spark: SparkSession, target: str) -> Optional[str]:
    """Path of the newest finished version under `target`, or None."""
    names = _finished_versions(spark, target)
    return f"{target.rstrip('/')}/{names[-1]}" if names else None


def _live_versions(spark: SparkSession, target: str) -> list[str]:
    """Paths of the newest whole version of a log and of the changes after it; all changes if none is whole."""
    names = _finished_versions(spark, target)
    whole = [i for i, name in enumerate(names) if name.endswith(_WHOLE_SUFFIX)]
    return [f"{target.rstrip('/')}/{name}" for name in names[whole[-1] if whole else 0 :]]


def read_log(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Rows of a log: a key has one row for each live version that changed it."""
    paths = _live_versions(spark, target)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def append_log(changes: DataFrame, target: str, schema: str, fold: Callable[[DataFrame], DataFrame]) -> None:
    """Add changed rows to a log that has one writer.

    `fold` reduces the rows of all versions to the current table, which is written as a whole after
    every `CHANGES_KEPT` changes. It must not mind rows that come twice, as a batch is written again
    if the job stops before it is noted as done.
    """
    spark = changes.sparkSession
    changes.write.mode("errorifexists").parquet(_new_version(spark, target))
    if len(_live_versions(spark, target)) > CHANGES_KEPT:
        fold(read_log(spark, target, schema)).write.mode("errorifexists").parquet(_new_version(spark, target) + _WHOLE_SUFFIX)


def _new_version(spark: SparkSession, target: str) -> str:
    """A path under `target` that comes after all versions there, finished or not."""
    fs, root = _fs(spark, target)
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    numbers = [int(name[len(_VERSION_PREFIX) :].split("-")[0]) for name in names if re.fullmatch(rf"{_VERSION_PREFIX}\d+-.*", name)]
    return f"{target.rstrip('/')}/{_VERSION_PREFIX}{max(numbers, default=0) + 1:015d}-{uuid.uuid4().hex[:10]}"


def write_together(tables: Mapping[str, DataFrame], target: str) -> str:
    """Write several tables as one new version under `target` and return its path.

    Each table is a folder of its name inside the version. The version only counts as finished once
    all of them are, so readers of `latest_version` see all new tables or all old ones.
    """
    spark = next(iter(tables.values())).sparkSession
    path = _new_version(spark, target)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    fs, marker = _fs(spark, f"{path}/_SUCCESS")
    fs.create(marker).close()
    return path


def write_version(df: DataFrame, target: str, partition_by: Optional[list] = None) -> str:
    """Write `df` as a new version under `target` and return its path."""
    path = _new_version(df.sparkSession, target)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, target: str) -> DataFrame:
    """Read the newest finished version under `target`."""
    path = latest_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no finished table under {target}")
    return spark.read.parquet(path)
