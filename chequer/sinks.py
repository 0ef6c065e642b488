"""Versioned table publication with an atomic switch.

Each publication is written to a fresh folder ``<root>/versions/<id>``. Only
after every table is written is the version made current, by creating one
small commit file; readers follow the newest commit. A failed or interrupted
publication leaves no commit, so the previous version stays current.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chequer.sources.tables import read_table, write_table


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _commit(spark: SparkSession, root: str, version: str, seq: int) -> None:
    fs, _, jvm = _fs(spark, root)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{root}/commits/_tmp-{uuid.uuid4().hex}")
    stream = fs.create(tmp, True)
    stream.write(bytearray(version.encode()))
    stream.close()
    final = jvm.org.apache.hadoop.fs.Path(f"{root}/commits/{seq:012d}")
    if not fs.rename(tmp, final):
        raise RuntimeError(f"could not commit version {version}: {seq} exists")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The id of the newest committed version, or None."""
    fs, _, jvm = _fs(spark, root)
    commits = jvm.org.apache.hadoop.fs.Path(f"{root}/commits")
    if not fs.exists(commits):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(commits) if not s.getPath().getName().startswith("_"))
    if not names:
        return None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{root}/commits/{names[-1]}"))
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream))
    version = reader.readLine()
    reader.close()
    return version


def _next_seq(spark: SparkSession, root: str) -> int:
    fs, _, jvm = _fs(spark, root)
    commits = jvm.org.apache.hadoop.fs.Path(f"{root}/commits")
    if not fs.exists(commits):
        return 1
    nums = [int(s.getPath().getName()) for s in fs.listStatus(commits) if s.getPath().getName().isdigit()]
    return max(nums, default=0) + 1


def stage_version(
    spark: SparkSession, root: str, tables: dict[str, DataFrame], version: str | None = None
) -> tuple[str, dict[str, int]]:
    """Write every table into a new version folder without making it
    current. Returns the version id and the rows written per table."""
    version = version or uuid.uuid4().hex
    folder = f"{root}/versions/{version}"
    counts = {name: write_table(df, folder, name) for name, df in tables.items()}
    return version, counts


def read_version(spark: SparkSession, root: str, version: str, name: str) -> DataFrame:
    return read_table(spark, f"{root}/versions/{version}", name)


def commit_version(spark: SparkSession, root: str, version: str) -> None:
    """Make a staged version current, in one step."""
    _commit(spark, root, version, _next_seq(spark, root))


def publish_version(
    spark: SparkSession, root: str, tables: dict[str, DataFrame], version: str | None = None
) -> tuple[str, dict[str, int]]:
    """Write every table into a new version folder, then make it current.
    Returns the version id and the rows written per table."""
    version, counts = stage_version(spark, root, tables, version)
    commit_version(spark, root, version)
    return version, counts


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    version = current_version(spark, root)
    if version is None:
        return None
    return read_table(spark, f"{root}/versions/{version}", name)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def read_partitions(spark: SparkSession, path: str) -> DataFrame | None:
    """Current rows of a table kept by :func:`replace_partitions`, or None."""
    text = current_version(spark, path)
    if text is None:
        return None
    state = json.loads(text)
    schema = StructType.fromJson(state["schema"])
    folders = [f"{path}/parts/version={version}/{part}" for part, version in state["parts"].items()]
    if not folders:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).option("basePath", f"{path}/parts").parquet(*folders)
    return stored.select(schema.fieldNames())


def replace_partitions(
    spark: SparkSession, path: str, rows: DataFrame, column: str, replaced: DataFrame, within: tuple[str, ...] = ()
) -> None:
    """Replace the partitions of table ``path`` (partitioned by ``column``)
    whose values stand in ``replaced`` with ``rows``, in one step.

    The new partitions go to a folder of their own. A small commit file then
    names the folder that holds each current partition, so a reader sees all
    old or all new rows, also after a stop at any point. ``rows`` may be
    derived from the table itself. A replaced value without new rows is gone.

    Rows are range-partitioned on (``column``, ``within``) first, so each
    task writes few files and a large partition is split over several tasks.
    """
    version = f"v{uuid.uuid4().hex}"
    folder = f"{path}/parts/version={version}"
    rows.repartitionByRange(column, *within).write.partitionBy(column).parquet(folder)
    text = current_version(spark, path)
    parts = json.loads(text)["parts"] if text else {}
    for value in replaced.select(column).distinct().collect():  # no more than the table has partitions
        parts.pop(f"{column}={value[0]}", None)
    fs, p, _ = _fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    parts |= {name: version for name in names if name.startswith(f"{column}=")}
    _commit(spark, path, json.dumps({"schema": rows.schema.jsonValue(), "parts": parts}), _next_seq(spark, path))
