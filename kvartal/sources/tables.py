"""Keyed tables kept as versioned Parquet folders.

Plain Parquet has no MERGE, so every change of a keyed table is computed as a
new DataFrame and committed as a new version folder below the table root;
the version being read is never overwritten. A version counts once Spark's
``_SUCCESS`` marker is in it, so a job that died half-way leaves nothing a
reader would pick up, and rerunning a commit with the same version name
replaces the partial attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path`` (any Hadoop file system)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete versions below ``root``, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                names.append(name)
    return sorted(names)


def version_name(seq: int, label: str = "") -> str:
    """Sortable version folder name."""
    return f"{VERSION_PREFIX}{seq:08d}" + (f"-{label}" if label else "")


def latest_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version, or None for a table not yet created."""
    versions = committed_versions(spark, root)
    return f"{root}/{versions[-1]}" if versions else None


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of a table."""
    path = latest_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version of the table at {root}")
    return spark.read.parquet(path)


def write_once(df: DataFrame, path: str) -> str:
    """Write ``df`` to ``path`` unless a complete write is already there; returns ``path``.

    A folder without Spark's ``_SUCCESS`` marker is what a failed attempt of
    the same step left behind, and it is replaced; a complete one is kept, so
    a retried step neither rewrites nor duplicates its output.
    """
    if exists(df.sparkSession, f"{path}/_SUCCESS"):
        return path
    df.write.mode("overwrite").parquet(path)
    return path


def commit(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as version ``name`` of the table at ``root`` (once); returns its folder."""
    return write_once(df, f"{root}/{name}")


def next_version(spark: SparkSession, root: str, label: str = "") -> str:
    """Name for the version after the newest one."""
    versions = committed_versions(spark, root)
    seq = int(versions[-1][len(VERSION_PREFIX) : len(VERSION_PREFIX) + 8]) + 1 if versions else 0
    return version_name(seq, label)


def latest_or(spark: SparkSession, root: str, first: DataFrame) -> DataFrame:
    """The newest complete version of a table, or ``first`` where there is none yet."""
    path = latest_path(spark, root)
    return spark.read.parquet(path) if path else first


def create_if_absent(spark: SparkSession, root: str, schema: T.StructType, rows: DataFrame | None = None) -> bool:
    """Create a table with ``schema`` unless one exists; bulk-load ``rows`` into a new one.

    Returns True when the table was created. An existing table keeps its rows
    and schema.
    """
    if committed_versions(spark, root):
        return False
    if rows is None:
        rows = spark.createDataFrame([], schema)
    rows = rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    key_fields = [f.name for f in schema.fields if not f.nullable]
    if key_fields and rows.where(" OR ".join(f"`{k}` IS NULL" for k in key_fields)).limit(1).count():
        raise ValueError(f"NULL in key columns {key_fields} of the rows to load into {root}")
    commit(rows, root, version_name(0, "created"))
    return True
