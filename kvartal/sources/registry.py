"""The model registry: which saved price models exist and which one serving loads.

A version is a whole name ``best_model_yyyy-MM-dd_HH-mm`` (style ``minute``)
or ``model_yyyyMMdd_HHmmss`` (style ``second``), case-sensitive, with a real
calendar date and time. Anything else (``tmp``, ``best_model``, suffixes,
other case, impossible dates) is not a version.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kvartal.functions import listing as L
from kvartal.sources import tables as TB

MINUTE_NAME = r"^best_model_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\z"
SECOND_NAME = r"^model_([0-9]{8}_[0-9]{6})\z"
REGISTRY_SCHEMA = "name string, uri string, size_bytes bigint, modified_at timestamp_ntz"


def model_name(ts: _dt.datetime, style: str = "minute") -> str:
    """Versioned model name for a save time."""
    if style == "minute":
        return "best_model_" + ts.strftime("%Y-%m-%d_%H-%M")
    if style == "second":
        return "model_" + ts.strftime("%Y%m%d_%H%M%S")
    raise ValueError(f"unknown naming style {style!r}")


def later_name(names: Iterable[str], style: str = "minute", now: _dt.datetime | None = None) -> str:
    """A version name for a model saved now that is newer than all versions among ``names``, future ones included."""
    newest = max(filter(None, map(version_time, names)), default=None)
    at = now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    unit = _dt.timedelta(minutes=1) if style == "minute" else _dt.timedelta(seconds=1)
    if newest is not None and model_name(at, style) <= model_name(newest, style):
        at = newest + unit
    return model_name(at, style)


def version_time(name: str) -> _dt.datetime | None:
    """The time in a versioned name, None for any other name."""
    for pattern, form in ((MINUTE_NAME, "%Y-%m-%d_%H-%M"), (SECOND_NAME, "%Y%m%d_%H%M%S")):
        found = re.match(pattern.replace(r"\z", r"\Z"), name, re.ASCII)
        if found:
            try:
                return _dt.datetime.strptime(found[1], form)
            except ValueError:
                return None
    return None


def saved_names(spark: SparkSession, models_uri: str) -> list[str]:
    """Names of the models saved below a folder, none if it doesn't exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(models_uri)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def parse_versions(registry: DataFrame) -> DataFrame:
    """Add ``style`` and ``version_ts`` (both NULL for names that are not versions)."""
    minute = L.parse_time(F.regexp_extract("name", MINUTE_NAME, 1), L.MINUTE_FORMAT)
    second = L.parse_time(F.regexp_extract("name", SECOND_NAME, 1), L.SECOND_FORMAT)
    style = F.when(minute.isNotNull(), F.lit("minute")).when(second.isNotNull(), F.lit("second"))
    return registry.withColumn("style", style).withColumn("version_ts", F.coalesce(minute, second))


def flag_latest(registry: DataFrame) -> DataFrame:
    """Every entry with ``is_latest``: true for the newest version (ties by larger name)."""
    versions = parse_versions(registry)
    latest = versions.where(F.col("version_ts").isNotNull()).agg(
        F.max_by("name", F.struct("version_ts", "name")).alias("_latest")
    )
    return versions.join(F.broadcast(latest), versions["name"] == latest["_latest"], "left").select(
        *versions.columns, F.col("_latest").isNotNull().alias("is_latest")
    )


def newest_entry(registry: DataFrame) -> Row:
    """The entry with the newest versioned name (ties by larger name); fails clearly when there is none."""
    top = parse_versions(registry).where(F.col("version_ts").isNotNull()).orderBy(F.desc("version_ts"), F.desc("name")).first()
    if top is None:
        raise LookupError("no saved model has a versioned name")
    return top


def latest_version(registry: DataFrame) -> DataFrame:
    """The one newest version (name, uri, version_ts); fails clearly when there is none."""
    versions = parse_versions(registry).where(F.col("version_ts").isNotNull())
    top = versions.orderBy(F.desc("version_ts"), F.desc("name")).limit(1).select("name", "uri", "version_ts")
    if top.first() is None:
        raise LookupError("the model registry holds no versioned model name")
    return top


def register(spark: SparkSession, root: str, given: DataFrame, name: str, uri: str, size_bytes: int = 0) -> str:
    """Add an entry to the registry kept in versions below ``root``, at first to a copy of ``given``; returns the new version's folder."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    row = spark.createDataFrame([(name, uri, size_bytes, now)], REGISTRY_SCHEMA)
    entries = TB.latest_or(spark, root, given).select(row.columns).unionByName(row)
    return TB.commit(entries, root, TB.next_version(spark, root))
