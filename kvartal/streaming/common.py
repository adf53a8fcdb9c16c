"""Shared pieces of the streaming jobs: file sources and run settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kvartal import session as sess
from kvartal.sources import tables as TB

# Streaming state (dedup keys, open aggregation windows) lives in RocksDB,
# so it can grow past executor memory and is checkpointed incrementally.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure_streaming(spark: SparkSession) -> SparkSession:
    sess.configure(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return spark


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """A Parquet table read as a stream with a fixed schema.

    A folder table is watched as a folder; a single-file table is watched
    through a pattern that matches only that file.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    fs, p = TB._fs(spark, path)
    if not fs.getFileStatus(p).isDirectory():
        path = f"{tables_dir.rstrip('/')}/{name}.parq[u]et"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
