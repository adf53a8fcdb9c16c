"""Folding newly landed snapshot files into the keyed tables as they arrive.

The stream stores what arrives, one folder per micro-batch. Then all files are applied that
have a landing time and aren't in the tables yet, each as a load step of its own in landing
order (ties by path). A file counts as new when it is registered, or when more of its lines
come, however long ago the others arrived; ``kvartal.sources.loads`` merges it where it
belongs. How files were cut into micro-batches, stops and late files therefore can't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal import session as sess
from kvartal.functions import listing as L
from kvartal.operators import merge as M
from kvartal.plans.modelling import train_from_table
from kvartal.plans.tables import _processed, _store, landed_files
from kvartal.sources import landing
from kvartal.sources import loads as LD
from kvartal.sources import tables as TB
from kvartal.streaming.common import configure_streaming, stream_table


def apply_arrivals(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Bring the tables below ``out_dir`` up to date with all arrivals; returns the processed table.

    ``files`` has the path and ``landed_at`` of each landed file; rows of other files wait for theirs.
    """
    paths = [f"{out_dir}/arrived/{v}" for v in TB.committed_versions(spark, f"{out_dir}/arrived")]
    tables = LD.open_tables(spark, out_dir)
    if paths:
        rows = landing.conform_landed(spark.read.schema(S.LANDED_ROWS_SCHEMA).parquet(*paths), keep=("source_file", "line_no"))
        rows = rows.withColumn(S.KEY, L.listing_id("url")).join(files.select(F.col("path").alias("source_file"), "landed_at"), "source_file")
        step = M.step_key(M.sortable_time(F.col("landed_at")), F.col("source_file"))
        tables = LD.compact(LD.refresh(LD.load_files(tables, rows, step, step, F.col("landed_at"))))
    return LD.read_processed(tables)


def incremental_listing_refresh(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Fold every landed file available now into the tables, then retrain once; returns the processed table.

    The tables start as copies of the given ones. Rerunning with the same
    ``out_dir`` resumes from the stream checkpoint.
    """
    configure_streaming(spark)
    out_dir = out_dir or sess.run_folder(spark, "incremental_listing_refresh")
    LD.create(spark, out_dir, _store(spark, tables_dir), _processed(spark, tables_dir))

    def store(rows: DataFrame, batch_id: int) -> None:
        TB.commit(rows, f"{out_dir}/arrived", TB.version_name(batch_id))

    rows = stream_table(spark, tables_dir, "listing_rows", S.LANDED_ROWS_SCHEMA, max_files)
    query = (
        rows.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    processed = apply_arrivals(spark, landed_files(spark, tables_dir), out_dir)
    train_from_table(spark, processed, f"{out_dir}/models", style="second")
    return processed
