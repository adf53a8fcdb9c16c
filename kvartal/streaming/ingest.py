"""Continuous ingest of landed listing rows into a conformed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal import session as sess
from kvartal.plans.training import keyed_rows
from kvartal.sources import tables as TB
from kvartal.streaming.common import configure_streaming, stream_table

LINE = ["source_file", "line_no"]
CONFORMED_COLUMNS = ["source_file", "line_no", "segment", "snapshot_ts", S.KEY, *S.LISTING_COLUMNS]


def store_new_lines(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Add a micro-batch's lines that the table below ``out_dir``/conformed doesn't hold yet, as one part of it.

    Redelivered lines are found per file: only parts that hold lines of a file that has come
    again are looked at. Writing the same batch again changes nothing. The lines of a file stay
    together, as they are much alike and so take less room, and get their keys after the shuffle.
    """
    spark, name = batch.sparkSession, TB.version_name(batch_id)
    if name in TB.committed_versions(spark, f"{out_dir}/files"):
        return
    rows = keyed_rows(batch.repartition("source_file").dropDuplicates(LINE)).select(*CONFORMED_COLUMNS)
    known = [f"{out_dir}/files/{v}" for v in TB.committed_versions(spark, f"{out_dir}/files")]
    if known:
        files = spark.read.schema("source_file string, part string").parquet(*known)
        again = files.join(batch.select("source_file").distinct(), "source_file", "left_semi").select("part").distinct()
        parts = [f"{out_dir}/conformed/{r[0]}" for r in again.collect()]
        if parts:
            rows = rows.join(spark.read.parquet(*parts).select(*LINE), LINE, "left_anti")
    part = TB.commit(rows, f"{out_dir}/conformed", name)
    files = spark.read.parquet(part).select("source_file").distinct().withColumn("part", F.lit(name))
    TB.commit(files, f"{out_dir}/files", name)


def stream_snapshot_ingest(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Ingest every landed row available now; a rerun with the same ``out_dir`` resumes from its checkpoint.

    The stream keeps no state of its own besides its place in the input.
    """
    configure_streaming(spark)
    out_dir = out_dir or sess.run_folder(spark, "stream_snapshot_ingest")
    rows = stream_table(spark, tables_dir, "listing_rows", S.LANDED_ROWS_SCHEMA, max_files)
    query = (
        rows.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(lambda batch, batch_id: store_new_lines(batch, batch_id, out_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(*[f"{out_dir}/conformed/{v}" for v in TB.committed_versions(spark, f"{out_dir}/conformed")])


# DuckDB statement of the same result, used by the tests as an oracle.
STREAM_SNAPSHOT_INGEST_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM listing_rows), k AS (
  SELECT *, regexp_extract(source_file, '([^/]*)$', 1) AS fname FROM d
)
SELECT source_file, line_no, split_part(fname, '_', 1) AS segment,
  try_strptime(regexp_extract(fname, '^[^_]*_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.csv$', 1),
               '%Y-%m-%d_%H-%M') AS snapshot_ts,
  coalesce(TRY_CAST(regexp_extract(url, '/([0-9]+)/?$', 1) AS BIGINT), 0) AS url_id,
  author, author_type, url, location, deal_type, accommodation_type, floor, floors_count, rooms_count,
  CASE WHEN isnan(total_meters) THEN NULL ELSE total_meters END AS total_meters,
  CASE WHEN isnan(price_per_month) THEN NULL ELSE price_per_month END AS price_per_month,
  CASE WHEN isnan(commissions) THEN NULL ELSE commissions END AS commissions,
  price, district, street, house_number, underground, residential_complex
FROM k
"""
