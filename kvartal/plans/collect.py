"""Landing collected listing records as snapshot CSV files.

A snapshot is one UTF-8 CSV per searched room count and scrape minute,
named ``<segment>_<yyyy-MM-dd_HH-mm>.csv``, with a header of the 18 listing
fields and no index column. The collector's scope (city, deal type, room
counts) is applied to the records before they are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal import session as sess
from kvartal.functions import listing as L
from kvartal.sources import landing

DEFAULT_CITY = "Велиград"
DEFAULT_DEAL_TYPE = "sale"


def scoped_records(
    listing_rows: DataFrame,
    city: str = DEFAULT_CITY,
    deal_type: str = DEFAULT_DEAL_TYPE,
    segments: list[str] = S.TRAINING_SEGMENTS,
) -> DataFrame:
    """One record per (source_file, line_no) in scope, with the snapshot file it belongs to."""
    ts = L.snapshot_ts("source_file")
    seg = L.segment("source_file")
    named = listing_rows.where(seg.isin(segments) & ts.isNotNull()).withColumn(
        "file_name", F.concat(seg, F.lit("_"), L.version_label(ts, "minute"), F.lit(".csv"))
    )
    # The source file decides the file name, so one shuffle serves both the duplicates and the files.
    records = named.repartition("file_name").dropDuplicates(["file_name", "source_file", "line_no"])
    return records.where(landing.in_scope(city, deal_type, segments))


def collect_listing_snapshots(
    spark: SparkSession,
    tables_dir: str,
    city: str = DEFAULT_CITY,
    deal_type: str = DEFAULT_DEAL_TYPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the in-scope records as snapshot CSV files; returns rows written per file (read back)."""
    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "collect_listing_snapshots")
    records = scoped_records(landing.read_table(spark, tables_dir, "listing_rows"), city, deal_type)
    path = f"{out_dir}/snapshots"
    landing.write_snapshots(records, path)
    return landing.read_snapshots(spark, path).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))


# DuckDB statement of the same result, used by the tests as an oracle.
COLLECT_LISTING_SNAPSHOTS_SQL = r"""
WITH r AS (
  SELECT DISTINCT source_file, line_no, location, deal_type,
    regexp_extract(source_file, '([^/]*)$', 1) AS fname FROM listing_rows
), k AS (
  SELECT *, split_part(fname, '_', 1) AS segment,
    try_strptime(regexp_extract(fname, '^[^_]*_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.csv$', 1),
                 '%Y-%m-%d_%H-%M') AS ts
  FROM r
)
SELECT segment || '_' || strftime(ts, '%Y-%m-%d_%H-%M') || '.csv' AS file_name, count(*) AS rows
FROM k WHERE segment IN ('1', '2', '3', '4') AND ts IS NOT NULL AND location = 'Велиград' AND deal_type = 'sale'
GROUP BY 1
"""
