"""Reports over the current state of all listings."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvartal import schemas as S
from kvartal import session as sess
from kvartal.functions import listing as L
from kvartal.operators.quantiles import group_medians
from kvartal.operators.ranking import latest_per_key
from kvartal.plans.training import load_keyed_rows


@F.arrow_udf(T.StringType())
def composed(text: pa.Array) -> pa.Array:
    """Text in Unicode form NFC, so that composed and decomposed spellings are equal."""
    return pa.array([None if t is None else unicodedata.normalize("NFC", t) for t in text.to_pylist()], pa.string())


def district_price_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current sale listings and their median price per square metre by city, district and room count.

    Each listing counts once, in its newest state. District names are compared
    without outer blanks and in one Unicode form.
    """
    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "district_price_report")
    keyed = load_keyed_rows(spark, tables_dir).select(
        S.KEY, "source_file", "line_no", "location", "district", "rooms_count", "deal_type", "price", "total_meters"
    )
    current = latest_per_key(keyed, [S.KEY], L.newest_first()).where(
        (F.col("deal_type") == "sale") & (F.col("price") > 0) & (F.col("total_meters") > 0)
    )
    current.select(
        "location",
        composed(F.trim("district")).alias("district"),
        "rooms_count",
        (F.col("price") / F.col("total_meters")).alias("price_per_meter"),
    ).write.mode("errorifexists").parquet(f"{out_dir}/current")
    return group_medians(
        spark.read.parquet(f"{out_dir}/current"),
        ["location", "district", "rooms_count"],
        "price_per_meter",
        rows_col="listings",
        median_col="median_price_per_meter",
    )


def listing_supply_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that appear, are last seen and are on the market, per city and week (by its Monday).

    A listing is on the market from its first to its last scrape minute and belongs to the city of
    its newest row. Listings without an id and files without a scrape minute don't count.
    """
    sess.configure(spark)
    rows = load_keyed_rows(spark, tables_dir).withColumn("_ts", L.snapshot_ts("source_file")).where(f"_ts is not null and {S.KEY} != 0")
    newest = F.max_by(F.struct("location"), F.struct("_ts", "source_file", "line_no"))["location"]
    seen = rows.groupBy(S.KEY).agg(newest.alias("location"), F.min("_ts").alias("first"), F.max("_ts").alias("last"))
    event = F.explode(F.array(*[F.struct(F.date_trunc("week", t).cast("date").alias("week"), F.lit(a).alias("a"), F.lit(b).alias("b")) for t, a, b in (("first", 1, 0), ("last", 0, 1))]))
    changes = seen.select("location", event.alias("e")).groupBy("location", "e.week").agg(F.sum("e.a").alias("appeared"), F.sum("e.b").alias("last_seen"))
    span = changes.groupBy("location").agg(F.min("week").alias("from"), F.max("week").alias("to"))
    weeks = span.select("location", F.explode(F.sequence("from", "to", F.expr("interval 7 days"))).alias("week"))
    every = changes.unionByName(weeks.withColumns({"appeared": F.lit(0), "last_seen": F.lit(0)})).groupBy("location", "week").agg(
        F.sum("appeared").alias("appeared"), F.sum("last_seen").alias("last_seen")
    )
    until = Window.partitionBy("location").orderBy("week")
    active = F.sum("appeared").over(until) - F.sum("last_seen").over(until) + F.col("last_seen")
    return every.withColumn("active", active).where("active > 0")


# DuckDB statements of the same results, used by the tests as an oracle.
CURRENT_LISTINGS_SQL = r"""
named AS (
  SELECT *, coalesce(TRY_CAST(regexp_extract(url, '/([0-9]+)/?$', 1) AS BIGINT), 0) AS url_id,
    try_strptime(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1),
      '^[^_]*_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.csv$', 1), '%Y-%m-%d_%H-%M') AS ts
  FROM listing_rows
), latest AS (
  SELECT * FROM named
  QUALIFY row_number() OVER (PARTITION BY url_id ORDER BY ts DESC NULLS LAST, source_file DESC, line_no DESC) = 1
)"""

DISTRICT_PRICE_REPORT_SQL = f"""
WITH {CURRENT_LISTINGS_SQL}
SELECT location, nfc_normalize(trim(district)) AS district, rooms_count, count(*) AS listings,
       median(price / total_meters) AS median_price_per_meter
FROM latest WHERE deal_type = 'sale' AND price > 0 AND total_meters > 0 AND NOT isnan(total_meters)
GROUP BY 1, 2, 3
"""

LISTING_SUPPLY_BY_WEEK_SQL = f"""
WITH {CURRENT_LISTINGS_SQL},
seen AS (
  SELECT url_id, arg_max(coalesce(location, chr(0)), (ts, source_file, line_no)) AS location, min(ts) AS first, max(ts) AS last
  FROM named WHERE ts IS NOT NULL AND url_id <> 0 GROUP BY 1
), weekly AS (
  SELECT location, date_trunc('week', first)::DATE AS first, date_trunc('week', last)::DATE AS last,
    unnest(generate_series(date_trunc('week', first), date_trunc('week', last), INTERVAL 7 DAY))::DATE AS week
  FROM seen
)
SELECT nullif(location, chr(0)) AS location, week, count(*) FILTER (first = week) AS appeared, count(*) FILTER (last = week) AS last_seen, count(*) AS active
FROM weekly GROUP BY 1, 2
"""
